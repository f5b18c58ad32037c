"""DuckDB SQL that computes the text signals used by the quality rules."""

TEXT_SIGNALS = r"""
WITH split AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), phrases AS (
    SELECT doc, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS phrase
    FROM placed WINDOW ahead AS (PARTITION BY doc ORDER BY place)
), repeats AS (
    SELECT doc, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1
), covered AS (
    SELECT doc, count(DISTINCT place + step) AS n FROM repeats, range(3) steps(step) GROUP BY doc
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc)
"""
