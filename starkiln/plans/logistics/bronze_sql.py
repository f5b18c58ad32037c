"""DuckDB reference queries for bronze CSV ingestion."""

from starkiln.functions.csv_fields import NULL_MARKERS
from starkiln.plans.logistics.schema import EVENT_COLUMNS, EVENT_LAYOUT

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_HEADERS = "[" + ", ".join(f"'{name}'" for name in EVENT_LAYOUT) + "]"
_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_NUMBER_PATTERNS = {
    "bigint": r" *[+-]?[0-9]+ *",
    "double": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
}


def _parse_number_sql(text_expr: str, data_type: str) -> str:
    pattern = _NUMBER_PATTERNS[data_type]
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN TRY_CAST({text_expr} AS {data_type}) END"


def _raw_field_sql(header: str) -> str:
    return f"fields[list_position(header, '{header}')]"


def _typed_field_sql(header: str) -> str:
    data_type = EVENT_LAYOUT[header].dataType.simpleString()
    return (
        _parse_number_sql(_raw_field_sql(header), data_type)
        if data_type in _NUMBER_PATTERNS
        else _raw_field_sql(header)
    )


# Shared CTEs: ``parsed`` contains every CSV line with its outcome; ``bronze`` contains accepted lines with row IDs.
PARSED_LINES = f"""
split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',{_FIELD_PATTERN}', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS texts
    FROM landing_lines WHERE ends_with(file_name, '.csv')
),
headed AS (
    SELECT *, first(line_text) OVER file AS header_text, first(texts) OVER file AS header,
        list_transform(texts, lambda f: CASE WHEN f NOT IN ({_NULL_MARKERS_SQL}) THEN f END) AS fields
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
),
parsed AS (
    SELECT *, {", ".join(f"{_typed_field_sql(header)} AS {column.name}" for header, column in EVENT_LAYOUT.items())},
        CASE
            WHEN line_text = header_text OR regexp_full_match(line_text, ' *') THEN 'skipped'
            WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'broken_quoting'
            WHEN len(fields) > len(header) THEN 'surplus_fields'
            WHEN {" OR ".join(f"({_raw_field_sql(h)} IS NOT NULL AND {_typed_field_sql(h)} IS NULL)" for h in EVENT_LAYOUT)}
                THEN 'bad_number'
            ELSE 'accepted'
        END AS outcome
    FROM headed
),
bronze AS (
    SELECT row_number() OVER (ORDER BY file_name, line_id) AS row_id, {", ".join(EVENT_COLUMNS)},
        file_name AS source_file, '' AS ingested_at
    FROM parsed WHERE outcome = 'accepted'
),
first_bronze AS (SELECT * FROM bronze WHERE source_file = (SELECT min(file_name) FROM split))"""

# Both queries exclude ``ingested_at`` because it depends on when the job runs.
FIRST_FILE_ROWS = (
    f"WITH {PARSED_LINES} SELECT * EXCLUDE (ingested_at) FROM first_bronze"
)
ALL_FILE_ROWS = f"WITH {PARSED_LINES} SELECT * EXCLUDE (ingested_at) FROM bronze"

LANDING_REJECTED_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, file_name, line_text, outcome AS reason FROM parsed WHERE outcome NOT IN ('accepted', 'skipped')
"""

LANDING_FILE_AUDIT = f"""
WITH {PARSED_LINES},
csv_files AS (
    SELECT file_name,
        list_sort(list_filter({_HEADERS}, lambda n: NOT list_contains(header, n))) AS missing,
        list_sort(list_filter(list_distinct(header), lambda n: NOT list_contains({_HEADERS}, n))) AS unknown,
        count(*) FILTER (outcome = 'accepted') AS accepted_lines,
        count(*) FILTER (outcome NOT IN ('accepted', 'skipped')) AS rejected_lines,
        count(*) FILTER (outcome = 'skipped') AS skipped_lines
    FROM parsed GROUP BY file_name, header
)
SELECT file_name, line_count, missing IS NOT NULL AS is_csv,
    file_name IS NOT DISTINCT FROM (SELECT min(file_name) FROM csv_files) AS is_selected,
    CASE WHEN len(missing) = 0 THEN '' ELSE array_to_string(missing, ',') END AS missing_columns,
    CASE WHEN len(unknown) = 0 THEN '' ELSE array_to_string(unknown, ',') END AS unknown_columns,
    accepted_lines, rejected_lines, skipped_lines
FROM (SELECT file_name, count(*) AS line_count FROM landing_lines GROUP BY ALL) LEFT JOIN csv_files USING (file_name)
"""

LANDING_TYPE_INFERENCE = f"""
WITH {PARSED_LINES},
cells AS (
    SELECT file_name, column_no, header[column_no] AS column_name, outcome IN ('accepted', 'bad_number') AS usable,
        CASE WHEN usable THEN fields[column_no] END AS text
    FROM (SELECT *, generate_subscripts(header, 1)::INT AS column_no FROM parsed)
)
SELECT file_name, column_no, column_name,
    CASE count(text)
        WHEN 0 THEN 'double'
        WHEN count({_parse_number_sql("text", "bigint")}) THEN 'bigint'
        WHEN count({_parse_number_sql("text", "double")}) THEN 'double'
        WHEN count(*) FILTER (lower(text) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS present_values, count(*) FILTER (usable AND text IS NULL) AS missing_values
FROM cells GROUP BY file_name, column_no, column_name
"""
