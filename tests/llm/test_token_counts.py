from collections import Counter

from starkiln.llm.tables import DOCUMENTS
from starkiln.llm.token_counts import TokenCountCache, document_token_counts
from tests.llm.corpus import documents, reference_token_ids, make_edge_case_rows


def expected_counts(vocabulary, rows):
    encoded = zip(
        rows, reference_token_ids(vocabulary, [row[1] for row in rows]), strict=True
    )
    return Counter(
        (row[0], len((row[1] or "").encode()), len(ids)) for row, ids in encoded
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, byte_bpe, like_a_cluster
):
    cache, rows = TokenCountCache(spark, str(tmp_path), byte_bpe), make_edge_case_rows()
    cold_counts = cache.count_tokens(documents(spark, rows)).collect()
    assert Counter(row[:3] for row in cold_counts) == expected_counts(byte_bpe, rows)
    assert not any(row.cached for row in cold_counts)
    assert cache.entries().count() == len({row[1] or "" for row in rows})

    rows += [(40, "a new text"), (41, "a new text")]
    warm_counts = cache.count_tokens(documents(spark, rows)).collect()
    assert Counter(row[:3] for row in warm_counts) == expected_counts(byte_bpe, rows)
    assert sorted(row.doc_id for row in warm_counts if not row.cached) == [40, 41]
    assert cache.entries().count() == len({row[1] or "" for row in rows})


def test_cache_entries_and_normalization_are_per_tokenizer(
    spark, tmp_path, byte_bpe, word_bpe
):
    rows = [(1, "Two  words"), (2, "Two\n\twords"), (3, "Two words")]
    for vocabulary, distinct_count in ((byte_bpe, 3), (word_bpe, 1)):
        cache = TokenCountCache(spark, str(tmp_path), vocabulary)
        counts = (
            cache.count_tokens(documents(spark, rows)).filter("NOT cached").collect()
        )
        assert Counter(row[:3] for row in counts) == expected_counts(vocabulary, rows)
        assert cache.entries().count() == distinct_count


def test_duplicate_cache_entries_do_not_duplicate_output_rows(
    spark, tmp_path, byte_bpe
):
    cache = TokenCountCache(spark, str(tmp_path), byte_bpe)
    docs = documents(spark, [(1, "one two")])
    cache.count_tokens(docs)
    cache.entries().write.mode("append").parquet(str(next(tmp_path.iterdir())))
    assert [tuple(row) for row in cache.count_tokens(docs).collect()] == [
        (1, 7, 2, True)
    ]


def test_empty_input_returns_no_counts(spark, tmp_path, byte_bpe):
    assert (
        TokenCountCache(spark, str(tmp_path), byte_bpe)
        .count_tokens(documents(spark, []))
        .count()
        == 0
    )


def test_corpus_counts_match_reference_tokenizer(spark, small_dir, byte_bpe):
    counts = document_token_counts(spark, small_dir).collect()
    assert Counter(row[:3] for row in counts) == expected_counts(
        byte_bpe, DOCUMENTS.read(spark, small_dir).collect()
    )
    assert all(row.over_limit == (row.n_tokens > 512) for row in counts)
