from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starkiln.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)


def write_corpus(spark, folder, rows):
    documents(spark, rows).withColumn("n_chars", F.length("text")).write.parquet(
        DOCUMENTS.path(folder)
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, word_bpe):
    clean_rows = [
        (100 + seed, generate_text(f"clean {seed}", 120), "en", "abc"[seed % 3])
        for seed in range(30)
    ]
    near_duplicate_row = (200, clean_rows[0][1] + " more")
    low_quality_row = (201, "abc def " * 60)
    write_corpus(
        spark,
        tmp_path,
        [*make_edge_case_rows(), *clean_rows, near_duplicate_row, low_quality_row],
    )

    docs_df, id_counts = spark.read.parquet(DOCUMENTS.path(tmp_path)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert not {3, 4, 5} & set(id_counts["language_id"])
    assert {7, 201} <= set(id_counts["language_id"] - id_counts["quality_rules"])
    assert id_counts["quality_rules"] - id_counts["near_duplicates"] == Counter(
        [1, 2**63 - 1, 200]
    )
    assert (
        {row[0] for row in clean_rows}
        <= set(id_counts["near_duplicates"])
        >= set(id_counts["source_mix"])
    )
    assert max(id_counts["source_mix"][row[0]] for row in clean_rows) == 2
    sequences_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    n_tokens = sum(
        len(ids) + 1
        for ids in reference_token_ids(
            word_bpe, [row.text for row in docs_df.collect()]
        )
    )
    assert sequences_df.selectExpr("sum(length(ids)) / 4").first()[0] == n_tokens


@pytest.mark.parametrize("size", [0, 5])
def test_pipeline_end_to_end(spark, tmp_path, size):
    write_corpus(
        spark, tmp_path, [(seed, generate_text(seed, 60)) for seed in range(size)]
    )
    packed_doc_ids_df = corpus_pipeline.run(spark, str(tmp_path)).selectExpr(
        "explode(pieces.doc_id)"
    )
    assert {row[0] for row in packed_doc_ids_df.collect()} == set(range(size))
