from collections import Counter, defaultdict

import pytest

from starkiln.llm.mixing import Recipe, compute_mix_metrics, mix, plan_mix, source_mix
from starkiln.llm.tables import DOCUMENTS
from starkiln.sources.scratch import create_small_df
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.support import CLUSTER_LIKE_CONF, rows_of, settings


def make_sized_documents(spark, rows):
    keyed_rows = [(doc_id, str(doc_id), *row) for doc_id, row in enumerate(rows)]
    return create_small_df(
        spark,
        keyed_rows,
        "doc_id bigint, row_key string, source string, size bigint, quality double",
    )


def assert_near_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1
        assert all(
            row.taken == row.copies * row.size and row.copies <= 2 for row in rows
        )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # With a budget of 2,400, "Z" hits its cap immediately and "a" only after redistribution. The rest is split 1:5.
    rows = [
        ("Z", 100, 1.0),
        ("a", 250, 1.0),
        *[("é", 50, 1.0)] * 5,
        *[(None, 50, None)] * 20,
        ("é", None, 0.0),
    ]
    plan = plan_mix(make_sized_documents(spark, rows)).collect()
    expected = {"Z": 200, "a": 500, "é": 1700 / 6, None: 1700 * 5 / 6}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert_near_targets(plan)


def test_fractional_epoch_sampling_is_weighted_by_quality(spark):
    rows = [("web", 1, 4.0 if doc_id % 2 else 1.0) for doc_id in range(8000)] + [
        ("unlisted", 2000, 1.0)
    ]
    docs = make_sized_documents(spark, rows)
    config = Recipe({"web": 1.0}, budget=0.88)
    plan = plan_mix(docs, config)
    upsampled_counts = Counter(
        row.doc_id % 2 for row in plan.filter("copies = 2").collect()
    )
    assert upsampled_counts.total() == 800
    assert 3 < upsampled_counts[1] / upsampled_counts[0] < 4.6
    assert [row.source for row in plan.filter("copies = 0").collect()] == ["unlisted"]
    with settings(spark, CLUSTER_LIKE_CONF):
        assert rows_of(plan_mix(docs.repartition(5), config)) == rows_of(plan)


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs = documents(spark, make_edge_case_rows() + [(9, "same row", "en", "c")] * 9)
    plan = plan_mix(compute_mix_metrics(docs)).collect()
    mixed_df = mix(docs)
    assert_near_targets(plan)
    assert len(plan) == docs.count()
    assert mixed_df.columns == docs.columns
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == planned_copies
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    assert plan_mix(compute_mix_metrics(documents(spark, rows))).select(
        "target", "taken"
    ).collect() == [(0, 0)] * len(rows)


def test_corpus_mix_meets_budget(spark, data_dir):
    plan = source_mix(spark, data_dir).collect()
    sizes = {
        row.doc_id: len(split_words(row.text))
        for row in DOCUMENTS.read(spark, data_dir).collect()
    }
    assert {row.doc_id: row.size for row in plan} == sizes
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert_near_targets(plan)


def test_skewed_duplicates_are_spread_across_partitions(spark):
    docs = spark.range(0, 8000, 1, 8).selectExpr(
        "id * (id % 2) AS doc_id", "'a few words' AS text", "'web' AS source"
    )
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "8"}):
        planned_copies = (
            plan_mix(compute_mix_metrics(docs))
            .filter("doc_id = 0")
            .selectExpr("sum(copies)")
            .first()[0]
        )
        mixed_rows = (
            mix(docs).selectExpr("doc_id", "spark_partition_id() AS task").collect()
        )
    partition_counts = Counter(row.task for row in mixed_rows if row.doc_id == 0)
    assert len(mixed_rows) == 12_000 and partition_counts.total() == planned_copies
    assert max(partition_counts.values()) < planned_copies / 2


@pytest.mark.parametrize(
    "options",
    [
        {"weights": ()},
        {"weights": {"web": -1}},
        {"budget": float("nan")},
        {"max_epochs": -1},
    ],
)
def test_rejects_invalid_mix_config(options):
    with pytest.raises(ValueError, match="not negative"):
        Recipe(**options)
