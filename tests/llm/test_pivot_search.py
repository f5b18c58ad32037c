import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starkiln.llm.pivot_search import PivotIndex, nearest_embeddings
from starkiln.llm.pivot_search_sql import NEAREST_EMBEDDINGS
from starkiln.llm.tables import EMBEDDINGS
from starkiln.sources.scratch import create_small_df
from tests.support import assert_same_rows, run_sql


def make_vectors_df(spark, rows, element_type="bigint"):
    df = create_small_df(spark, rows, f"vec_id bigint, vector array<{element_type}>")
    return df.withColumns(
        {name: F.lit("extra") for name in ("query", "score", "rank", "annulus", "row")}
    )


def brute_force_top_k(queries, rows, k, skip_own_id=True):
    results = []
    for query_id, query in queries:
        candidates = [row for row in rows if not (skip_own_id and row[0] == query_id)]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def make_clustered_vectors(size):
    rng = np.random.default_rng(5)
    centroids = rng.integers(-90, 90, (6, 8))
    return list(
        enumerate(
            (
                centroids[rng.integers(0, 6, size)] + rng.integers(-6, 7, (size, 8))
            ).tolist()
        )
    )


def test_search_is_exact_with_many_duplicate_vectors(spark, like_a_cluster):
    rows = make_clustered_vectors(2000)
    rows += [(2000 + i, rows[0][1]) for i in range(1000)]
    index = PivotIndex.build(
        make_vectors_df(spark, rows), block_rows=50, sample_rows=300
    )
    result_df = index.search(
        make_vectors_df(spark, rows[::60]), k=7, skip_own_id=True, wave_queries=30
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows[::60], rows, 7)
    assert index.blocks.selectExpr(
        "max(size(rows)) < 100", "sum(size(rows))"
    ).first() == (True, 3000)


def test_triangle_inequality_prunes_distant_annuli(spark):
    rows = make_clustered_vectors(4000)
    directory = PivotIndex.build(make_vectors_df(spark, rows)).directory
    query = max(rows, key=lambda row: np.linalg.norm(row[1]))
    kth_score = float(brute_force_top_k([query], rows, 5)[-1][-1])
    probes = list(
        directory.route(
            [pa.record_batch({"vector": [query[1]], "to_beat": [kth_score]})], 0, 10_000
        )
    )
    assert 0 < len(probes) <= len(directory.annulus) / 2


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [0.5, -1.0]),
        (1, [0.5, -1.0]),
        (2, [0.0, 0.0]),
        (3, [2.0]),
        (4, []),
        (5, [-3.0, 0.25, 1.0]),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows, "double")
    higher_dim_query = (10, [1.0, 1.0, 1.0, 99.0])
    result_df = PivotIndex.build(vectors_df).search(
        vectors_df.union(make_vectors_df(spark, [higher_dim_query], "double")), k=10
    )
    assert collect_sorted(result_df) == brute_force_top_k(
        [*valid_rows, higher_dim_query], valid_rows, 10, skip_own_id=False
    )


def test_scores_stay_exact_beyond_double_precision(spark):
    rows = [(i, [2**30, i]) for i in range(1, 9)]
    result_df = PivotIndex.build(make_vectors_df(spark, rows)).search(
        make_vectors_df(spark, rows[:1]), k=3, skip_own_id=True
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows[:1], rows, 3)


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [0])], [(1, [0])])]
)
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows, queries):
    assert (
        PivotIndex.build(make_vectors_df(spark, rows))
        .search(make_vectors_df(spark, queries), k=3, skip_own_id=True)
        .count()
        == 0
    )


def test_nearest_embeddings_match_brute_force_and_sql(spark, data_dir):
    rows = [
        (row[0], [math.floor(256 * x) for x in row[1]])
        for row in EMBEDDINGS.read(spark, data_dir).collect()
    ]
    result_df = nearest_embeddings(spark, data_dir)
    assert collect_sorted(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 50 == 0], rows, 5
    )
    assert_same_rows(result_df, run_sql(data_dir, NEAREST_EMBEDDINGS))
