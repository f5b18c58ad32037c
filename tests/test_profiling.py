"""Tests for edge cases where Spark's built-in statistics fail or give misleading results."""

import numpy as np
import pytest

from starkiln.operators.correlation import correlations, fit_least_squares
from starkiln.operators.profiling import (
    profile_columns,
    describe,
    duplicate_rows,
    histogram,
    value_counts,
)
from starkiln.sources.scratch import create_small_df
from tests.support import rows_of


def column(spark, values):
    return create_small_df(spark, [(value,) for value in values], "value double")


def test_profiling_handles_column_names_with_dots_and_accents(spark):
    df = create_small_df(
        spark,
        [(1, "a"), (2, None), (3, "b"), (4, "b")],
        "`tamaño.cm` int, `a b` string",
    )
    assert rows_of(profile_columns(df)) == [
        (1, "tamaño.cm", "int", 4, 4, 0),
        (2, "a b", "string", 4, 3, 1),
    ]
    assert rows_of(describe(df)) == [
        ("tamaño.cm", 4, 2.5, pytest.approx(1.2909944), 1.0, 1.75, 2.5, 3.25, 4.0)
    ]
    assert value_counts(df, "a b").collect() == [("b", 2), ("a", 1)]
    assert duplicate_rows(df).isEmpty()


def test_describe_is_empty_without_numeric_columns(spark):
    assert describe(create_small_df(spark, [("a",)], "text string")).collect() == []


@pytest.mark.parametrize(
    "values", [[0.0, 10.0], [4.0] * 3, [i / 10 for i in range(31)]], ids=str
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, 30)
    bins = (
        histogram(column(spark, [*values, None]), "value", 30)
        .orderBy("bin_no")
        .collect()
    )
    assert bins == list(zip(range(1, 31), edges[:-1], edges[1:], counts, strict=True))


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id AS x", "0.1D AS constant", "if(id = 0, 1, NULL) AS single"
    )
    actual = correlations(df, [("x", "constant"), ("x", "single"), ("x", "x")])
    assert rows_of(actual) == [
        ("x", "constant", 1000, None),
        ("x", "single", 1, None),
        ("x", "x", 1000, 1.0),
    ]


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(0)
    features = rng.normal([0, 1e4, 5], [1, 100, 0.01], (200, 3))
    target = features @ [2, -0.5, 30] + rng.normal(size=200)
    df = create_small_df(
        spark,
        np.column_stack([target, features]).tolist(),
        "y double, a double, b double, c double",
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(200), features]), target
    )
    expected = [200, *coefficients, np.sqrt(rss / 200), 1 - rss / 200 / target.var()]
    assert list(fit_least_squares(df, "y", ["a", "b", "c"]).first()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("second_input", ["0.1D", "id * 0.3D + 1"])
def test_rank_deficient_fit_is_null(spark, second_input):
    df = spark.range(50).selectExpr("sqrt(id) AS y", "id AS a", f"{second_input} AS b")
    assert fit_least_squares(df, "y", ["a", "b"]).first() == (
        50,
        None,
        None,
        None,
        None,
        None,
    )


def test_constant_target_fits_with_null_r_squared(spark):
    fit = fit_least_squares(
        spark.range(50).selectExpr("0.1D AS y", "id AS a"), "y", ["a"]
    ).first()
    assert fit[:4] == pytest.approx((50, 0.1, 0, 0)) and fit.r_squared is None
