"""Tests for exact quantiles and IQR outlier detection against a sort-based reference implementation."""

import math
from random import Random
from statistics import fmean

import pytest

from starkiln.operators.group_quantiles import group_quantiles
from starkiln.operators.outliers import (
    find_quartiles,
    flag_outliers,
    trim_outliers_iteratively,
)
from starkiln.operators.quantiles import OrderStatistics, column_quantiles
from starkiln.plans.logistics.quality import iterative_outlier_trimming
from starkiln.plans.logistics.schema import METRICS
from starkiln.plans.logistics.silver_sql import SILVER_DEDUPLICATE
from starkiln.sources.scratch import create_small_df
from tests.support import quantile, run_sql

PROBABILITIES = (0, 0.01, 0.25, 1 / 3, 0.5, 0.75, 1)
ROW_COUNT = 1501


def make_distributions() -> dict[str, list]:
    rng = Random(3)
    samplers = {
        "normal": lambda: rng.gauss(0, 1),
        "narrow": lambda: 1e15 + rng.random() * 50,
        "last_bits": lambda: 1e300 + rng.randrange(900) * math.ulp(1e300),
        "subnormal": lambda: rng.randrange(-900, 900) * 5e-324,
        "all_magnitudes": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        "one_third_equal": lambda: rng.choice(
            [7.0, 7 + rng.random() / 1e6, 7 - rng.random() / 1e6]
        ),
        "zeros_and_gaps": lambda: rng.choice(
            [0.0, -0.0, 1.0, -1.0, None, math.nan, math.inf, -math.inf]
        ),
        "constant": lambda: 0.1,
        "missing": lambda: None,
    }
    return {
        name: [sampler() for _ in range(ROW_COUNT)]
        for name, sampler in samplers.items()
    }


def table(spark, columns: dict[str, list]):
    schema = ", ".join(f"`{name}` double" for name in columns)
    return create_small_df(
        spark, zip(*columns.values(), strict=True), schema
    ).repartition(3)


def test_quantiles_exactly_match_sort_based_reference(spark):
    columns = make_distributions()
    expected = {
        name: [quantile(values, p) for p in PROBABILITIES]
        for name, values in columns.items()
    }
    assert (
        column_quantiles(table(spark, columns), list(columns), PROBABILITIES)
        == expected
    )


def test_approximate_quantiles_stay_within_rank_error(spark):
    columns = make_distributions()
    del columns["missing"]
    for name, actual in column_quantiles(
        table(spark, columns), list(columns), (0.25, 0.4), rank_error=0.3
    ).items():
        values = columns[name]
        assert quantile(values, 0) <= actual[0] <= quantile(values, 0.55)
        assert (
            max(actual[0], quantile(values, 0.1)) <= actual[1] <= quantile(values, 0.7)
        )


def test_rank_range_includes_both_bounds(spark):
    values = make_distributions()["narrow"]
    lower, upper = sorted(values[:2])
    rank_range = OrderStatistics(table(spark, {"a.b": values}), ["a.b"]).spans_within(
        {"a.b": (lower, upper)}
    )["a.b"]
    assert rank_range == range(
        sum(value < lower for value in values), sum(value <= upper for value in values)
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "sortable_rows", [100, ROW_COUNT], ids=["with_large_groups", "all_small"]
)
def test_group_quantiles(spark, sortable_rows):
    columns, rng = make_distributions(), Random(5)
    groups = [
        rng.choice([1.0, None, float(rng.randrange(2, 300))]) for _ in range(ROW_COUNT)
    ]
    df = table(spark, {"group": groups, **columns})
    actual = group_quantiles(df, ["group"], list(columns), (0.25, 0.75), sortable_rows)

    def compute_quartiles(group, values):
        group_values = [
            value for key, value in zip(groups, values, strict=True) if key == group
        ]
        return (
            None
            if quantile(group_values, 0) is None
            else [quantile(group_values, 0.25), quantile(group_values, 0.75)]
        )

    assert dict(actual.collect()) == {
        key: [compute_quartiles(key, values) for values in columns.values()]
        for key in set(groups)
    }


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    df = table(spark, {"on": [1, 2, 3, 4, 7, None], "beyond": [1, 2, 3, 4, 8, None]})
    flagged = (
        flag_outliers(df, find_quartiles(df, df.columns), "is_").orderBy("on").collect()
    )
    assert [(row.is_on, row.is_beyond) for row in flagged] == [(False, False)] * 5 + [
        (False, True)
    ]


def reference_trim_outliers(values: list) -> tuple:
    remaining = values = [value for value in values if value is not None]
    if not values:
        return 0, 0, 0, None, None, None
    iterations = 0
    while True:
        q1 = quantile(remaining, 0.25)
        q3 = quantile(remaining, 0.75)
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inliers = [value for value in remaining if lower <= value <= upper]
        if inliers == remaining:
            return (
                iterations,
                len(remaining),
                len(values) - len(remaining),
                lower,
                upper,
                pytest.approx(fmean(remaining)),
            )
        remaining, iterations = inliers, iterations + 1


def test_outlier_trimming_has_no_iteration_limit(spark):
    columns = {
        "doubling": [2.0**power for power in range(200)],
        "mostly_equal": [5.0] * 190 + list(range(10)),
    }
    actual = {
        row[0]: row[1:]
        for row in trim_outliers_iteratively(
            table(spark, columns), list(columns)
        ).collect()
    }
    assert actual == {
        name: reference_trim_outliers(values) for name, values in columns.items()
    }
    assert actual["doubling"][0] > 10


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_event_metric_trimming_matches_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    events = run_sql(folder, SILVER_DEDUPLICATE)
    actual = {
        row[0]: row[1:] for row in iterative_outlier_trimming(spark, folder).collect()
    }
    assert actual == {
        name: reference_trim_outliers(events[name].to_pylist()) for name in METRICS
    }
