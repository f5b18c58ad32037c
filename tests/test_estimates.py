"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from starkiln.operators.sketches import (
    estimate_cardinalities,
    estimate_quantiles,
    frequent_values,
)
from starkiln.plans.logistics import estimates, silver_sql
from starkiln.plans.logistics.schema import CATEGORIES, EVENT_COLUMNS, METRICS
from starkiln.plans.pharmacy.reports import pharmacy_approx_customers
from starkiln.plans.pharmacy.reports_sql import EXACT_CUSTOMERS
from tests.support import rows_of, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, p, relative_error):
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (p + relative_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (p - relative_error) * len(values) - 1
    )


def test_approx_outlier_fences(spark, folder):
    events = run_sql(folder, silver_sql.SILVER_DEDUPLICATE)
    report = estimates.approx_outlier_fences(spark, folder).collect()
    assert [row.metric for row in report] == list(METRICS)
    for row in report:
        values = events[row.metric].drop_null().to_pylist()
        assert row.value_count == len(values)
        assert row.outlier_count == sum(
            not row.lower_fence <= value <= row.upper_fence for value in values
        )
        if values:
            assert_near_rank(row.q1, values, 0.25, 0.001)
            assert_near_rank(row.q3, values, 0.75, 0.001)
            assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        else:
            assert row.q1 is row.lower_fence is None


def test_approx_waiting_time_quartiles_per_asset(spark, folder):
    waiting_times_by_asset = defaultdict(list)
    events = run_sql(folder, silver_sql.SILVER_DEDUPLICATE)
    for asset_id, waiting_time in rows_of(
        events.select(["asset_id", "waiting_time"]).drop_null()
    ):
        waiting_times_by_asset[asset_id].append(waiting_time)
    report = estimates.approx_asset_wait_quartiles(spark, folder).collect()
    assert sorted(row.asset_id for row in report) == sorted(waiting_times_by_asset)
    for row in report:
        values = waiting_times_by_asset[row.asset_id]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for estimate, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_rank(estimate, values, p, 0.01)


def test_approx_column_cardinalities(spark, folder):
    raw_events = run_sql(folder, "FROM shipment_events")
    report = estimates.approx_column_cardinalities(spark, folder).collect()
    assert [row.column_name for row in report] == list(EVENT_COLUMNS)
    for name, count, estimate in report:
        non_null_values = raw_events[name].drop_null().to_pylist()
        values = [
            value
            for value in non_null_values
            if isinstance(value, str) or math.isfinite(value)
        ]
        assert (count, estimate) == (
            len(values),
            pytest.approx(len(set(values)), rel=0.05),
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_approx_frequent_values(spark, folder):
    typed_events = run_sql(folder, silver_sql.SILVER_CONVERT_TYPES)
    report = estimates.approx_frequent_values(spark, folder).collect()
    for column in CATEGORIES:
        counts = Counter(typed_events[column].drop_null().to_pylist())
        approx_counts = {
            value: estimate for name, value, estimate in report if name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        } <= set(approx_counts)
        for value, estimate in approx_counts.items():
            assert (
                counts[value] >= 0.005 * counts.total() >= abs(estimate - counts[value])
            )


def test_approx_customer_counts(spark, folder):
    exact_counts = {
        row[:-1]: row[-1] for row in rows_of(run_sql(folder, EXACT_CUSTOMERS))
    }
    approx_counts = {
        row[:-1]: row[-1] for row in rows_of(pharmacy_approx_customers(spark, folder))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.usefixtures("like_a_cluster")
def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id < 3100 THEN -3 ELSE id END AS value"
    df = spark.range(300_000, numPartitions=12).selectExpr(value_expr)
    approx_counts = {
        value: estimate
        for _, value, estimate in frequent_values(df, ["value"], 0.01).collect()
    }
    assert approx_counts == pytest.approx({"-1": 3000, "-3": 3056}, abs=1500)
    assert estimate_cardinalities(
        df, ["value"]
    ).first().distinct_estimate == pytest.approx(292_747, rel=0.03)
    quartiles = estimate_quantiles(
        spark.range(300_000, numPartitions=12), ["id"], (0.25, 0.75), 0.001
    )
    assert quartiles["id"] == pytest.approx([75_000, 225_000], abs=300)
