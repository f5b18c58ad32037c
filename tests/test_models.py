"""Models are evaluated on held-out data and must score every row, even with little or no training data."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkiln.operators.learning import area_under_roc
from starkiln.plans.logistics import (
    error_scoring,
    geography,
    geography_sql,
    models,
    silver_sql,
)
from starkiln.plans.logistics.schema import METRICS, OUTLIER_FLAGS
from starkiln.plans.logistics.silver import read_events
from starkiln.plans.pharmacy import forecast, sales_sql
from starkiln.plans.pharmacy.sales import BRANCHES, read_sales
from starkiln.sources.scratch import create_small_df
from tests.support import assert_same_rows, rows_of, run_sql

AFTER_CUTOFF_FILTER = "event_time >= TIMESTAMP_NTZ '2024-07-01'"


def test_delay_risk_has_good_auc_and_calibration_without_label_leakage(spark, data_dir):
    events = read_events(spark, data_dir)
    flipped_df = events.withColumn(
        "logistics_delay",
        F.expr(f"logistics_delay != coalesce({AFTER_CUTOFF_FILTER}, false)"),
    )
    scored, quality = models.score_delay_risk(
        flipped_df.drop("shipment_status", "logistics_delay_reason")
    )
    _, flipped_labels, probability = np.array(scored.collect()).T
    delayed = flipped_labels == 0
    auc = (probability[delayed, None] > probability[None, ~delayed]).mean()
    assert auc > 0.75 and probability.mean() == pytest.approx(delayed.mean(), abs=0.03)
    assert quality.area_under_roc == pytest.approx(1 - auc, abs=1e-9)


@pytest.mark.usefixtures("like_a_cluster")
def test_auc_distinguishes_nearly_equal_scores(spark):
    df = create_small_df(
        spark,
        [(False, 0.5), (True, 0.5 + 1e-12), (True, 0.1), (False, 0.1)],
        "label boolean, p double",
    )
    assert area_under_roc(df, "label", "p") == 2.5 / 4
    assert area_under_roc(df.filter("label"), "label", "p") is None


def test_waiting_time_beats_median_baseline_without_label_leakage(spark, data_dir):
    events = read_events(spark, data_dir)
    scored, quality = models.score_waiting_time(events)
    _, actual, predicted = np.array(scored.dropna().collect()).T
    median = np.median(
        events.filter(f"NOT {AFTER_CUTOFF_FILTER}")
        .select("waiting_time")
        .dropna()
        .collect()
    )
    assert quality.model_error == pytest.approx(abs(actual - predicted).mean())
    assert quality.median_error == pytest.approx(abs(actual - median).mean())
    assert quality.model_error < 0.93 * quality.median_error

    masked_scored, _ = models.score_waiting_time(
        events.withColumn(
            "waiting_time", F.expr(f"if({AFTER_CUTOFF_FILTER}, 0, waiting_time)")
        )
    )
    assert_same_rows(masked_scored.drop("waiting_time"), scored.drop("waiting_time"))


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "highest"),
    [(models.delay_risk_model, 1), (models.waiting_time_model, 1e6)],
)
def test_every_event_after_cutoff_gets_a_valid_score(
    spark, request, folder, query, highest
):
    folder = request.getfixturevalue(folder)
    scored = query(spark, folder).collect()
    holdout_events = run_sql(
        folder,
        f"WITH {silver_sql.CLEAN_EVENTS} FROM events WHERE event_time >= '2024-07-01'",
    )
    assert sorted(row.row_id for row in scored) == sorted(
        holdout_events["row_id"].to_pylist()
    )
    assert all(0 <= row[-1] <= highest for row in scored)


def test_delay_risk_is_robust_to_frequent_extreme_values(spark, data_dir):
    extreme_humidity = F.expr(
        "CASE row_id % 20 WHEN 0 THEN 1e308 WHEN 1 THEN -1e308 ELSE humidity END"
    )
    _, quality = models.score_delay_risk(
        read_events(spark, data_dir).withColumn("humidity", extreme_humidity)
    )
    assert quality.area_under_roc > 0.75


@pytest.mark.parametrize("training_rows", [0, 1, 3])
@pytest.mark.parametrize(
    ("score", "highest"),
    [(models.score_delay_risk, 1), (models.score_waiting_time, 1e6)],
)
def test_models_handle_empty_or_tiny_training_sets(
    spark, small_dir, score, highest, training_rows
):
    events = read_events(spark, small_dir)
    scored, _ = score(
        events.filter(AFTER_CUTOFF_FILTER).union(
            events.filter(f"NOT {AFTER_CUTOFF_FILTER}")
            .orderBy("row_id")
            .limit(training_rows)
        )
    )
    assert all(0 <= row[-1] <= highest for row in scored.collect())


def test_forecast_beats_prior_year_baseline_without_data_leakage(spark, data_dir):
    sales = read_sales(spark, data_dir)
    branches = BRANCHES.read(spark, data_dir)
    forecasts, errors = forecast.forecast_units(sales, branches, 2024, 10)
    monthly_sql = f"WITH {sales_sql.SALES} SELECT id_sucursal, anio, mes, {sales_sql.TOTALS} FROM sales GROUP BY ALL"
    units = Counter(
        {row[:3]: row[3] or 0 for row in rows_of(run_sql(data_dir, monthly_sql))}
    )
    rows = forecasts.collect()
    assert len(rows) == 3 * branches.count() and all(
        row.actual_units == units[row[:3]] for row in rows
    )
    assert errors.forecast == pytest.approx(
        sum((row.actual_units - row.forecast_units) ** 2 for row in rows)
    )
    assert errors.last_year == sum(
        (row.actual_units - units[row.id_sucursal, 2023, row.mes]) ** 2 for row in rows
    )
    assert errors.forecast < 0.7 * errors.last_year

    history_only_forecasts, _ = forecast.forecast_units(
        sales.filter("anio * 100 + mes < 202410"), branches, 2024, 10
    )
    assert_same_rows(
        history_only_forecasts.drop("actual_units"), forecasts.drop("actual_units")
    )


@pytest.mark.parametrize("history", ["true", "unidades < 0", "false"])
def test_forecast_is_never_negative_or_missing(spark, awkward_dir, history):
    branches = BRANCHES.read(spark, awkward_dir)
    forecasts, _ = forecast.forecast_units(
        read_sales(spark, awkward_dir).filter(history), branches, 2024, 11
    )
    rows = forecasts.collect()
    assert len(rows) == 3 * branches.count() and {row[1:3] for row in rows} == {
        (2024, 11),
        (2024, 12),
        (2025, 1),
    }
    assert all(0 <= row.forecast_units < math.inf for row in rows)


def assert_stable_zones(zones, positions: np.ndarray) -> float:
    """Assert that clustering converged and return the ratio of within-cluster to total sum of squares."""
    zones = sorted(zones.collect())
    centroids = np.array([zone[1:3] for zone in zones])
    assert [zone.zone_no for zone in zones] == list(
        range(1, min(12, len(np.unique(positions, axis=0))) + 1)
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    squared_distances = ((positions[:, None] - centroids) ** 2).sum(axis=2)
    for index, zone in enumerate(zones):
        members = positions[squared_distances.argmin(axis=1) == index]
        assert (
            zone.events == len(members)
            and math.dist(members.mean(axis=0), centroids[index]) <= 0.05
        )
    return squared_distances.min(axis=1).sum() / (
        ((positions - positions.mean(axis=0)) ** 2).sum() or 1
    )


def test_event_location_zones_explain_most_variance(spark, data_dir):
    positions = np.array(
        rows_of(
            run_sql(data_dir, geography_sql.EVENT_LOCATIONS).select(
                ["latitude", "longitude"]
            )
        )
    )
    assert (
        assert_stable_zones(geography.event_location_zones(spark, data_dir), positions)
        < 0.07
    )


@pytest.mark.parametrize(
    "positions",
    [
        [(0.1, 0.1)] * 7,
        [(0.0, 0.0)] * 50 + [(0.001, 0.0), (80.0, -170.0)],
        [(i / 1e4, 1.0) for i in range(14)],
    ],
    ids=["one_place", "three_places", "all_in_one_cell"],
)
def test_zone_count_drops_only_with_too_few_distinct_positions(spark, positions):
    rows = [(*position, True) for position in positions] + [
        (91.0, 0.0, True),
        (None, 0.0, True),
    ]
    events = create_small_df(
        spark, rows, "latitude double, longitude double, logistics_delay boolean"
    )
    assert_stable_zones(geography.cluster_operating_zones(events), np.array(positions))


def test_sparse_remote_regions_get_zones_despite_many_denser_cells(spark):
    dense_positions = [
        (latitude / 2, longitude / 2)
        for latitude in range(65)
        for longitude in range(65)
    ] * 2
    remote_corners = [
        (-70, -150),
        (-70, -60),
        (-70, 40),
        (-70, 150),
        (80, -150),
        (80, 150),
    ]
    sparse_positions = [
        (south + i // 15 / 2, west + i % 15 / 2)
        for south, west in remote_corners
        for i in range(225)
    ]
    rows = [(*position, False) for position in dense_positions + sparse_positions]
    events = create_small_df(
        spark, rows, "latitude double, longitude double, logistics_delay boolean"
    )
    zones = geography.cluster_operating_zones(events)
    assert {(south + 3.5, west + 3.5, 225) for south, west in remote_corners} <= {
        (round(zone.center_latitude, 1), round(zone.center_longitude, 1), zone.events)
        for zone in zones.collect()
    }


def test_empty_input_returns_no_zones(spark, empty_dir):
    assert geography.event_location_zones(spark, empty_dir).collect() == []


def test_injected_errors_score_higher_than_valid_outliers(spark):
    rng = np.random.default_rng(0)
    values = {name: rng.normal(50, 3, 5000).round(2) for name in METRICS}
    values["temperature"] -= 30
    values["user_transaction_amount"] = rng.lognormal(5, 0.6, 5000).round(2)
    values["inventory_level"] = (
        values["asset_utilization"] * 5 + rng.normal(0, 2, 5000)
    ).round(2)
    # Inject errors: an out-of-range humidity, a sentinel value, and an inventory level inconsistent with utilization.
    values["humidity"][0] = 101
    values["temperature"][1:31] = 0
    values["inventory_level"][31], values["asset_utilization"][31] = 310, 50
    values["inventory_level"][32], values["asset_utilization"][32] = 310.1, 62
    readings = np.column_stack(list(values.values())).tolist()
    rows = [
        (row_id, "T", datetime(2024, 1, 1), *metrics)
        for row_id, metrics in enumerate(readings)
    ]
    metric_columns = ", ".join(f"{name} double" for name in values)
    schema = (
        f"row_id bigint, asset_id string, event_time timestamp_ntz, {metric_columns}"
    )
    scored = {
        row.row_id: row
        for row in error_scoring.score_outliers(
            create_small_df(spark, rows, schema)
        ).collect()
    }

    assert [
        (scored[row_id].suspect_metric, scored[row_id].evidence)
        for row_id in (0, 1, 31)
    ] == [
        ("humidity", "impossible"),
        ("temperature", "repeated"),
        ("inventory_level", "unexplained"),
    ]
    assert min(scored[row_id].error_score for row_id in range(32)) > 0.8
    assert (
        32 in scored
        and max(row.error_score for row_id, row in scored.items() if row_id >= 32) < 0.2
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_error_scores_cover_exactly_the_flagged_events(spark, request, folder):
    folder = request.getfixturevalue(folder)
    scored = error_scoring.outlier_error_scoring(spark, folder).toArrow()
    flag_count_expr = " + ".join(f"{flag}::INT" for flag in OUTLIER_FLAGS)
    flagged_sql = f"SELECT row_id, {flag_count_expr} AS flagged_metrics FROM ({silver_sql.SILVER_CLEAN}) WHERE flagged_metrics > 0"
    assert_same_rows(
        scored.select(["row_id", "flagged_metrics"]), run_sql(folder, flagged_sql)
    )
    assert all(0 <= score <= 1 for score in scored["error_score"].to_pylist())
