"""Tests for star schema measures: slicers, measure-level filter overrides and referential integrity checks."""

import pytest

from starkiln.errors import BadDataError, SchemaError
from starkiln.operators import relationships
from starkiln.plans.logistics.dashboard import query_star
from starkiln.plans.logistics.gold import load_gold
from starkiln.plans.logistics.schema import SHIPMENT_EVENTS, Warehouse
from starkiln.plans.logistics.silver import write_unflagged_silver
from starkiln.sources.scratch import create_small_df
from tests.support import rows_of, make_source_df


@pytest.fixture(scope="module")
def star(spark):
    columns = (
        "row_id",
        "asset_id",
        "event_time",
        "shipment_status",
        "logistics_delay",
        "waiting_time",
    )
    events = [
        (1, "A", "2023-01-01 10:00:00", "Delivered", 0, 10),
        (2, "A", "2024-01-01 10:00:00", "Delayed", 1, 30),
        (3, "B", "2024-02-01 10:00:00", "Delivered", 1, None),
        (4, None, None, None, 0, 50),
    ]
    rows = [dict(zip(columns, event, strict=True), ingested_at="1") for event in events]
    warehouse = Warehouse.temporary(spark)
    write_unflagged_silver(make_source_df(spark, SHIPMENT_EVENTS, rows), warehouse)
    load_gold(warehouse)
    return warehouse.gold.current()


def test_status_slicer_does_not_affect_status_counts_or_total_assets(star):
    measures = [
        "events",
        "mean_waiting_time",
        "status_delivered",
        "status_delayed",
        "total_assets",
    ]
    assert query_star(star, measures).collect() == [(4, 30.0, 2, 1, 2)]
    assert query_star(
        star, measures, slicers={"shipment_status": ["Delivered"]}
    ).collect() == [(2, 10.0, 2, 1, 2)]


def test_non_status_slicers_filter_status_counts_but_only_asset_slicers_filter_total_assets(
    star,
):
    measures = ["events", "status_delivered", "total_assets"]
    assert query_star(
        star, measures, slicers={"year": [2023], "month": []}
    ).collect() == [(1, 1, 2)]
    assert query_star(star, measures, slicers={"asset_id": ["B", None]}).collect() == [
        (1, 1, 1)
    ]


def test_counts_are_zero_and_other_measures_are_null_when_no_events_match(star):
    measures = [
        "events",
        "undelayed_events",
        "delayed_share",
        "mean_waiting_time",
        "total_demand_forecast",
    ]
    assert query_star(star, measures, slicers={"year": [1999]}).collect() == [
        (0, 0, None, None, None)
    ]


def test_measure_filter_overrides_grouping_and_slicer_on_same_column(star):
    result_df = query_star(
        star,
        ["events", "status_delivered"],
        ["shipment_status"],
        {"shipment_status": ["Delayed"]},
    )
    assert result_df.collect() == [("Delayed", 1, 2)]
    assert rows_of(query_star(star, ["delayed_events"], ["logistics_delay"])) == [
        (False, 2),
        (True, 2),
    ]


def test_group_by_asset(star):
    result_df = query_star(star, ["total_assets", "events"], ["asset_id"])
    assert rows_of(result_df) == [("A", 1, 2), ("B", 1, 1), (None, 0, 1)]
    assert query_star(star, ["total_assets"], slicers={"asset_key": [2]}).collect() == [
        (1,)
    ]


def test_query_reads_only_required_dimensions(star):
    files = query_star(star, ["mean_waiting_time"], ["traffic_status"]).inputFiles()
    assert {table for table in star if any(table in path for path in files)} == {
        "fact_envio_evento",
        "dim_trafico",
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_slicer_accepts_scalar_value(star):
    assert query_star(
        star, ["events"], slicers={"weekday": "Sunday", "asset_id": None}
    ).collect() == [(1,)]
    assert query_star(
        star, ["events"], slicers={"logistics_delay": False, "asset_id": "A"}
    ).collect() == [(1,)]


def test_rejects_unknown_measures_and_columns(star):
    with pytest.raises(SchemaError, match="profit"):
        query_star(star, ["profit"])
    with pytest.raises(SchemaError, match="country"):
        query_star(star, by=["country"])


@pytest.fixture
def broken(spark):
    return {
        "fact": create_small_df(
            spark, [(1,), (1,), (1,), (2,), (9,), (9,), (None,)], "key int"
        ),
        "dimension": create_small_df(
            spark, [(1,), (2,), (2,), (2,), (3,)], "key bigint"
        ),
    }


RELATIONSHIP = relationships.Relationship("fact", "key", "dimension")


def test_audit_detects_all_key_violation_types(broken):
    assert relationships.audit_relationships(broken, [RELATIONSHIP]).collect() == [
        ("key", 5, 7, 1, 2, 2, 1, 3)
    ]


def test_key_violations_fail_integrity_checks(broken):
    with pytest.raises(BadDataError, match="1 null, 2 orphaned and 2 repeated"):
        relationships.require_one_parent(broken, [RELATIONSHIP])
    with pytest.raises(BadDataError, match=r"dimension\.key .* 3 row"):
        relationships.require_unique_keys(broken, [RELATIONSHIP])
