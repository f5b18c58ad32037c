"""Small synthetic test cases with hand-computed results, independent of the reference SQL."""

from datetime import datetime
from decimal import Decimal

import pytest

from starkiln.operators.numbering import add_running_total
from starkiln.operators.profiling import duplicate_rows
from starkiln.plans.logistics import bronze, quality, silver, timelines
from starkiln.plans.logistics.schema import EVENT_LAYOUT, LANDING_LINES, SHIPMENT_EVENTS
from starkiln.plans.pharmacy import catalogue, warehouse
from starkiln.plans.pharmacy.sales import (
    BRANCHES,
    PRODUCT_CHANGES,
    PRODUCTS,
    SALES_LINES,
)
from starkiln.sources.scratch import create_small_df
from tests.support import rows_of, make_source_df

JANUARY, MARCH, MAY, JULY = (datetime(2024, month, 1) for month in (1, 3, 5, 7))


@pytest.fixture
def given(spark, tmp_path):
    def write_source_table(source, columns: str, *rows: tuple) -> str:
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        make_source_df(spark, source, records).coalesce(1).write.parquet(
            source.path(tmp_path)
        )
        return str(tmp_path)

    return write_source_table


@pytest.fixture
def pharmacy(given):
    given(BRANCHES, "id_sucursal", (1,))
    given(
        PRODUCTS,
        "id_producto laboratorio tipo",
        (1, "Alfa", "general"),
        (2, None, None),
    )
    changes = [
        (1, 1, MARCH, "Overruled", "general"),
        (2, 1, MARCH, "Beta", "general"),
        (2, 1, MARCH, "Beta", "general"),
        (3, 1, JULY, "Alfa", "general"),
        (4, 1, MAY, "Beta", "general"),
        (5, 2, MAY, None, None),
        (6, 3, MAY, "New", None),
    ]
    given(
        PRODUCT_CHANGES,
        "id_cambio id_producto vigente_desde laboratorio tipo",
        *changes,
    )
    sales = [
        (1, 1, 1, JANUARY, JANUARY, 1, Decimal("1.50")),
        (1, 1, 1, JANUARY, JANUARY, 1, Decimal("1.50")),
        (2, 1, 1, MARCH, MARCH, 5, Decimal("7.00")),
        (3, 1, 1, MARCH, JULY, -2, None),
        (4, 2, 1, JULY, JULY, None, None),
        (5, 3, 1, JULY, JULY, 9, Decimal("9.00")),
        (6, 1, 2, JULY, JULY, 9, Decimal("9.00")),
    ]
    return given(
        SALES_LINES,
        "id_venta id_producto id_sucursal vendido_en recibido_en unidades monto_vendido",
        *sales,
    )


def test_product_history_adds_version_only_on_attribute_change(spark, pharmacy):
    history_df = catalogue.pharmacy_product_history(spark, pharmacy)
    columns = (
        "id_producto",
        "version_no",
        "laboratorio",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert rows_of(history_df.select(*columns)) == [
        (1, 1, "Alfa", None, MARCH, False),
        (1, 2, "Beta", MARCH, JULY, False),
        (1, 3, "Alfa", JULY, None, True),
        (2, 1, None, None, None, True),
        (3, 1, "New", MAY, None, True),
    ]


def test_sale_at_change_timestamp_uses_new_product_class(spark, pharmacy):
    assert rows_of(catalogue.pharmacy_sales_by_historic_class(spark, pharmacy)) == [
        ("Alfa", "general", 2024, 1, 1, 1, Decimal("1.50")),
        ("Beta", "general", 2024, 1, 2, 3, Decimal("7.00")),
        (None, None, 2024, 3, 1, None, None),
    ]


def test_late_arriving_return_updates_daily_fact(spark, pharmacy):
    assert rows_of(warehouse.pharmacy_fact_upsert(spark, pharmacy)) == [
        (1, JANUARY.date(), 1, 1, Decimal("1.50"), "unchanged"),
        (1, MARCH.date(), 1, 3, Decimal("7.00"), "updated"),
        (2, JULY.date(), 1, None, None, "inserted"),
    ]


@pytest.fixture
def fleet(given):
    events = [
        (1, "2", "b.csv", "A", str(JANUARY), "Delayed"),
        (2, "1", "a.csv", " A\t", str(JANUARY), "In Transit"),
        (3, "2", "b.csv", "A", str(JANUARY), "In Transit "),
        (4, "2", "b.csv", "A", str(JULY), "In Transit"),
        (5, "3", "c.csv", "A", str(MAY), None),
        (6, "3", "c.csv", "A", str(MARCH), None),
        (7, "3", "c.csv", "B", "not a time", "Delivered"),
        (8, "3", "c.csv", "B", None, "Delivered"),
    ]
    given(
        SHIPMENT_EVENTS,
        "row_id ingested_at source_file asset_id event_time shipment_status",
        *events,
    )
    lines = [
        (1, "new.csv", "Asset_ID,Timestamp,Humidity,zone,Note"),
        (2, "new.csv", f"A,{JANUARY},1"),
        (3, "new.csv", f"C,{JANUARY},2"),
        (4, "new.csv", f"C,{JANUARY},3"),
        (5, "new.csv", ""),
        (6, "new.csv", f"D,{JANUARY},damp"),
        (7, "a.CSV", "Asset_ID"),
        (8, "other.csv", ",".join(EVENT_LAYOUT)),
    ]
    return given(LANDING_LINES, "line_id file_name line_text", *lines)


def test_status_history_groups_consecutive_nulls_and_orders_by_event_time(spark, fleet):
    columns = (
        "asset_id",
        "version_no",
        "shipment_status",
        "valid_from",
        "valid_to",
        "is_current",
        "events",
    )
    assert rows_of(timelines.asset_status_history(spark, fleet).select(*columns)) == [
        ("A", 1, "In Transit", JANUARY, MARCH, False, 1),
        ("A", 2, None, MARCH, JULY, False, 2),
        ("A", 3, "In Transit", JULY, None, True, 1),
    ]


def test_duplicates_are_compared_after_type_casting(spark, fleet):
    columns = (
        "asset_id",
        "event_time",
        "row_count",
        "kept_row_id",
        "variants",
        "file_count",
    )
    assert rows_of(
        quality.silver_duplicate_conflicts(spark, fleet).select(*columns)
    ) == [
        ("A", JANUARY, 3, 2, 2, 2),
        ("B", None, 2, 7, 1, 1),
    ]


def test_merge_inserts_only_first_row_per_new_key(spark, fleet):
    merged_df = silver.silver_incremental_merge(spark, fleet).filter(
        "month(event_time) = 1"
    )
    assert rows_of(
        merged_df.select("asset_id", "humidity", "source_file", "is_new")
    ) == [
        ("A", None, "a.csv", False),
        ("C", 2.0, "new.csv", True),
    ]


def test_landing_audit_accounts_for_every_line(spark, fleet):
    missing_columns = ",".join(
        sorted(set(EVENT_LAYOUT) - {"Asset_ID", "Timestamp", "Humidity"})
    )
    assert rows_of(bronze.landing_file_audit(spark, fleet)) == [
        ("a.CSV", 1, False, False, None, None, None, None, None),
        ("new.csv", 6, True, True, missing_columns, "Note,zone", 3, 1, 2),
        ("other.csv", 1, True, False, "", "", 0, 0, 1),
    ]


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    df = create_small_df(
        spark,
        [("a", None), (None, "a"), ("b", None), ("b", None)],
        "x string, y string",
    )
    assert duplicate_rows(df).collect() == [("b", None, 1)]


@pytest.mark.usefixtures("like_a_cluster")
def test_running_total_spans_partitions_and_resets_per_group(spark):
    rows = [("hot", position, 2) for position in range(30)] + [
        (None, 1, 5),
        (None, 2, None),
        (None, 3, 1),
    ]
    df = create_small_df(spark, rows[::-1], "key string, place int, amount int")
    totals_df = add_running_total(
        df, ["place"], "amount", "before", by=["key"]
    ).orderBy("key", "place")
    assert [row.before for row in totals_df.collect()] == [0, 5, 5, *range(0, 60, 2)]
