"""Delivery withdrawal and line-level lineage tests with hand-computed results. Malformed CSV lines are synthetic."""

import pytest

from starkiln.errors import JobError, MissingInputError
from starkiln.plans.logistics import bronze, gold, lineage, refresh, silver
from starkiln.plans.logistics.schema import Warehouse
from starkiln.sources.landing import read_lines
from tests.support import rows_of

HEADER = "Timestamp,Asset_ID,Shipment_Status"
JANUARY, MARCH, MAY = (f"2024-{month:02d}-01 10:00:00" for month in (1, 3, 5))
FILES = {
    "_a.csv": [
        HEADER,
        f"{JANUARY},T1,Wrong",
        f"{MARCH},T2,Wrong",
        "never,T3,Wrong",
        '"open',
    ],
    "b.csv": [
        HEADER,
        f"{JANUARY}, T1 ,Delivered",
        "",
        f"{JANUARY},T1,Late",
        f"{MAY},T4,Delayed",
        ",T3,Lost",
    ],
    ".notes.txt": ["call the sender"],
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    for file_name, lines in FILES.items():
        (tmp_path / "landing" / file_name).write_text("\n".join(lines))
    return tmp_path / "landing"


def test_lineage_covers_every_line_in_landing_directory(spark, landing):
    lineage_df = lineage.logistics_lineage_trace(spark, str(landing.parent))
    assert lineage_df.orderBy("file_name", "line_id").drop("line_id").collect() == [
        (".notes.txt", "ignored", None, None),
        ("_a.csv", "skipped", None, None),
        ("_a.csv", "kept", 1, 1),
        ("_a.csv", "kept", 2, 2),
        ("_a.csv", "kept", 3, 3),
        ("_a.csv", "rejected", None, None),
        ("b.csv", "skipped", None, None),
        ("b.csv", "duplicate", 4, 1),
        ("b.csv", "skipped", None, None),
        ("b.csv", "duplicate", 5, 1),
        ("b.csv", "kept", 6, 6),
        ("b.csv", "duplicate", 7, 3),
    ]


def test_withdrawal_restores_dropped_duplicates_and_persists_across_reloads(
    spark, landing, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    def run_refresh() -> list[str]:
        return refresh.refresh(
            read_lines(spark, str(landing), all_files=True), warehouse, incremental=True
        )

    def read_fact_rows() -> list[tuple]:
        return rows_of(
            warehouse.gold.read(gold.FACT).select(
                "row_id", "time_id", "asset_key", "shipment_status_key"
            )
        )

    def get_may_partition_paths() -> list[str]:
        paths = warehouse.silver.current().folders(
            silver.SILVER_EVENTS
        ) + warehouse.gold.current().folders(gold.FACT)
        return [
            path for path in paths if "month=202405" in path or path.endswith("month=5")
        ]

    run_refresh()
    initial_may_paths = get_may_partition_paths()
    with pytest.raises(MissingInputError, match="typo.csv"):
        refresh.withdraw_delivery(warehouse, "typo.csv")

    with refresh.stopping_after(gold.TIME.table) as stop_hook:
        refresh.withdraw_delivery(warehouse, "_a.csv", stop_hook)
    assert read_fact_rows() == [
        (1, 1, 1, 1),
        (2, 2, 2, 1),
        (3, None, 3, 1),
        (6, 3, 4, 2),
    ]
    with pytest.raises(JobError, match="lags behind"):
        lineage.trace_line_lineage(warehouse)

    assert refresh.withdraw_delivery(warehouse, "_a.csv") == ["gold"]
    assert read_fact_rows() == [(4, 1, 1, 3), (6, 3, 4, 2), (7, None, 3, 4)]
    assert warehouse.gold.current().notes["row_counts"][gold.FACT] == 3
    assert (
        get_may_partition_paths() == initial_may_paths and len(initial_may_paths) == 2
    )
    assert refresh.withdraw_delivery(warehouse, "_a.csv") == [] and run_refresh() == []
    assert rows_of(
        lineage.trace_line_lineage(warehouse)
        .filter("outcome = 'withdrawn'")
        .select("row_id")
    ) == [(1,), (2,), (3,)]

    (landing / "_a.csv").write_text(f"{HEADER}\n{MARCH},T2,Delivered")
    assert run_refresh() == ["bronze", "silver", "gold"]
    assert read_fact_rows()[-1] == (8, 2, 2, 3)

    report = silver.export_report(warehouse)
    silver.load_silver(warehouse)
    assert (
        silver.export_report(warehouse) == report and report["duplicates_removed"] == 1
    )
    assert rows_of(warehouse.silver.read(silver.SILVER_EVENTS).select("row_id")) == [
        (4,),
        (6,),
        (7,),
        (8,),
    ]
    assert silver.REMOVED_EVENTS not in warehouse.silver.current()
    assert warehouse.bronze.read(bronze.BRONZE_EVENTS).count() == 8
