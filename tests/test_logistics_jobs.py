"""Tests for logistics job outputs, reports and error handling. The malformed CSV lines are synthetic test data."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from starkiln.errors import BadDataError, JobError, MissingInputError, SchemaError
from starkiln.plans.logistics import (
    bronze,
    bronze_sql,
    dashboard,
    dashboard_sql,
    gold,
    refresh,
    silver,
    silver_sql,
)
from starkiln.plans.logistics.schema import (
    DASHBOARD_VIEWS,
    LANDING_LINES,
    SHIPMENT_EVENTS,
    Warehouse,
)
from starkiln.sources.files import SharedPath
from starkiln.sources.landing import get_landing_version, read_lines, read_lines_stream
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    settings,
    make_source_df,
    write_landing_files,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def land(tmp_path):
    def write_file(file_name: str, *lines: str) -> str:
        (tmp_path / "landing").mkdir(exist_ok=True)
        (tmp_path / "landing" / file_name).write_text(
            "\r\n".join(lines), encoding="utf-8-sig"
        )
        return str(tmp_path / "landing")

    return write_file


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("all_files", [False, True])
def test_bronze_preserves_line_order_across_partitions(
    spark, data_dir, tmp_path, all_files
):
    write_landing_files(data_dir, tmp_path / "landing")
    ingest = bronze.bronze_ingest_all_files if all_files else bronze.bronze_ingest
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.maxPartitionNum": "12",
        },
    ):
        bronze_df = ingest(spark, str(tmp_path))
    sql = bronze_sql.ALL_FILE_ROWS if all_files else bronze_sql.FIRST_FILE_ROWS
    assert_same_rows(bronze_df.drop("ingested_at"), run_sql(data_dir, sql))


def test_bronze_keeps_lineage_and_unknown_columns_and_quarantines_malformed_lines(
    spark, land, warehouse
):
    land("z.csv", "Asset_ID", "not loaded")
    name = "a+b 100% [1].csv"
    landing = land(
        name,
        "Asset_ID,Waiting_Time,Note",
        'T1,5,"said ""hi"", left"',
        "T2,5 min",
        '"T3',
        "T4,1,2,3",
        " T5",
    )
    run_time = datetime(2025, 1, 1, 9, tzinfo=timezone(timedelta(hours=-3)))
    assert bronze.load_bronze(
        read_lines(spark, landing), warehouse, run_time
    ) == bronze.BronzeSummary(name, name, 2, 3)

    bronze_df = warehouse.bronze.read(bronze.BRONZE_EVENTS).orderBy("row_id")
    assert bronze_df.select(
        "row_id", "asset_id", "waiting_time", "extra_columns"
    ).collect() == [
        (1, "T1", 5, {"Note": 'said "hi", left'}),
        (2, " T5", None, {"Note": None}),
    ]
    assert set(bronze_df.select("source_file", "ingested_at").collect()) == {
        (name, "2025-01-01T12:00:00.000000+00:00")
    }
    assert warehouse.bronze.read(bronze.QUARANTINE).orderBy("line_id").select(
        "line_text", "reason"
    ).collect() == [
        ("T2,5 min", "bad_number"),
        ('"T3', "broken_quoting"),
        ("T4,1,2,3", "surplus_fields"),
    ]


def test_missing_csv_files_error_includes_landing_path(spark, land):
    landing = land("notes.CSV", "Asset_ID")
    for folder in (landing, f"{landing}/absent"):
        with pytest.raises(MissingInputError, match=folder):
            read_lines(spark, folder)
    with pytest.raises(MissingInputError, match="somewhere"):
        bronze.select_first_file(
            make_source_df(spark, LANDING_LINES, [{"file_name": "a.txt"}]), "somewhere"
        )


def test_missing_input_error_names_upstream_job(warehouse):
    jobs_by_upstream = {
        "bronze": silver.load_silver,
        "silver": gold.load_gold,
        "gold": dashboard.refresh_dashboard,
    }
    for upstream_layer, job in jobs_by_upstream.items():
        with pytest.raises(
            MissingInputError, match=f"Run the {upstream_layer} job first"
        ):
            job(warehouse)


@pytest.mark.parametrize(
    "column", ["event_time", "asset_id", "logistics_delay", "logistics_delay_reason"]
)
def test_silver_schema_error_names_missing_required_column(
    spark, small_dir, warehouse, column
):
    with pytest.raises(SchemaError, match=column):
        silver.write_silver(
            SHIPMENT_EVENTS.read(spark, small_dir).drop(column), warehouse
        )


def test_silver_skips_missing_optional_columns_and_preserves_unknown_columns(
    spark, small_dir, warehouse
):
    events_df = (
        SHIPMENT_EVENTS.read(spark, small_dir)
        .drop("humidity")
        .withColumnRenamed("traffic_status", "road")
    )
    summary = silver.write_silver(events_df, warehouse)
    columns = warehouse.silver.read(silver.SILVER_EVENTS).columns
    assert "road" in columns and "dq_outlier_humidity" not in columns

    counts = {
        name: count
        for _, name, count in sorted(
            rows_of(run_sql(small_dir, silver_sql.SILVER_QUALITY_REPORT))
        )
    }
    expected = [
        f"{name},{count}"
        for name, count in counts.items()
        if "Humidity" not in name and "Traffic" not in name
    ]
    assert Path(warehouse.quality_report_file).read_text().splitlines() == [
        "check,count",
        *expected,
    ]
    removed = counts["duplicates_removed"]
    assert summary == silver.SilverSummary(
        events_df.count() - removed, removed, counts["delay_reason_rule_mismatches"]
    )


def collect_asset_rows(warehouse) -> list[tuple]:
    return rows_of(
        gold.select_star_columns(
            warehouse.gold.current(), ["asset_id", "asset_key", "waiting_time"]
        )
    )


def test_refresh_resumes_from_gold_after_partial_gold_write(spark, land, warehouse):
    def run(**options):
        return refresh.refresh(
            read_lines(spark, landing),
            warehouse,
            get_landing_version(spark, landing),
            **options,
        )

    def fail_after_asset_write(table):
        if table == gold.ASSET.table:
            raise OSError("stopped")

    landing = land("a.csv", "Asset_ID,Waiting_Time", "old,1")
    assert run() == ["bronze", "silver", "gold"]
    land("a.csv", "Asset_ID,Waiting_Time", "new,2", "newer,3", "new,4")
    with pytest.raises(OSError, match="stopped"):
        run(on_written=fail_after_asset_write)
    assert collect_asset_rows(warehouse) == [("old", 1, 1)]
    assert run() == ["gold"]
    assert run() == []
    assert collect_asset_rows(warehouse) == [("new", 1, 2), ("newer", 2, 3)]


def test_incremental_refresh_preserves_existing_rows_surrogate_keys_and_outlier_bounds(
    spark, land, warehouse
):
    def run():
        refresh.refresh(
            read_lines(spark, landing, all_files=True), warehouse, incremental=True
        )
        return collect_asset_rows(warehouse)

    landing = land("m.csv", "Asset_ID,Waiting_Time", "B,1", "A,2")
    assert run() == [("A", 2, 2), ("B", 1, 1)]
    land("a.csv", "Waiting_Time,Asset_ID", "900,C", "7,A", "8,C")
    assert run() == run() == [("A", 2, 2), ("B", 1, 1), ("C", 3, 900)]
    flagged_df = warehouse.silver.read(silver.SILVER_EVENTS).select(
        "row_id", "asset_id", "dq_outlier_waiting_time"
    )
    assert rows_of(flagged_df) == [(1, "B", False), (2, "A", False), (3, "C", True)]
    assert (
        "outliers_Waiting_Time,1"
        in Path(warehouse.quality_report_file).read_text().splitlines()
    )


def test_incremental_refresh_processes_pending_bronze_batch_first(
    spark, land, warehouse
):
    bronze.load_bronze(
        read_lines(spark, land("a.csv", "Asset_ID,Waiting_Time", "stopped,1")),
        warehouse,
    )
    refresh.refresh(
        read_lines(spark, land("a.csv", "Asset_ID,Waiting_Time", "next,2")),
        warehouse,
        incremental=True,
    )
    assert collect_asset_rows(warehouse) == [("next", 2, 2), ("stopped", 1, 1)]


def test_bronze_retains_all_batches_for_silver_lineage_and_rebuild(
    spark, land, warehouse
):
    def run():
        return refresh.refresh(
            read_lines(spark, landing, all_files=True), warehouse, incremental=True
        )

    def get_warehouse_state():
        versions = [
            layer.current().version
            for layer in (warehouse.bronze, warehouse.silver, warehouse.gold)
        ]
        return versions, Path(warehouse.quality_report_file).read_text()

    landing = land("week1.csv", "Asset_ID,Waiting_Time", "A,1", "bad,x", "B,2")
    run()
    land("week2.csv", "Asset_ID,Waiting_Time", "A,9", "C,3", "worse,y")
    assert run() == ["bronze", "silver", "gold"]
    lineage_cols = ("row_id", "asset_id", "source_file")
    raw_rows = [
        (1, "A", "week1.csv"),
        (2, "B", "week1.csv"),
        (3, "A", "week2.csv"),
        (4, "C", "week2.csv"),
    ]
    assert (
        rows_of(warehouse.bronze.read(bronze.BRONZE_EVENTS).select(*lineage_cols))
        == raw_rows
    )
    assert rows_of(warehouse.bronze.read(bronze.QUARANTINE).select("line_text")) == [
        ("bad,x",),
        ("worse,y",),
    ]
    assert rows_of(
        warehouse.silver.read(silver.SILVER_EVENTS).select(*lineage_cols)
    ) == [*raw_rows[:2], raw_rows[3]]

    state_before = get_warehouse_state()
    assert "duplicates_removed,1" in state_before[1].splitlines()
    assert run() == [] and get_warehouse_state() == state_before
    silver.load_silver(warehouse)
    gold.load_gold(warehouse)
    assert collect_asset_rows(warehouse) == [("A", 1, 1), ("B", 2, 2), ("C", 3, 3)]


def test_already_ingested_files_are_not_reread(spark, land, warehouse):
    def read_new_lines():
        return read_lines(
            spark, landing, all_files=True, loaded=bronze.loaded_files(warehouse)
        )

    landing = land("old, 1.csv", "Asset_ID", "A")
    bronze.append_bronze(read_new_lines(), warehouse)
    land("new +1.csv", "Asset_ID", "B")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert read_new_lines().rdd.getNumPartitions() == 1
    assert bronze.append_bronze(read_new_lines(), warehouse) == bronze.BronzeSummary(
        "new +1.csv", "new +1.csv", 1, 0
    )
    assert (
        read_new_lines().isEmpty()
        and bronze.append_bronze(read_new_lines(), warehouse).rows_ingested == 0
    )


def test_incremental_refresh_and_slicer_query_prune_month_partitions(
    spark, land, warehouse
):
    def land_and_refresh(file_name, *lines):
        landing = land(file_name, "Timestamp,Asset_ID", *lines)
        refresh.refresh(
            read_lines(spark, landing, all_files=True), warehouse, incremental=True
        )

    land_and_refresh(
        "1.csv",
        "2023-02-01 08:00:00,A",
        "2024-01-01 08:00:00,A",
        "2024-02-01 08:00:00,A",
        "never,A",
    )
    # Corrupt the files in every partition except February 2024, so that reading any of them fails the test.
    files = Path(warehouse.folder).glob("**/*month=*/**/*.parquet")
    other_month_files = [
        path
        for path in files
        if "=202402" not in str(path) and "year=2024/month=2" not in str(path)
    ]
    assert len(other_month_files) == 6
    for path in other_month_files:
        path.write_bytes(b"?" * path.stat().st_size)

    land_and_refresh(
        "2.csv",
        "2024-02-01 08:00:00,A",
        "2024-02-01 08:00:00,B",
        "2024-02-02 08:00:00,A",
    )
    result_df = dashboard.query_star(
        warehouse.gold.current(), ["events"], ["time_id"], {"year": 2024, "month": [2]}
    )
    assert rows_of(result_df) == [(3, 2), (4, 1)]
    assert not any(gold.TIME.table in path for path in result_df.inputFiles())


def test_incremental_refresh_rejects_silver_table_not_built_from_bronze(
    spark, small_dir, land, warehouse
):
    silver.write_unflagged_silver(
        SHIPMENT_EVENTS.read(spark, small_dir).limit(1), warehouse
    )
    with pytest.raises(JobError, match="not in bronze"):
        refresh.refresh(
            read_lines(spark, land("a.csv", "Asset_ID", "A")),
            warehouse,
            incremental=True,
        )


def test_quality_report_is_not_written_when_publish_fails(
    spark, small_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(SharedPath, "rename_if_free", lambda self, target: False)
    with pytest.raises(JobError):
        silver.write_silver(SHIPMENT_EVENTS.read(spark, small_dir).limit(1), warehouse)
    assert not Path(warehouse.quality_report_file).exists()


def test_landing_files_are_not_silently_skipped(spark, land, tmp_path):
    for file_name in ("_a.csv", "b.csv", "c.CSV", "n.txt"):
        landing = land(file_name, "Asset_ID", f"from {file_name}")
    audit_df = bronze.landing_file_audit(spark, str(tmp_path))
    assert rows_of(audit_df.drop("missing_columns")) == [
        ("_a.csv", 2, True, True, "", 1, 0, 1),
        ("b.csv", 2, True, False, "", 1, 0, 1),
        ("c.CSV", 2, False, False, None, None, None, None),
        ("n.txt", 2, False, False, None, None, None, None),
    ]
    assert bronze.bronze_ingest(spark, str(tmp_path)).select("asset_id").collect() == [
        ("from _a.csv",)
    ]

    version = get_landing_version(spark, landing, all_files=True)
    land(".d.csv", "Asset_ID", "hidden")
    assert get_landing_version(spark, landing, all_files=True) != version
    land("_e=1.csv", "Asset_ID", "visible")
    ingested_df = bronze.bronze_ingest_all_files(spark, str(tmp_path)).select(
        "row_id", "source_file"
    )
    assert rows_of(ingested_df) == [
        (1, ".d.csv"),
        (2, "_a.csv"),
        (3, "_e=1.csv"),
        (4, "b.csv"),
    ]
    Path(landing, "empty.csv").touch()
    empty_file_audit_df = bronze.landing_file_audit(spark, str(tmp_path)).filter(
        "file_name = 'empty.csv'"
    )
    assert rows_of(empty_file_audit_df.drop("missing_columns")) == [
        ("empty.csv", 0, True, False, None, 0, 0, 0)
    ]
    with pytest.raises(JobError, match=r"cannot see \.d\.csv, _a\.csv in"):
        read_lines_stream(spark, landing)


def test_silver_merge_and_incremental_gold_load_are_idempotent(
    spark, small_dir, warehouse
):
    bronze.import_raw_events(SHIPMENT_EVENTS.read(spark, small_dir), warehouse)
    existing_count = silver.load_silver(warehouse).rows_kept
    ingested_count = bronze.append_bronze(
        LANDING_LINES.read(spark, small_dir), warehouse
    ).rows_ingested
    inserted_count = (
        run_sql(small_dir, silver_sql.SILVER_INCREMENTAL_MERGE).num_rows
        - existing_count
    )
    assert silver.merge_into_silver(warehouse) == silver.MergeSummary(
        2, inserted_count, ingested_count - inserted_count
    )
    assert (
        bronze.append_bronze(
            LANDING_LINES.read(spark, small_dir), warehouse
        ).rows_ingested
        == 0
    )
    assert silver.merge_into_silver(warehouse) == silver.MergeSummary(3, 0, 0)

    events_df = warehouse.silver.read(silver.SILVER_EVENTS)
    with warehouse.gold.update() as draft:
        row_counts = gold.extend_star(draft, events_df)
        assert gold.extend_star(draft, events_df) == row_counts
    assert row_counts == {table: df.count() for table, df in draft.items()}
    assert row_counts[gold.FACT] == existing_count + inserted_count


def test_dashboard_writes_all_panels_and_rejects_duplicate_dimension_keys(
    spark, small_dir, warehouse
):
    silver.write_unflagged_silver(SHIPMENT_EVENTS.read(spark, small_dir), warehouse)
    gold.load_gold(warehouse)
    dashboard.refresh_dashboard(warehouse, DASHBOARD_VIEWS.read(spark, small_dir))
    panel_queries = {
        "fleet_overview": dashboard_sql.FLEET_OVERVIEW,
        "monthly_trend": dashboard_sql.MONTHLY_WAIT_AND_DEMAND,
        "calendar_breakdown": dashboard_sql.CALENDAR_BREAKDOWN,
        "asset_scorecard": dashboard_sql.ASSET_SCORECARD,
        "slicer_cube": dashboard_sql.SLICER_CUBE,
        "view_measures": dashboard_sql.DASHBOARD_REFRESH,
        "view_traffic_shares": dashboard_sql.TRAFFIC_SHARE,
    }
    for table, sql in panel_queries.items():
        assert_same_rows(warehouse.dashboard.read(table), run_sql(small_dir, sql))

    with warehouse.gold.update() as draft:
        draft.append(gold.ASSET.table, draft.read(gold.ASSET.table))
    with pytest.raises(BadDataError, match="dim_activo.asset_key"):
        dashboard.refresh_dashboard(warehouse)
