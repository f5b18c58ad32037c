"""Streaming results match the batch job regardless of micro-batch order or where the stream is interrupted."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starkiln.errors import JobError
from starkiln.operators.measures import evaluate
from starkiln.plans.logistics import bronze, bronze_sql, gold, gold_sql
from starkiln.plans.logistics.schema import EVENT_MONTH, SHIPMENT_EVENTS, Warehouse
from starkiln.plans.logistics.silver import SILVER_EVENTS
from starkiln.plans.logistics.silver_sql import CLEAN_EVENTS
from starkiln.plans.pharmacy import intake, sales_sql
from starkiln.plans.pharmacy.sales import SALES_LINES, MasterData
from starkiln.sources.landing import read_lines_stream
from starkiln.sources.layers import Layer
from starkiln.sources.tables import SourceTable
from starkiln.streaming import logistics, pharmacy
from starkiln.streaming.updates import stream_appended_rows, start_incremental_updates
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    make_source_df,
    write_landing_files,
)


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, f"{tmp_path}/layer", "stream")


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Stream a table as three unordered micro-batches so that duplicates are spread across batches."""

    def run_stream(source, start_query):
        source.read(spark, awkward_dir).repartition(3).write.parquet(
            f"{tmp_path}/inbox"
        )
        query = start_query(source.watch(spark, f"{tmp_path}/inbox", files_per_batch=1))
        query.awaitTermination()
        assert query.lastProgress["batchId"] == 2

    return run_stream


def test_streamed_silver_and_gold_star_schema_match_batch(
    spark, awkward_dir, tmp_path, replay
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    replay(
        SHIPMENT_EVENTS,
        lambda events_df: logistics.stream_silver(events_df, warehouse.silver),
    )
    silver_df = warehouse.silver.read(SILVER_EVENTS).drop(EVENT_MONTH)
    assert_same_rows(
        silver_df, run_sql(awkward_dir, f"WITH {CLEAN_EVENTS} FROM events")
    )
    gold.load_gold(warehouse)
    fact_df = warehouse.gold.read(gold.FACT).select(*gold.FACT_COLUMNS)
    assert_same_rows(fact_df, run_sql(awkward_dir, gold_sql.GOLD_STAR_BUILD))


def test_hourly_kpis_match_batch(awkward_dir, layer, replay):
    replay(
        SHIPMENT_EVENTS,
        lambda events_df: logistics.stream_hourly_figures(events_df, layer),
    )
    expected = run_sql(
        awkward_dir,
        f"""WITH {CLEAN_EVENTS}
        SELECT date_trunc('hour', event_time) AS hour_start, traffic_status, count(*) AS events,
            count(*) FILTER (logistics_delay) AS delayed_events, avg(logistics_delay::INT) AS delayed_share,
            avg(waiting_time) AS mean_waiting_time, sum(user_transaction_amount) AS total_user_transaction_amount
        FROM events WHERE event_time IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(layer.read(logistics.HOURLY_KPIS).drop(EVENT_MONTH), expected)


def test_late_batch_reaggregates_only_affected_hours(spark, layer, monkeypatch):
    def process_batch(*events):
        columns = (
            "row_id",
            "ingested_at",
            "event_time",
            "traffic_status",
            "waiting_time",
        )
        with layer.update() as draft:
            rows = [dict(zip(columns, event, strict=True)) for event in events]
            logistics.update_hourly_figures(
                draft, make_source_df(spark, SHIPMENT_EVENTS, rows)
            )

    process_batch(
        *(
            (hour, "2", f"2024-03-01 {hour}:30:00", "Clear", 10)
            for hour in range(10, 24)
        )
    )
    input_counts = []

    def evaluate_spy(df, measures, by):
        input_counts.append(df.count())
        return evaluate(df, measures, by)

    monkeypatch.setattr(logistics, "evaluate", evaluate_spy)
    process_batch(
        (30, "1", "2024-03-01 10:30:00", "Heavy", 20),
        (31, "3", "2024-03-01 10:45:00", "Heavy", 40),
    )
    kpis = rows_of(
        layer.read(logistics.HOURLY_KPIS).select(
            "traffic_status", "events", "mean_waiting_time"
        )
    )
    assert kpis == [("Clear", 1, 10.0)] * 13 + [
        ("Heavy", 2, 30.0)
    ] and input_counts == [2]


def test_latest_state_matches_batch(awkward_dir, layer, replay):
    replay(
        SHIPMENT_EVENTS,
        lambda events_df: logistics.stream_latest_state(events_df, layer),
    )
    latest_sql = f"""WITH {CLEAN_EVENTS} SELECT {", ".join(logistics.STATE_COLUMNS)}, ingested_at FROM events
        WHERE asset_id IS NOT NULL QUALIFY event_time = max(event_time) OVER (PARTITION BY asset_id)"""
    assert_same_rows(
        layer.read(logistics.LATEST_STATE), run_sql(awkward_dir, latest_sql)
    )


def test_pharmacy_totals_match_batch(spark, awkward_dir, layer, replay):
    replay(
        SALES_LINES,
        lambda df: pharmacy.stream_monthly_totals(
            df, MasterData.read(spark, awkward_dir), layer
        ),
    )
    totals = f"SELECT id_sucursal, tipo, anio, mes, count(*) AS line_count, {sales_sql.TOTALS} FROM sales GROUP BY ALL"
    assert_same_rows(
        layer.read(pharmacy.MONTHLY_TOTALS),
        run_sql(awkward_dir, f"WITH {sales_sql.SALES} {totals}"),
    )
    assert_same_rows(
        layer.read(intake.QUARANTINE),
        run_sql(awkward_dir, sales_sql.PHARMACY_REJECTED_LINES),
    )


def test_file_stream_ingests_each_file_once_regardless_of_mtime(
    spark, data_dir, tmp_path, layer
):
    def run_stream():
        logistics.stream_bronze(
            read_lines_stream(spark, landing_dir, files_per_batch=4), layer
        ).awaitTermination()

    landing_dir = write_landing_files(
        data_dir, tmp_path / "landing", keep=lambda name: "1000" not in name
    )
    run_stream()
    write_landing_files(
        data_dir, tmp_path / "landing", keep=lambda name: "1000" in name
    )
    for path in Path(landing_dir).glob("*1000*"):
        os.utime(path, (1e9, 1e9))
    run_stream()
    run_stream()

    expected = run_sql(data_dir, bronze_sql.ALL_FILE_ROWS).drop_columns("row_id")
    bronze_df = layer.read(bronze.BRONZE_EVENTS)
    assert_same_rows(bronze_df.select(*expected.column_names), expected)
    assert sorted(row.row_id for row in bronze_df.collect()) == list(
        range(1, expected.num_rows + 1)
    )
    load_times = set(rows_of(bronze_df.select("source_file", "ingested_at")))
    assert len(load_times) == len(dict(load_times))
    expected_rejected = run_sql(
        data_dir, bronze_sql.LANDING_REJECTED_LINES
    ).drop_columns("line_id")
    assert_same_rows(layer.read(bronze.QUARANTINE).drop("line_id"), expected_rejected)


@pytest.fixture
def numbers(spark, tmp_path):
    spark.range(30, numPartitions=3).write.parquet(f"{tmp_path}/inbox")
    return SourceTable("numbers", "id bigint").watch(
        spark, f"{tmp_path}/inbox", files_per_batch=1
    )


def append(draft, batch):
    draft.append("numbers", batch)


def test_restart_before_or_after_commit_writes_each_batch_exactly_once(numbers, layer):
    def fail_in_second_batch(draft, batch):
        append(draft, batch)
        assert draft.number < 2

    with pytest.raises(StreamingQueryException):
        start_incremental_updates(
            numbers, layer, fail_in_second_batch
        ).awaitTermination()
    assert layer.read("numbers").count() == 10
    start_incremental_updates(numbers, layer, append).awaitTermination()

    # Deleting the last checkpoint commit makes Spark replay a batch that the layer has already committed.
    for commit_file in ("2", ".2.crc"):
        Path(layer.folder, "_stream", "commits", commit_file).unlink(missing_ok=True)
    restarted_query = start_incremental_updates(numbers, layer, append)
    restarted_query.awaitTermination()
    assert restarted_query.lastProgress["batchId"] == 2
    assert sorted(row.id for row in layer.read("numbers").collect()) == list(range(30))


def test_resume_fails_when_checkpoint_is_missing(numbers, layer):
    with layer.update() as draft:
        draft.notes["last_batch"] = 5
    with pytest.raises(JobError, match="Start in a new folder"):
        start_incremental_updates(numbers, layer, append)


def test_layer_stream_reads_only_committed_appends(spark, tmp_path, layer):
    source = Layer(spark, f"{tmp_path}/source", "source")

    def stream_and_collect_ids():
        start_incremental_updates(
            stream_appended_rows(source, "numbers"), layer, append
        ).awaitTermination()
        return sorted(row.id for row in layer.read("numbers").collect())

    for row_id in (1, 2):
        with source.update() as draft:
            append(draft, spark.range(row_id, row_id + 1))
    with pytest.raises(ZeroDivisionError), source.update() as draft:
        append(draft, spark.range(99))
        raise ZeroDivisionError
    assert stream_and_collect_ids() == [1, 2]
    with source.update() as draft:
        append(draft, spark.range(3, 4))
    assert stream_and_collect_ids() == [1, 2, 3]
    with source.update() as draft:
        draft.replace("numbers", spark.range(1))
    with pytest.raises(StreamingQueryException, match="was replaced"):
        stream_and_collect_ids()
