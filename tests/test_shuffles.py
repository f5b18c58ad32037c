"""Check that full event rows are shuffled once per layer, and that the same shuffle clusters them by month."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starkiln.operators import joins
from starkiln.plans.logistics import gold, gold_sql, handover, handover_sql, silver
from starkiln.plans.logistics.schema import SHIPMENT_EVENTS, Warehouse
from tests.support import assert_same_rows, physical_plan, run_sql, settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")

MONTHS, TASKS = 6, 4


@pytest.fixture
def events_dir(spark, tmp_path):
    """Write six months of synthetic events, with some duplicates and too many timestamps to broadcast."""
    events = spark.range(2200, numPartitions=3).selectExpr(
        "id AS row_id",
        "string(timestampadd(HOUR, id * 7 % 1000 * 4, timestamp_ntz'2024-01-01')) AS event_time",
        "string(id % 16) AS asset_id",
        "double(id) AS latitude",
        "id % 2 AS logistics_delay",
        "'a.csv' AS source_file",
        "if(id % 3 = 0, '2024-08-01', '2024-06-30') AS ingested_at",
    )
    events.to(spark.createDataFrame([], SHIPMENT_EVENTS.schema).schema).write.parquet(
        SHIPMENT_EVENTS.path(tmp_path)
    )
    with settings(
        spark,
        {
            joins.BROADCAST_BYTES_SETTING: "5000",
            "spark.sql.shuffle.partitions": str(TASKS),
        },
    ):
        yield str(tmp_path)


@pytest.fixture
def event_shuffles(monkeypatch):
    """Record the number of shuffles before each write of full event rows, assuming no hot keys."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffles_and_write(writer, *args, **options):
        if "latitude" in writer._df.columns:
            shuffle_counts.append(
                len(re.findall(r"\bExchange ", physical_plan(writer._df)))
            )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    # Sample every row: with so little data, a key sampled twice by chance would be mistaken for a hot key.
    monkeypatch.setattr(joins, "_HOT_KEY_SAMPLE", 1.0)
    return shuffle_counts


def test_gold_handover_shuffles_events_once_each_for_silver_and_fact(
    spark, events_dir, event_shuffles
):
    assert_same_rows(
        handover.gold_handover(spark, events_dir),
        run_sql(events_dir, handover_sql.GOLD_HANDOVER),
    )
    silver_shuffles = 1
    fact_shuffles = 1
    export_shuffles = 0
    assert event_shuffles == [silver_shuffles, fact_shuffles, export_shuffles] * 2


def test_silver_clean_shuffles_events_once(spark, events_dir, event_shuffles):
    assert silver.silver_clean(spark, events_dir).count() == 2000
    assert sum(event_shuffles) == 1


@pytest.mark.parametrize(
    "write_silver", [silver.write_silver, silver.write_unflagged_silver]
)
def test_each_task_writes_only_the_months_in_its_range_partition(
    spark, events_dir, write_silver
):
    warehouse = Warehouse(spark, f"{events_dir}/warehouse")
    write_silver(SHIPMENT_EVENTS.read(spark, events_dir), warehouse)
    gold.load_gold(warehouse)
    fact = warehouse.gold.read(gold.FACT)
    assert_same_rows(
        fact.select(*gold.FACT_COLUMNS), run_sql(events_dir, gold_sql.GOLD_STAR_BUILD)
    )
    for table in (warehouse.silver.read(silver.SILVER_EVENTS), fact):
        assert MONTHS <= len(table.inputFiles()) < MONTHS + TASKS
