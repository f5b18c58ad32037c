"""Per-truck event timelines: status history and delay rates.

Clean events have at most one row per truck per second. One month of data for a truck therefore stays below
2.7 million rows, which bounds the sort size of every task in this module.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators.sequences import (
    add_window_columns,
    in_months,
    previous_non_null,
    build_scd2_versions,
)
from starkiln.plans.logistics.schema import EVENT_KEY
from starkiln.plans.logistics.silver import read_events


def build_status_history(events: DataFrame) -> DataFrame:
    """Collapse each truck's consecutive events with the same shipment status into SCD Type 2 versions."""
    versions = build_scd2_versions(
        _prepare_timeline(events), ["asset_id"], "event_time", ["shipment_status"]
    )
    return versions.withColumnRenamed("state_count", "events")


def compute_next_event_delay_rates(events: DataFrame) -> DataFrame:
    """Compute how often a truck's non-delayed event is followed by a delayed one, by the earlier event's reason.

    Events without a reason are grouped under null, the baseline for assessing whether a reason predicts a delay.
    """
    previous_event = previous_non_null(
        F.struct("logistics_delay", "logistics_delay_reason")
    )
    return (
        add_window_columns(
            _prepare_timeline(events),
            ["asset_id"],
            ["event_time"],
            before=previous_event,
        )
        .filter("NOT before.logistics_delay")
        .groupBy(
            F.expr(
                "nullif(before.logistics_delay_reason, '') AS logistics_delay_reason"
            )
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if("logistics_delay").alias("next_delayed"),
        )
        .withColumn("next_delayed_share", F.col("next_delayed") / F.col("events"))
    )


def _prepare_timeline(events: DataFrame) -> DataFrame:
    return in_months(events.dropna(subset=list(EVENT_KEY)), ["asset_id"], "event_time")


def asset_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's shipment status history as an SCD Type 2 dimension."""
    return build_status_history(read_events(spark, data_dir))


def delay_reason_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a delay reason on a non-delayed event predicts a delay at the truck's next event."""
    return compute_next_event_delay_rates(read_events(spark, data_dir))
