"""Data quality reports for triaging the rows that silver removes or flags."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators.correlation import correlations
from starkiln.operators.joins import lookup_join
from starkiln.operators.outliers import (
    fence_report,
    find_quartiles,
    has_outlier,
    impact_report,
    find_outliers_by_group,
    trim_outliers_iteratively,
)
from starkiln.operators.rollups import aggregate_grouping_sets
from starkiln.plans.logistics.schema import (
    EVENT_COLUMNS,
    EVENT_KEY,
    LOAD_ORDER,
    METRICS,
    MISMATCH_FLAG,
    SHIPMENT_EVENTS,
)
from starkiln.plans.logistics.silver import clean_events, convert_types, read_events
from starkiln.sources.scratch import materialize


def find_duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Return one row per duplicated event. ``variants`` is 1 for exact duplicates and higher if the records conflict.

    Only keys are shuffled to find the duplicates. Their records are then pre-aggregated by content and by load, so
    the final per-event aggregation receives only counts and a hot key cannot overload a single task.
    """
    typed = convert_types(bronze)
    duplicate_keys = materialize(
        typed.groupBy(*EVENT_KEY).count().filter("count > 1").select(*EVENT_KEY)
    )
    partial_counts = aggregate_grouping_sets(
        lookup_join(typed, duplicate_keys, EVENT_KEY, "left_semi", null_safe=True),
        {"content": EVENT_COLUMNS, "load": (*EVENT_KEY, "source_file", "ingested_at")},
        {"copies": F.count("*"), "row_id": F.min("row_id")},
    )
    is_load_level = F.col("total_level") == "load"
    conflicts = partial_counts.groupBy(*EVENT_KEY).agg(
        F.sum(F.when(is_load_level, F.col("copies"))).alias("row_count"),
        F.min_by("row_id", F.when(is_load_level, F.struct(*LOAD_ORDER))).alias(
            "kept_row_id"
        ),
        F.count_if(~is_load_level).alias("variants"),
        F.count_distinct("source_file").alias("file_count"),
    )
    return conflicts.selectExpr("asset_id", "* EXCEPT (asset_id)")


def audit_by_file(bronze: DataFrame) -> DataFrame:
    """Count rows and quality issues per source file. Deduplication and outlier fences use the whole table."""
    events = materialize(
        clean_events(bronze).select(
            "source_file", "event_time", MISMATCH_FLAG, *METRICS
        )
    )
    silver_stats = events.groupBy("source_file").agg(
        F.count("*").alias("silver_rows"),
        F.count_if(MISMATCH_FLAG).alias("mismatch_rows"),
        F.count_if(has_outlier(find_quartiles(events, METRICS))).alias("outlier_rows"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    bronze_stats = convert_types(bronze).groupBy("source_file")
    bronze_stats = bronze_stats.agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(F.isnull("event_time")).alias("unreadable_times"),
    )
    return (
        bronze_stats.join(silver_stats, "source_file", "left")
        .fillna(0)
        .selectExpr(
            *bronze_stats.columns,
            "silver_rows",
            "bronze_rows - silver_rows AS duplicates_removed",
            "mismatch_rows",
            "outlier_rows",
            "first_event",
            "last_event",
        )
    )


def materialize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the ten metric columns of the cleaned events for reuse across multiple passes."""
    return materialize(read_events(spark, data_dir).select(*METRICS))


def rename_to_metric(report: DataFrame) -> DataFrame:
    return report.withColumnRenamed("column_name", "metric")


def silver_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated events and whether the dropped records conflict with the retained one."""
    return find_duplicate_conflicts(SHIPMENT_EVENTS.read(spark, data_dir))


def load_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and quality issues per source file."""
    return audit_by_file(SHIPMENT_EVENTS.read(spark, data_dir))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles, IQR fences and outlier counts for each metric."""
    metrics = materialize_metrics(spark, data_dir)
    return rename_to_metric(fence_report(metrics, find_quartiles(metrics, METRICS)))


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric's mean and standard deviation with and without outliers."""
    metrics = materialize_metrics(spark, data_dir)
    return rename_to_metric(impact_report(metrics, find_quartiles(metrics, METRICS)))


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's inlier range after repeating IQR trimming until no more values are removed."""
    return rename_to_metric(
        trim_outliers_iteratively(materialize_metrics(spark, data_dir), METRICS)
    )


def asset_outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-truck outlier readings, which fleet-wide fences can miss."""
    events = materialize(
        read_events(spark, data_dir)
        .dropna(subset="asset_id")
        .select("row_id", "asset_id", *METRICS)
    )
    outliers = rename_to_metric(
        find_outliers_by_group(events, ["asset_id"], METRICS, ["row_id"])
    )
    return outliers.select(
        "row_id", "metric", "asset_id", "reading", "lower_fence", "upper_fence"
    )


def event_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of all metrics."""
    pairs = correlations(read_events(spark, data_dir), list(combinations(METRICS, 2)))
    return pairs.withColumnsRenamed({"column_a": "metric_a", "column_b": "metric_b"})
