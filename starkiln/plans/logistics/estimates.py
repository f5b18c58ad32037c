"""Approximate event statistics for sizing and monitoring a load when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators.cleaning import null_non_finite
from starkiln.operators.outliers import QUARTILES, Quartiles, fence_report
from starkiln.operators.sketches import (
    estimate_cardinalities,
    estimate_quantiles,
    frequent_values,
)
from starkiln.plans.logistics.quality import rename_to_metric, materialize_metrics
from starkiln.plans.logistics.schema import (
    CATEGORIES,
    EVENT_COLUMNS,
    METRICS,
    SHIPMENT_EVENTS,
)
from starkiln.plans.logistics.silver import convert_types, read_events


def approx_outlier_fences(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0009
) -> DataFrame:
    """Compute each metric's outlier fences from approximate quartiles, with an exact count of values outside them."""
    metrics = materialize_metrics(spark, data_dir)
    quartiles = estimate_quantiles(metrics, METRICS, QUARTILES, rank_error)
    report = rename_to_metric(
        fence_report(
            metrics, {name: Quartiles(*values) for name, values in quartiles.items()}
        )
    )
    return report.selectExpr(
        "* EXCEPT (low_outliers, high_outliers)",
        "low_outliers + high_outliers AS outlier_count",
    )


def approx_asset_wait_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate waiting-time box plot statistics per asset. Sketches are built before the shuffle to avoid skew."""
    wait_events = read_events(spark, data_dir).dropna(
        subset=["asset_id", "waiting_time"]
    )
    quartiles = F.percentile_approx(
        "waiting_time", list(QUARTILES), round(1 / rank_error)
    ).cast("array<double>")
    return wait_events.groupBy("asset_id").agg(
        F.count("*").alias("value_count"),
        F.min("waiting_time").alias("min_value"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("q1", "median", "q3"))
        ),
        F.max("waiting_time").alias("max_value"),
    )


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw event column, to size the dimensions before building them."""
    return estimate_cardinalities(
        null_non_finite(SHIPMENT_EVENTS.read(spark, data_dir)), EVENT_COLUMNS
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find frequent values in each categorical column before deduplication, such as assets that cause data skew."""
    return frequent_values(
        convert_types(SHIPMENT_EVENTS.read(spark, data_dir)), CATEGORIES, min_share
    )
