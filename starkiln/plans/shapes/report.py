"""Shape reports by colour and size. There is no primary key, so identical rows count as separate shapes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators.cleaning import null_non_finite
from starkiln.operators.profiling import AggregateExprs, aggregate_per_column
from starkiln.sources.csv_files import read_csv
from starkiln.sources.tables import SourceTable

log = logging.getLogger(__name__)

SHAPE_RECORDS = SourceTable(
    "shape_records", "figura string, color string, tamano_cm double"
)

# Default labels for null shape names and colours.
FILL_LABELS = {"figura": "Sin figura", "color": "Sin color"}
LARGE_THRESHOLD_CM = 90


def read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shapes from Parquet, replacing non-finite sizes with null."""
    return null_non_finite(SHAPE_RECORDS.read(spark, data_dir))


def read_shapes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the shapes from a UTF-8 CSV file with the header ``figura,color,tamaño_cm``."""
    return null_non_finite(
        read_csv(spark, path, SHAPE_RECORDS.schema, renames={"tamaño_cm": "tamano_cm"})
    )


def count_nulls(shapes: DataFrame) -> DataFrame:
    """Count nulls per column before and after filling missing labels, in a single scan."""

    def null_count_exprs(name: str, column: str) -> AggregateExprs:
        return {
            "nulls_before": f"count_if(original.{column} IS NULL)",
            "nulls_after": f"count_if({column} IS NULL)",
        }

    return aggregate_per_column(
        shapes.withColumn("original", F.struct("*")).fillna(FILL_LABELS),
        shapes.columns,
        null_count_exprs,
    )


def build_color_report(shapes: DataFrame) -> DataFrame:
    """Return total, unnamed and large shape counts and the mean size per colour, and log the null counts."""
    for null_counts in count_nulls(shapes).collect():
        log.info("%s has %d nulls before the fill and %d after it.", *null_counts)
    return (
        shapes.fillna(FILL_LABELS)
        .groupBy("color")
        .agg(
            F.count("*").alias("shapes"),
            F.count_if(F.col("figura") == FILL_LABELS["figura"]).alias(
                "unnamed_shapes"
            ),
            F.count_if(F.col("tamano_cm") > LARGE_THRESHOLD_CM).alias("large_shapes"),
            F.avg("tamano_cm").alias("mean_tamano_cm"),
        )
    )


def shapes_color_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shapes and average their size by colour, with missing labels filled."""
    return build_color_report(read_shapes(spark, data_dir))


def shapes_large_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shapes larger than 90 cm, with missing labels filled."""
    # Filter on the raw column before cleaning so that the predicate is pushed down to the Parquet scan.
    large_shapes = SHAPE_RECORDS.read(spark, data_dir).filter(
        F.col("tamano_cm") > LARGE_THRESHOLD_CM
    )
    return null_non_finite(large_shapes).dropna(subset="tamano_cm").fillna(FILL_LABELS)


def shapes_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts before and after filling, showing that no null labels remain and sizes are unaffected."""
    return count_nulls(read_shapes(spark, data_dir))
