"""Read and clean the point-of-sale (POS) export, which has one row per order line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import BadDataError
from starkiln.functions.columns import first_matching_label
from starkiln.functions.dates import (
    combine_date_and_time,
    is_time_of_day,
    parse_day_first_date,
)
from starkiln.functions.text import recode
from starkiln.operators.cleaning import null_non_finite
from starkiln.sources.csv_files import parse_csv, read_csv
from starkiln.sources.layers import Layer
from starkiln.sources.scratch import scratch_scope, create_scratch_dir
from starkiln.sources.tables import SourceTable

PIZZA_LINES = SourceTable(
    "pizza_lines",
    "pizza_id bigint, order_id bigint, pizza_name_id string, quantity int, order_date string, order_time string,"
    " unit_price double, total_price double, pizza_size string, pizza_category string, pizza_ingredients string,"
    " pizza_name string",
)

# Maps POS size codes to their full names.
SIZE_NAMES = {
    "S": "Small",
    "M": "Medium",
    "L": "Large",
    "XL": "Extra Large",
    "XXL": "Extra Extra Large",
}

CLEAN_LINES = "pizza_lines"
QUARANTINE = "rejected_rows"
RAW_LINES = "raw_lines"
MALFORMED_LINES = "malformed_lines"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export from Parquet, replacing non-finite prices with null."""
    return null_non_finite(PIZZA_LINES.read(spark, data_dir))


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the export from a CSV file with a header. Dates and times are left as strings for later parsing."""
    return null_non_finite(read_csv(spark, path, PIZZA_LINES.schema))


@scratch_scope()
def ingest_csv(
    spark: SparkSession, path: str, layer: Layer, strict: bool = False
) -> DataFrame:
    """Ingest a raw CSV export, writing malformed lines to a separate table with their text and rejection reason.

    Returns one stored row per data line. Malformed rows have only ``pizza_id`` and ``reject_reason`` populated. In
    ``strict`` mode, a malformed line raises an error that names its file, and nothing is written to the layer.
    """
    records = parse_csv(spark, path, PIZZA_LINES.schema, id_column="pizza_id")
    valid_df = null_non_finite(records.all_rows() if strict else records.rows)
    with layer.update() as transaction:
        transaction.replace_all(
            {RAW_LINES: valid_df, MALFORMED_LINES: records.rejected}
        )
    rejected_df = transaction.read(MALFORMED_LINES).selectExpr(
        "pizza_id", "reason AS reject_reason"
    )
    return transaction.read(RAW_LINES).unionByName(
        rejected_df, allowMissingColumns=True
    )


def expand_size_codes(lines: DataFrame) -> DataFrame:
    """Replace size codes with full names. Unmapped values are preserved so that they still appear in counts."""
    return lines.withColumn("pizza_size", recode("pizza_size", SIZE_NAMES))


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Keep rows with a valid date and time, parse ``order_date``, expand size codes and add ``order_datetime``."""
    valid_df = lines.filter(_rejection_reason().isNull()).withColumn(
        "order_date", parse_day_first_date("order_date")
    )
    return expand_size_codes(valid_df).withColumn(
        "order_datetime", combine_date_and_time("order_date", "order_time")
    )


def rejected(lines: DataFrame) -> DataFrame:
    """Return the rows that :func:`normalize_lines` drops, unchanged except for an added ``reason`` column."""
    return lines.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def clean_csv(
    spark: SparkSession, path: str, layer: Layer, strict: bool = False
) -> None:
    """Run :func:`clean_export` on a CSV export. Malformed lines are quarantined as text, or raise if ``strict``."""
    records = parse_csv(spark, path, PIZZA_LINES.schema)
    clean_export(
        null_non_finite(records.all_rows() if strict else records.rows),
        layer,
        strict,
        records.rejected,
    )


def clean_export(
    lines: DataFrame,
    layer: Layer,
    strict: bool = False,
    malformed_df: DataFrame | None = None,
) -> None:
    """Write the clean and quarantine tables. In ``strict`` mode, raise on any invalid date or time instead."""
    quarantine_df = rejected(lines)
    if malformed_df is not None:
        quarantine_df = quarantine_df.unionByName(
            malformed_df, allowMissingColumns=True
        )
    with layer.update() as transaction:
        transaction.replace(QUARANTINE, quarantine_df)
        if strict:
            for row in transaction.read(QUARANTINE).orderBy("pizza_id").take(1):
                raise BadDataError(
                    f"Line {row.pizza_id} has a {row.reason}: {row.order_date!r} {row.order_time!r}."
                )
        transaction.replace(CLEAN_LINES, normalize_lines(lines))


def _rejection_reason() -> Column:
    return first_matching_label(
        {
            "missing_date": F.isnull("order_date"),
            "bad_date": parse_day_first_date("order_date").isNull(),
            "missing_time": F.isnull("order_time"),
            "bad_time": ~is_time_of_day("order_time"),
        }
    )


def pizza_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, quarantine invalid rows and return the stored clean table."""
    layer = Layer(spark, create_scratch_dir(spark, "pizza"), "pizza-clean")
    clean_export(read_lines(spark, data_dir), layer)
    return layer.read(CLEAN_LINES)


def pizza_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail strict day-first date parsing or time validation, with the rejection reason."""
    return rejected(read_lines(spark, data_dir)).select(
        "pizza_id", "order_date", "order_time", "reason"
    )
