"""Line-level lineage from the stored layers, used to tell senders what happened to each landing line."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import JobError, MissingInputError
from starkiln.functions.columns import first_matching_label
from starkiln.operators.deliveries import is_csv
from starkiln.operators.joins import lookup_join
from starkiln.plans.logistics.bronze import (
    BRONZE_EVENTS,
    QUARANTINE,
    SKIPPED_LINES,
    append_bronze,
    is_withdrawn,
    read_all_landing_lines,
    read_landing_lines,
    get_active_events,
)
from starkiln.plans.logistics.gold import load_gold, select_star_columns
from starkiln.plans.logistics.refresh import is_up_to_date
from starkiln.plans.logistics.schema import EVENT_KEY, Warehouse
from starkiln.plans.logistics.silver import (
    convert_types,
    get_bronze_origin,
    write_unflagged_silver,
)
from starkiln.sources.scratch import materialize


def trace_line_lineage(
    warehouse: Warehouse, landing_lines: DataFrame | None = None
) -> DataFrame:
    """Return one row per loaded line with its ``outcome``, its bronze ``row_id`` and its event's ``fact_row_id``.

    The outcome is ``skipped`` (header or blank line), ``rejected``, ``withdrawn``, ``kept`` (in the fact table) or
    ``duplicate``. Rows of ``landing_lines`` from non-CSV files are added as ``ignored``. Deliveries are not reparsed,
    and heavily duplicated events are spread across tasks to avoid skew.
    """
    if not is_up_to_date(warehouse):
        raise JobError(
            f"The star in {warehouse.folder} lags behind bronze. Finish the refresh first."
        )
    bronze = warehouse.bronze.current()
    facts = select_star_columns(
        warehouse.gold.current(), ("row_id", *EVENT_KEY)
    ).withColumnRenamed("row_id", "fact_row_id")
    records = convert_types(bronze.read(BRONZE_EVENTS)).select(
        "line_id", "source_file", "row_id", *EVENT_KEY
    )
    is_fact = F.col("row_id") == F.col("fact_row_id")
    outcome = first_matching_label(
        {
            "withdrawn": is_withdrawn(bronze.notes),
            "kept": is_fact,
            "duplicate": ~is_fact,
        }
    )
    loaded = lookup_join(records, materialize(facts), EVENT_KEY, null_safe=True).select(
        "line_id",
        F.col("source_file").alias("file_name"),
        outcome.alias("outcome"),
        "row_id",
        "fact_row_id",
    )

    tables = {"rejected": QUARANTINE, "skipped": SKIPPED_LINES}
    excluded = {
        label: bronze.read(table) for label, table in tables.items() if table in bronze
    }
    if landing_lines is not None:
        excluded["ignored"] = landing_lines.filter(~is_csv() & F.isnotnull("line_id"))
    labeled = (
        df.select("line_id", "file_name", F.lit(label).alias("outcome"))
        for label, df in excluded.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled, loaded
    )


def logistics_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first delivery and then the rest to bronze, build the star schema, and trace every landing line."""
    warehouse = Warehouse.temporary(spark)
    with suppress(MissingInputError):
        append_bronze(read_landing_lines(spark, data_dir, all_files=False), warehouse)
    append_bronze(read_landing_lines(spark, data_dir), warehouse)
    bronze = warehouse.bronze.current()
    write_unflagged_silver(
        get_active_events(bronze), warehouse, get_bronze_origin(bronze)
    )
    load_gold(warehouse)
    return trace_line_lineage(warehouse, read_all_landing_lines(spark, data_dir))
