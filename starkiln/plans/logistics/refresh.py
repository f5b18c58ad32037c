"""End-to-end refresh from the landing folder to the star schema, and an audit of the stored tables.

Each layer publishes its input version together with its tables. A restart needs no other state: a layer is up to date
if and only if that version is still current.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.operators.cleaning import present_columns
from starkiln.plans.logistics.bronze import (
    BRONZE_EVENTS,
    QUARANTINE,
    import_raw_events,
    append_bronze,
    load_bronze,
    read_landing_lines,
    get_active_events,
    withdraw_from_bronze,
)
from starkiln.plans.logistics.gold import (
    DIMENSIONS,
    FACT,
    FOREIGN_KEYS,
    ProgressCallback,
    load_gold,
    log_progress,
    select_star_columns,
)
from starkiln.plans.logistics.schema import (
    EVENT_COLUMNS,
    LOAD_ORDER,
    METRICS,
    MISMATCH_FLAG,
    OUTLIER_FLAGS,
    SHIPMENT_EVENTS,
    Warehouse,
)
from starkiln.plans.logistics.silver import (
    SILVER_EVENTS,
    export_report,
    load_silver,
    merge_into_silver,
    get_bronze_origin,
    write_unflagged_silver,
)
from starkiln.sources.layers import Layer

log = logging.getLogger(__name__)


def refresh(
    lines: DataFrame,
    warehouse: Warehouse,
    source: str | None = None,
    incremental: bool = False,
    on_written: ProgressCallback = log_progress,
) -> list[str]:
    """Refresh bronze, silver and gold in order, stopping at the first failure. Return the refreshed layers.

    ``source`` identifies the content of ``lines``. If it is set, up-to-date layers are skipped, so rerunning resumes an
    interrupted refresh; otherwise all layers are rebuilt. ``incremental`` mode overwrites nothing: it appends new files
    to bronze, merges their rows into silver, and extends the star schema.
    """
    refreshed = []
    if incremental:
        _require_silver_from_bronze(warehouse)
        if append_bronze(lines, warehouse).first_file:
            refreshed.append("bronze")
    elif not _is_built_from(warehouse.bronze, source):
        load_bronze(lines, warehouse, source=source)
        refreshed.append("bronze")
    return _refresh_downstream_layers(warehouse, refreshed, incremental, on_written)


def withdraw_delivery(
    warehouse: Warehouse, file_name: str, on_written: ProgressCallback = log_progress
) -> list[str]:
    """Roll back a faulty delivery from silver and gold, and return the layers that changed.

    Events that also appear in another file are restored from that file; the rest are deleted. Surrogate keys are
    preserved. Bronze retains the rows for auditing, but later runs exclude them. The operation is idempotent, and
    repeating it completes an interrupted run.
    """
    _require_silver_from_bronze(warehouse)
    refreshed = ["bronze"] if withdraw_from_bronze(warehouse, file_name) else []
    return _refresh_downstream_layers(
        warehouse, refreshed, incremental=True, on_written=on_written
    )


def is_up_to_date(warehouse: Warehouse) -> bool:
    """Return whether silver and gold are in sync with bronze."""
    silver = warehouse.silver.current()
    is_silver_current = silver.notes.get("origin") == get_bronze_origin(
        warehouse.bronze.current()
    )
    return is_silver_current and _is_built_from(warehouse.gold, silver.version)


def _require_silver_from_bronze(warehouse: Warehouse) -> None:
    silver = warehouse.silver.current()
    if SILVER_EVENTS in silver and not silver.notes.get("origin"):
        raise JobError(
            f"{warehouse.silver.folder} holds events that are not in bronze, so it cannot be extended."
        )


def _refresh_downstream_layers(
    warehouse: Warehouse,
    refreshed: list[str],
    incremental: bool,
    on_written: ProgressCallback,
) -> list[str]:
    """Refresh silver and gold if they are stale, appending each updated layer to ``refreshed``."""
    last_origin = warehouse.silver.current().notes.get("origin")
    origin = get_bronze_origin(warehouse.bronze.current())
    if last_origin == origin:
        # The last run may have stopped between publishing silver and writing its report.
        export_report(warehouse)
    else:
        can_merge = (
            incremental and last_origin and last_origin["build"] == origin["build"]
        )
        (merge_into_silver if can_merge else load_silver)(warehouse)
        refreshed.append("silver")
    if not _is_built_from(warehouse.gold, warehouse.silver.current().version):
        load_gold(warehouse, on_written)
        refreshed.append("gold")
    log.info(
        "Refreshed: %s", ", ".join(refreshed) or "nothing, all layers were up to date"
    )
    return refreshed


def _is_built_from(layer: Layer, source: str | None) -> bool:
    return source is not None and layer.current().notes.get("source") == source


def audit_layers(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count and, where applicable, its dropped, flagged and null-key row counts."""
    bronze = warehouse.bronze.current()
    silver = warehouse.silver.read(SILVER_EVENTS)
    gold = warehouse.gold.current()
    mismatch_count = f"count_if({MISMATCH_FLAG})"
    any_outlier = " OR ".join(["false", *present_columns(silver, OUTLIER_FLAGS)])
    any_null_key = " OR ".join(f"{key} IS NULL" for key in FOREIGN_KEYS)
    count_columns = (
        "row_count",
        "rows_dropped",
        "mismatch_rows",
        "outlier_rows",
        "null_key_rows",
    )

    def compute_counts(table_name: str, df: DataFrame, **count_exprs: str) -> DataFrame:
        columns = (
            f"bigint({count_exprs.get(name, 'NULL')}) AS {name}"
            for name in count_columns
        )
        return df.selectExpr(f"'{table_name}' AS table_name", *columns)

    partial_counts = [
        compute_counts("bronze", bronze.read(BRONZE_EVENTS), row_count="count(*)"),
        compute_counts("bronze", bronze.read(QUARANTINE), rows_dropped="count(*)"),
        compute_counts("silver", bronze.read(BRONZE_EVENTS), rows_dropped="count(*)"),
        compute_counts(
            "silver",
            silver,
            row_count="count(*)",
            rows_dropped="-count(*)",
            mismatch_rows=mismatch_count,
            outlier_rows=f"count_if({any_outlier})",
        ),
        *(
            compute_counts(dim.table, gold.read(dim.table), row_count="count(*)")
            for dim in DIMENSIONS
        ),
        compute_counts(
            FACT,
            gold.read(FACT),
            row_count="count(*)",
            mismatch_rows=mismatch_count,
            null_key_rows=f"count_if({any_null_key})",
        ),
    ]
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy("table_name")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


class _SimulatedFailure(Exception):
    """Raised to interrupt a run for recovery testing."""


@contextmanager
def stopping_after(last_table: str) -> Iterator[ProgressCallback]:
    """Yield an ``on_written`` callback that aborts the block once ``last_table`` is written, for recovery testing."""

    def inject_failure(table: str) -> None:
        if table == last_table:
            raise _SimulatedFailure(table)

    with suppress(_SimulatedFailure):
        yield inject_failure


def simulate_restart(
    lines: DataFrame, warehouse: Warehouse, source: str, stop_after: str
) -> list[str]:
    """Abort a refresh once gold table ``stop_after`` is written, retry, and return the layers the retry refreshed."""
    with stopping_after(stop_after) as inject_failure:
        refresh(lines, warehouse, source, on_written=inject_failure)
    return refresh(lines, warehouse, source)


def logistics_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first landed delivery through all three layers and audit the stored tables."""
    warehouse = Warehouse.temporary(spark)
    refresh(read_landing_lines(spark, data_dir, all_files=False), warehouse)
    return audit_layers(warehouse)


def logistics_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the raw events, incrementally load all landed deliveries, and audit the stored tables."""
    warehouse = Warehouse.temporary(spark)
    import_raw_events(SHIPMENT_EVENTS.read(spark, data_dir), warehouse)
    load_silver(warehouse)
    load_gold(warehouse)
    refresh(read_landing_lines(spark, data_dir), warehouse, incremental=True)
    return audit_layers(warehouse)


def logistics_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh during the gold writes, resume it, and return the fact table joined to its dimensions."""
    warehouse = Warehouse.temporary(spark)
    lines = read_landing_lines(spark, data_dir, all_files=False)
    simulate_restart(lines, warehouse, data_dir, stop_after=DIMENSIONS[0].table)
    return select_star_columns(
        warehouse.gold.current(), ("row_id", *FOREIGN_KEYS, *EVENT_COLUMNS)
    )


def logistics_delivery_rollback(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Build all layers from the raw events, withdraw a delivery (the first by default), and return the fact table.

    ``is_restored`` marks records that had been dropped as duplicates of the withdrawn rows.
    """
    warehouse = Warehouse.temporary(spark)
    events = SHIPMENT_EVENTS.read(spark, data_dir)
    import_raw_events(events, warehouse)
    bronze = warehouse.bronze.current()
    write_unflagged_silver(
        get_active_events(bronze), warehouse, get_bronze_origin(bronze)
    )
    load_gold(warehouse)
    if file_name is None:
        file_name = events.agg(F.min_by("source_file", F.struct(*LOAD_ORDER))).first()[
            0
        ]
    if file_name is not None:
        withdraw_delivery(warehouse, file_name)
    is_restored = (F.col("load_no") > 1).alias("is_restored")
    return warehouse.gold.read(FACT).select(
        "row_id", is_restored, *FOREIGN_KEYS, *METRICS
    )
