"""Gold layer: a star schema with five dimensions and one fact row per asset and event time.

The time dimension has one row per timestamp and is nearly as large as the fact table. Assets and free-text reasons
also grow with the data, so no dimension is assumed to be broadcastable: surrogate keys are assigned in parallel and
each dimension's size is estimated before its join. The fact table is partitioned by ``year`` and ``month``, so queries
that filter by month use partition pruning and need no join.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.dates import calendar_attributes, year_month
from starkiln.operators.cleaning import require_columns
from starkiln.operators.dimensions import Dimension, assign_keys
from starkiln.operators.joins import (
    TableSize,
    fits_broadcast,
    lookup_join,
    estimate_table_size,
    filter_new_keys,
)
from starkiln.operators.merging import count_rows_by_partition
from starkiln.operators.relationships import (
    Relationship,
    Tables,
    audit_relationships,
    join_dimensions,
)
from starkiln.plans.logistics.schema import (
    EVENT_COLUMNS,
    LOAD_ORDER,
    METRICS,
    MISMATCH_FLAG,
    SHIPMENT_EVENTS,
    Warehouse,
)
from starkiln.plans.logistics.silver import (
    REMOVED_EVENTS,
    SILVER_EVENTS,
    convert_types,
    read_events,
    write_unflagged_silver,
)
from starkiln.session import run_concurrently
from starkiln.sources.layers import Draft
from starkiln.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

TIME = Dimension(
    "dim_tiempo",
    "time_id",
    ("event_time",),
    attributes=partial(calendar_attributes, "event_time"),
)
ASSET = Dimension("dim_activo", "asset_key", ("asset_id",))
SHIPMENT_STATUS = Dimension(
    "dim_estado_envio", "shipment_status_key", ("shipment_status",)
)
TRAFFIC_STATUS = Dimension("dim_trafico", "traffic_status_key", ("traffic_status",))
DELAY = Dimension(
    "dim_demora",
    "delay_key",
    ("logistics_delay", "logistics_delay_reason"),
    keeps_nulls=True,
)

DIMENSIONS = (TIME, ASSET, SHIPMENT_STATUS, TRAFFIC_STATUS, DELAY)
FACT = "fact_envio_evento"
FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
FACT_COLUMNS = ("row_id", *FOREIGN_KEYS, *METRICS, MISMATCH_FLAG)
RELATIONSHIPS = tuple(
    Relationship(FACT, dimension.key, dimension.table) for dimension in DIMENSIONS
)

_FACT_PARTITIONS = ("year", "month")

# Called with the table name after each table is written, before any table is published.
ProgressCallback = Callable[[str], None]


def log_progress(table: str) -> None:
    log.debug("Wrote %s.", table)


def load_gold(
    warehouse: Warehouse, on_written: ProgressCallback = log_progress
) -> dict[str, int]:
    """Sync the star schema with the stored silver table and return each table's row count.

    If silver has only received merges since the star schema was built, load incrementally and preserve surrogate keys.
    Otherwise run a full rebuild. In both cases, all six tables are published atomically.
    """
    silver = warehouse.silver.current()
    events = silver.read(SILVER_EVENTS)
    build_id = silver.notes.get("build")
    with warehouse.gold.update() as draft:
        if build_id and build_id == draft.notes.get("silver_build"):
            is_new_load = F.col("load_no") > draft.notes["silver_loads"]
            events = events.filter(is_new_load)
            if REMOVED_EVENTS in silver:
                _remove_facts(draft, silver.read(REMOVED_EVENTS).filter(is_new_load))
        else:
            draft.start_over()
        row_counts = extend_star(draft, events, on_written)
        draft.notes.update(
            source=silver.version,
            silver_build=build_id,
            silver_loads=silver.notes.get("loads"),
        )
    log.info("Gold row counts: %s", row_counts)
    return row_counts


@scratch_scope()
def extend_star(
    draft: Draft, events: DataFrame, on_written: ProgressCallback = log_progress
) -> dict[str, int]:
    """Append new fact rows and dimension members, and return each table's row count.

    Existing rows and keys never change. An empty draft gets a full build. ``events`` should be materialized.
    """
    require_columns(
        events, (*LOAD_ORDER, *EVENT_COLUMNS, MISMATCH_FLAG), "The silver table"
    )
    existing = dict(draft)
    row_counts = draft.notes.setdefault("row_counts", {})
    if existing:
        months = count_rows_by_partition(events, year_month("event_time"))
        existing.update(
            {
                table: existing[table].filter(_month_predicate(months))
                for table in (FACT, TIME.table)
            }
        )

    def load_dimension(dimension: Dimension) -> tuple[DataFrame, TableSize]:
        """Append new members, then return the key map for only the members in ``events``, along with its size."""
        table = dimension.table
        if table in existing:
            matched, new_members = dimension.sort_out(
                events, LOAD_ORDER, existing[table], last_key=row_counts[table]
            )
            inserted = draft.append(table, new_members)
            row_counts[table] += inserted.count()
            key_map = matched.union(dimension.key_map(inserted))
        else:
            key_map = dimension.key_map(
                draft.append(table, dimension.members(events, LOAD_ORDER))
            )
        on_written(table)
        size = estimate_table_size(key_map)
        row_counts.setdefault(table, size.rows)
        return key_map, size

    new_events, *sized_key_maps = run_concurrently(
        events.sparkSession,
        lambda: (
            filter_new_keys(events, existing[FACT], ["row_id"])
            if FACT in existing
            else events
        ),
        *(partial(load_dimension, dimension) for dimension in DIMENSIONS),
    )
    load_no = draft.notes["loads"] = draft.notes.get("loads", 0) + 1
    extra_columns = {
        "load_no": F.lit(load_no),
        "year": F.year("event_time"),
        "month": F.month("event_time"),
    }
    key_maps = dict(zip(DIMENSIONS, sized_key_maps, strict=True))
    # If the time dimension join requires a shuffle, that shuffle also co-locates each month's rows.
    broadcast_time = key_maps[TIME][1].fits_broadcast
    facts = assign_keys(
        new_events.withColumns(extra_columns),
        key_maps,
        None if broadcast_time else TIME,
    )
    inserted = draft.append(
        FACT,
        facts.select(*FACT_COLUMNS, *extra_columns),
        _FACT_PARTITIONS,
        gather=broadcast_time,
    )
    row_counts[FACT] = row_counts.get(FACT, 0) + inserted.count()
    on_written(FACT)
    return {
        table: row_counts[table]
        for table in (*(dimension.table for dimension in DIMENSIONS), FACT)
    }


def _remove_facts(draft: Draft, events: DataFrame) -> None:
    """Rewrite the affected fact partitions without ``events``. Dimension rows are kept so keys are never reused."""
    partition_counts = count_rows_by_partition(events, year_month("event_time"))
    months = [
        divmod(month, 100) if month else (None, None) for month in partition_counts
    ]
    if partition_dirs := draft.take_partitions(FACT, _FACT_PARTITIONS, months):
        affected_rows = draft.read(FACT, partition_dirs)
        delete_keys = events.select("row_id")
        can_broadcast = fits_broadcast(delete_keys)
        remaining_rows = lookup_join(
            affected_rows, delete_keys, ["row_id"], "left_anti", small=can_broadcast
        )
        rewritten_rows = draft.append(
            FACT, remaining_rows, _FACT_PARTITIONS, gather=not can_broadcast
        )
        draft.notes["row_counts"][FACT] -= (
            affected_rows.count() - rewritten_rows.count()
        )


def _month_predicate(months: Iterable[int]) -> Column:
    """Build a predicate that prunes both partitions and Parquet row groups. Month 0 represents a null event time."""
    clauses = (
        f"year = {month // 100} AND month = {month % 100}" if month else "year IS NULL"
        for month in months
    )
    return F.expr(" OR ".join(["false", *clauses]))


def select_star_columns(
    star: Tables, columns: Iterable[str], conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per event with the given fact and dimension columns, joining only the required dimensions."""
    return join_dimensions(star, FACT, RELATIONSHIPS, columns, conditions)


def materialize_star(spark: SparkSession, data_dir: str) -> Tables:
    """Load raw events through silver and gold in a temporary warehouse, and return the gold tables."""
    warehouse = Warehouse.temporary(spark)
    write_unflagged_silver(SHIPMENT_EVENTS.read(spark, data_dir), warehouse)
    load_gold(warehouse)
    return warehouse.gold.current()


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return its fact table."""
    return materialize_star(spark, data_dir)[FACT].select(*FACT_COLUMNS)


def gold_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Build the star schema from events ingested before ``cutoff``, append the rest, and return the fact table."""
    warehouse = Warehouse.temporary(spark)
    events = write_unflagged_silver(SHIPMENT_EVENTS.read(spark, data_dir), warehouse)
    is_before_cutoff = F.col("ingested_at") < cutoff
    for batch in (events.filter(is_before_cutoff), events.filter(~is_before_cutoff)):
        with warehouse.gold.update() as draft:
            extend_star(draft, batch)
    return warehouse.gold.read(FACT).select(
        "row_id", "load_no", *FOREIGN_KEYS, *METRICS
    )


def gold_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored fact table to all five dimensions to produce a denormalized table."""
    return select_star_columns(
        materialize_star(spark, data_dir),
        ("row_id", *EVENT_COLUMNS, *TIME.attributes()),
    )


def gold_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the star schema's relationships for null, orphaned and duplicate keys, and for skew."""
    return audit_relationships(materialize_star(spark, data_dir), RELATIONSHIPS)


def _build_event_key_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Build the time or asset dimension. Deduplication keeps each member's first row, so its shuffle is skipped."""
    return dimension.members(
        convert_types(SHIPMENT_EVENTS.read(spark, data_dir)), LOAD_ORDER
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per distinct event time, with calendar attributes."""
    return _build_event_key_dimension(spark, data_dir, TIME)


def dim_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset dimension: one row per truck."""
    return _build_event_key_dimension(spark, data_dir, ASSET)


def dim_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay dimension: one row per distinct delay flag and reason, including null reasons."""
    return DELAY.members(read_events(spark, data_dir), LOAD_ORDER)


def dim_status_lookups(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = ("shipment_status", "traffic_status"),
) -> DataFrame:
    """Build a lookup dimension for each given categorical column and union them into one table."""
    events = materialize(read_events(spark, data_dir).select(*columns, *LOAD_ORDER))

    def build_lookup(column: str) -> DataFrame:
        members = Dimension(column, "member_key", (column,)).members(events, LOAD_ORDER)
        return members.select(
            F.lit(column).alias("dimension_name"),
            "member_key",
            F.col(column).alias("member"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(build_lookup, column) for column in columns)),
    )
