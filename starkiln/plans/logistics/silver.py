"""Silver layer: one typed row per truck and timestamp. Suspect values are flagged but never changed or dropped.

Step order matters. Keys are cleaned before deduplication so that whitespace-padded IDs match. Flags and counts are
computed afterwards so that duplicate events are not counted twice.

The table is partitioned by event month and load number. Every row keeps the ``row_id`` of its bronze row.
"""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.functions.dates import parse_timestamp, year_month
from starkiln.functions.numbers import is_nonzero
from starkiln.functions.text import has_text, strip
from starkiln.operators.cleaning import (
    keep_first,
    keep_first_in_ranges,
    null_non_finite,
    present_columns,
    require_columns,
)
from starkiln.operators.joins import lookup_join, filter_new_keys
from starkiln.operators.merging import (
    filter_partitions,
    merge_table,
    count_rows_by_partition,
)
from starkiln.operators.outliers import Quartiles, find_quartiles, flag_outliers
from starkiln.operators.profiling import aggregate_to_rows
from starkiln.plans.logistics.bronze import (
    BRONZE_EVENTS,
    WITHDRAWN,
    import_raw_events,
    append_bronze,
    is_withdrawn,
    read_landing_lines,
    get_active_events,
)
from starkiln.plans.logistics.schema import (
    BRONZE_COLUMNS,
    CATEGORIES,
    EVENT_COLUMNS,
    EVENT_KEY,
    EVENT_MONTH,
    HEADER_NAMES,
    LOAD_ORDER,
    METRICS,
    MISMATCH_FLAG,
    OUTLIER_FLAGS,
    OUTLIER_PREFIX,
    SHIPMENT_EVENTS,
    Warehouse,
)
from starkiln.session import run_concurrently
from starkiln.sources.csv_files import write_report
from starkiln.sources.layers import Draft, Snapshot
from starkiln.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

SILVER_EVENTS = "silver_events"
QUALITY_REPORT = "dq_report"
# Records the rows deleted by each load so that deletes can be propagated to gold.
REMOVED_EVENTS = "removed_events"

_REQUIRED_COLUMNS = (*EVENT_KEY, "logistics_delay", "logistics_delay_reason")
_PARTITIONS = (EVENT_MONTH, "load_no")


@dataclass(frozen=True)
class SilverSummary:
    rows_kept: int
    duplicates_removed: int
    rule_mismatches: int


@dataclass(frozen=True)
class MergeSummary:
    load_no: int
    rows_inserted: int
    rows_ignored: int


def convert_types(
    bronze: DataFrame, time_pattern: str | None = None, delay_if_missing: bool = True
) -> DataFrame:
    """Parse timestamps, convert the delay flag to boolean, trim categorical columns and null out non-finite metrics.

    Invalid values never drop a row or fail the job. Optional columns may be absent, and unknown ones pass through.
    """
    require_columns(bronze, _REQUIRED_COLUMNS, "The bronze table")
    return null_non_finite(bronze, METRICS).withColumns(
        {
            "event_time": parse_timestamp("event_time", time_pattern),
            "logistics_delay": is_nonzero("logistics_delay", delay_if_missing),
            **{name: strip(name) for name in present_columns(bronze, CATEGORIES)},
        }
    )


def deduplicate(typed: DataFrame, in_time_order: bool = False) -> DataFrame:
    """Keep the first-loaded row per truck and timestamp.

    Nulls compare equal, so a truck's rows with unparseable timestamps collapse into one.
    """
    require_columns(typed, LOAD_ORDER, "The bronze table")
    return (keep_first_in_ranges if in_time_order else keep_first)(
        typed, EVENT_KEY, LOAD_ORDER
    )


def flag_delay_rule(typed: DataFrame) -> DataFrame:
    """Flag rows that have a delay reason but are not marked as delayed."""
    return typed.withColumn(
        MISMATCH_FLAG, ~F.col("logistics_delay") & has_text("logistics_delay_reason")
    )


def clean_events(bronze: DataFrame, in_time_order: bool = False) -> DataFrame:
    """Return the typed, deduplicated and rule-checked events used by all downstream steps.

    ``in_time_order`` costs extra scans of ``bronze`` but avoids another shuffle when writing partitioned by month.
    """
    return (
        bronze.transform(convert_types)
        .transform(deduplicate, in_time_order)
        .transform(flag_delay_rule)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events from ``data_dir`` and clean them on the fly."""
    return clean_events(SHIPMENT_EVENTS.read(spark, data_dir))


def quality_report(silver: DataFrame, bronze_rows: int) -> DataFrame:
    """Count duplicates, rule violations, unparseable timestamps, nulls and outliers in one scan.

    Per-column checks are named after the source file headers.
    """
    checks = {
        "duplicates_removed": f"{bronze_rows}L - count(*)",
        "delay_reason_rule_mismatches": f"count_if({MISMATCH_FLAG})",
        "timestamp_unparseable": "count_if(event_time IS NULL)",
    }
    for column in present_columns(silver, METRICS + CATEGORIES):
        checks[f"nulls_{HEADER_NAMES[column]}"] = f"count_if({column} IS NULL)"
        if column in METRICS:
            checks[f"outliers_{HEADER_NAMES[column]}"] = (
                f"count_if({OUTLIER_PREFIX}{column})"
            )
    row_exprs = (
        {
            "check_no": str(check_no),
            "check_name": f"'{name}'",
            "check_count": count_expr,
        }
        for check_no, (name, count_expr) in enumerate(checks.items(), start=1)
    )
    return aggregate_to_rows(silver, row_exprs)


def get_bronze_origin(bronze: Snapshot) -> dict:
    """Return the metadata identifying a bronze snapshot's rows, which silver records as its ``origin``."""
    return {
        name: bronze.notes[name]
        for name in ("build", "last_row_id", WITHDRAWN)
        if name in bronze.notes
    }


def load_silver(warehouse: Warehouse) -> SilverSummary:
    """Rebuild the silver layer from the stored bronze table."""
    bronze = warehouse.bronze.current()
    return write_silver(get_active_events(bronze), warehouse, get_bronze_origin(bronze))


@scratch_scope()
def write_silver(
    bronze: DataFrame, warehouse: Warehouse, origin: dict | None = None
) -> SilverSummary:
    """Overwrite the silver table, with outlier flags, and its quality report. Quality issues never fail the run."""
    events = clean_events(bronze, in_time_order=True)
    events, bronze_rows = run_concurrently(
        warehouse.spark, lambda: materialize(events), bronze.count
    )
    quartiles = find_quartiles(events, present_columns(events, METRICS))
    silver = flag_outliers(events, quartiles, OUTLIER_PREFIX)
    with warehouse.silver.update() as draft:
        draft.start_over()
        run_concurrently(
            warehouse.spark,
            lambda: _write_initial_load(draft, silver, origin, quartiles),
            lambda: draft.replace(QUALITY_REPORT, quality_report(silver, bronze_rows)),
        )
    counts = export_report(warehouse)
    duplicate_count = counts["duplicates_removed"]
    summary = SilverSummary(
        bronze_rows - duplicate_count,
        duplicate_count,
        counts["delay_reason_rule_mismatches"],
    )
    log.info("%s", summary)
    return summary


def write_unflagged_silver(
    bronze: DataFrame, warehouse: Warehouse, origin: dict | None = None
) -> DataFrame:
    """Overwrite silver with the cleaned events and return them.

    Omits the outlier flags and the quality report, which gold does not need.
    """
    with warehouse.silver.update() as draft:
        draft.start_over()
        _write_initial_load(draft, clean_events(bronze, in_time_order=True), origin, {})
    return draft.read(SILVER_EVENTS)


@scratch_scope()
def merge_into_silver(warehouse: Warehouse) -> MergeSummary:
    """Apply bronze withdrawals and new rows to silver under the next ``load_no``. No-op if there are neither.

    Existing rows were loaded first and take precedence, so merging new rows is an append. Only the affected month
    partitions are read. New rows are flagged with the fences from the last full build, and the report is updated.
    """
    bronze = warehouse.bronze.current()
    with warehouse.silver.update() as draft:
        last_origin = draft.notes.get("origin")
        origin = get_bronze_origin(bronze)
        if not last_origin or last_origin["build"] != origin.get("build"):
            raise JobError(
                f"{warehouse.silver.folder} was not made from this bronze table. Run the silver job first."
            )
        load_no = draft.notes["loads"] + 1
        if last_origin == origin:
            return MergeSummary(load_no, 0, 0)
        draft.notes.update(origin=origin, loads=load_no)
        if last_origin.get(WITHDRAWN) != origin.get(WITHDRAWN):
            _remove_withdrawn_events(draft, bronze, last_origin)
        new_events = get_active_events(bronze).filter(
            F.col("row_id") > last_origin["last_row_id"]
        )
        bronze_rows, rows_inserted = new_events.count(), 0
        if bronze_rows:
            incoming = materialize(
                _add_partition_columns(clean_events(new_events), load_no)
            )
            existing = filter_partitions(
                draft.read(SILVER_EVENTS),
                EVENT_MONTH,
                count_rows_by_partition(incoming, EVENT_MONTH),
            )
            rows_inserted = _add_events(
                draft, filter_new_keys(incoming, existing, EVENT_KEY), bronze_rows
            ).count()
    export_report(warehouse)
    summary = MergeSummary(load_no, rows_inserted, bronze_rows - rows_inserted)
    log.info("%s", summary)
    return summary


def _remove_withdrawn_events(draft: Draft, bronze: Snapshot, last_origin: dict) -> None:
    """Delete withdrawn rows, replacing each with the next-loaded record for the same event key, if any.

    ``last_origin`` is the bronze origin as of the previous load. Affected month partitions are rewritten without a
    shuffle, and only the bronze records with affected event keys are deduplicated.
    """
    load_no = draft.notes["loads"]
    month = year_month("event_time")
    is_removed = is_withdrawn(bronze.notes)
    was_merged = (F.col("row_id") <= last_origin["last_row_id"]) & ~is_withdrawn(
        last_origin
    )
    month_counts = count_rows_by_partition(
        convert_types(bronze.read(BRONZE_EVENTS).filter(was_merged & is_removed)), month
    )
    affected = draft.read(
        SILVER_EVENTS,
        draft.take_partitions(SILVER_EVENTS, [EVENT_MONTH], zip(month_counts)),
    )
    withdrawn = affected.filter(is_removed)
    candidates = filter_partitions(
        convert_types(get_active_events(bronze).filter(was_merged)), month, month_counts
    )
    _, removed = run_concurrently(
        affected.sparkSession,
        lambda: draft.append(
            SILVER_EVENTS, affected.filter(~is_removed), _PARTITIONS, gather=False
        ),
        lambda: draft.append(
            REMOVED_EVENTS,
            withdrawn.select("row_id", *EVENT_KEY, F.lit(load_no).alias("load_no")),
        ),
    )
    replacements = lookup_join(
        candidates, removed.select(*EVENT_KEY), EVENT_KEY, "left_semi", null_safe=True
    )
    _add_events(
        draft,
        _add_partition_columns(flag_delay_rule(deduplicate(replacements)), load_no),
        bronze_rows=0,
    )
    _update_quality_report(draft, withdrawn, sum(month_counts.values()), sign=-1)


def _add_events(draft: Draft, events: DataFrame, bronze_rows: int) -> DataFrame:
    quartiles = {
        name: Quartiles(*values) for name, values in draft.notes["quartiles"].items()
    }
    added = draft.append(
        SILVER_EVENTS, flag_outliers(events, quartiles, OUTLIER_PREFIX), _PARTITIONS
    )
    _update_quality_report(draft, added, bronze_rows, sign=1)
    return added


def _update_quality_report(
    draft: Draft, events: DataFrame, bronze_rows: int, sign: int
) -> None:
    if QUALITY_REPORT in draft:
        deltas = quality_report(events, bronze_rows).withColumn(
            "check_count", F.col("check_count") * sign
        )
        merge_table(draft, QUALITY_REPORT, deltas, _sum_check_counts)


def export_report(warehouse: Warehouse) -> dict[str, int]:
    """Export the published quality report, if any, to CSV and return its counts."""
    silver = warehouse.silver.current()
    if QUALITY_REPORT not in silver:
        return {}
    counts = {
        name: count for _, name, count in sorted(silver.read(QUALITY_REPORT).collect())
    }
    write_report(
        warehouse.spark,
        warehouse.quality_report_file,
        ("check", "count"),
        counts.items(),
    )
    return counts


def _write_initial_load(
    draft: Draft,
    silver: DataFrame,
    origin: dict | None,
    quartiles: dict[str, Quartiles],
) -> None:
    """Write events that are already ordered by time as the initial load.

    ``build`` stays the same across later merges, so gold can distinguish an incremental load from a full rebuild.
    """
    draft.replace(
        SILVER_EVENTS, _add_partition_columns(silver, 1), _PARTITIONS, gather=False
    )
    serialized_quartiles = {name: astuple(values) for name, values in quartiles.items()}
    draft.notes.update(
        origin=origin, build=draft.version, loads=1, quartiles=serialized_quartiles
    )


def _add_partition_columns(events: DataFrame, load_no: int) -> DataFrame:
    return events.withColumns(
        {EVENT_MONTH: year_month("event_time"), "load_no": F.lit(load_no)}
    )


def _sum_check_counts(reports: DataFrame) -> DataFrame:
    return reports.groupBy("check_no", "check_name").agg(
        F.sum("check_count").alias("check_count")
    )


def silver_convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw events, including duplicates, with converted types and trimmed categorical columns."""
    return convert_types(SHIPMENT_EVENTS.read(spark, data_dir))


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the first-loaded record per truck and timestamp, logging the number of duplicates removed."""
    bronze = SHIPMENT_EVENTS.read(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    events, bronze_rows = run_concurrently(
        spark, lambda: write_unflagged_silver(bronze, warehouse), bronze.count
    )
    log.info("Removed %d repeated rows.", bronze_rows - events.count())
    return events.select(*BRONZE_COLUMNS)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on the raw events and return the stored table with all its flags."""
    warehouse = Warehouse.temporary(spark)
    write_silver(
        SHIPMENT_EVENTS.read_as_stored(spark, SHIPMENT_EVENTS.path(data_dir)), warehouse
    )
    silver = warehouse.silver.read(SILVER_EVENTS)
    return silver.select(
        *present_columns(silver, (*BRONZE_COLUMNS, MISMATCH_FLAG, *OUTLIER_FLAGS))
    )


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver quality report without writing the silver table."""
    bronze = SHIPMENT_EVENTS.read(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    cleaned = clean_events(bronze).select(*EVENT_COLUMNS, MISMATCH_FLAG)
    events, bronze_rows = run_concurrently(
        spark, lambda: materialize(cleaned), bronze.count
    )
    flagged = flag_outliers(events, find_quartiles(events, METRICS), OUTLIER_PREFIX)
    with warehouse.silver.update() as draft:
        draft.replace(QUALITY_REPORT, quality_report(flagged, bronze_rows))
    export_report(warehouse)
    return draft.read(QUALITY_REPORT)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the raw events, merge the landed deliveries into it, and mark the new rows."""
    warehouse = Warehouse.temporary(spark)
    import_raw_events(SHIPMENT_EVENTS.read(spark, data_dir), warehouse)
    initial_bronze = warehouse.bronze.current()
    run_concurrently(
        spark,
        lambda: write_unflagged_silver(
            get_active_events(initial_bronze),
            warehouse,
            get_bronze_origin(initial_bronze),
        ),
        lambda: append_bronze(read_landing_lines(spark, data_dir), warehouse),
    )
    summary = merge_into_silver(warehouse)
    is_new = (F.col("load_no") == summary.load_no).alias("is_new")
    return warehouse.silver.read(SILVER_EVENTS).select(
        *EVENT_COLUMNS, "source_file", MISMATCH_FLAG, is_new
    )
