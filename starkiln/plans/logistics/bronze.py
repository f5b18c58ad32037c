"""Bronze layer: ingest landed CSV files into a Parquet table with row IDs and lineage columns.

Text is stored unchanged and only numeric fields are cast. Malformed lines are quarantined intact so that the sender
can fix them. Bronze retains every file loaded since the last full refresh, so silver can always be rebuilt from it and
traced back to it. Its metadata (``notes``) records that ``build``, the ``last_row_id`` and any ``withdrawn`` files.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import MissingInputError
from starkiln.operators.deliveries import (
    EXTRA_COLUMNS,
    SKIPPED,
    Deliveries,
    first_csv_name,
    is_accepted,
    is_rejected,
    rejected_lines,
)
from starkiln.plans.logistics.schema import (
    BRONZE_COLUMNS,
    EVENT_LAYOUT,
    LANDING_LINES,
    Warehouse,
)
from starkiln.session import run_concurrently
from starkiln.sources.files import SharedPath
from starkiln.sources.landing import read_all_files, read_lines
from starkiln.sources.layers import Draft, Snapshot
from starkiln.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

BRONZE_EVENTS = "bronze_events"
QUARANTINE = "rejected_lines"
SKIPPED_LINES = "skipped_lines"
LOADED_FILES = "loaded_files"
# Metadata key for the mapping from each withdrawn file name to its highest withdrawn ``row_id``.
WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class BronzeSummary:
    first_file: str | None
    last_file: str | None
    rows_ingested: int
    lines_rejected: int


def select_first_file(lines: DataFrame, landing_path: str) -> DataFrame:
    """Return the lines of the first CSV file by name. ``landing_path`` is only used in the error if there is none."""
    file_name = first_csv_name(lines)
    if file_name is None:
        raise MissingInputError(f"The landing folder {landing_path} holds no CSV file.")
    return lines.filter(F.col("file_name") == file_name)


def read_landing_lines(
    spark: SparkSession, data_dir: str, all_files: bool = True
) -> DataFrame:
    """Read the landing lines table in ``data_dir``, falling back to the CSV files in its ``landing`` subdirectory."""
    if landing_dir := _landing_folder(spark, data_dir):
        return read_lines(spark, landing_dir, all_files)
    lines = LANDING_LINES.read(spark, data_dir)
    return (
        lines if all_files else select_first_file(lines, LANDING_LINES.path(data_dir))
    )


def read_all_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines like :func:`read_landing_lines`, but include non-CSV files."""
    landing_dir = _landing_folder(spark, data_dir)
    return (
        read_all_files(spark, landing_dir)
        if landing_dir
        else LANDING_LINES.read(spark, data_dir)
    )


def _landing_folder(spark: SparkSession, data_dir: str) -> str | None:
    return (
        None
        if SharedPath(spark, LANDING_LINES.path(data_dir)).exists()
        else f"{data_dir}/landing"
    )


def load_bronze(
    lines: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    source: str | None = None,
) -> BronzeSummary:
    """Overwrite the bronze and quarantine tables with the CSV files in ``lines``.

    ``source`` identifies the input, so that a later refresh can check whether this layer is up to date.
    """
    with warehouse.bronze.update() as draft:
        draft.start_over()
        draft.notes["source"] = source
        return append_deliveries(draft, lines, run_time)


def import_raw_events(events_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite bronze with externally loaded raw events. Row IDs are kept; later loads continue from the highest."""
    with warehouse.bronze.update() as draft:
        draft.start_over()
        null_extras = F.lit(None).cast("map<string, string>").alias(EXTRA_COLUMNS)
        null_line_id = F.lit(None).cast("bigint").alias("line_id")
        bronze_df = draft.append(
            BRONZE_EVENTS, events_df.select(*BRONZE_COLUMNS, null_extras, null_line_id)
        )
        draft.notes.update(
            build=draft.version,
            last_row_id=bronze_df.agg(F.max("row_id")).first()[0] or 0,
        )


def loaded_files(warehouse: Warehouse) -> DataFrame | None:
    """Return the table of files ingested into bronze, or ``None`` if it does not exist."""
    snapshot = warehouse.bronze.current()
    return snapshot.read(LOADED_FILES) if LOADED_FILES in snapshot else None


def append_bronze(
    lines: DataFrame, warehouse: Warehouse, run_time: datetime | None = None
) -> BronzeSummary:
    """Append the CSV files in ``lines`` that have not been ingested yet. Bronze is unchanged if there are none."""
    with warehouse.bronze.update() as draft:
        summary = append_deliveries(draft, lines, run_time)
        if summary.first_file:
            draft.notes["source"] = None
    return summary


def withdraw_from_bronze(warehouse: Warehouse, file_name: str) -> bool:
    """Soft-delete the rows ingested from a file so far. Return ``False`` if they were already withdrawn.

    The rows are retained for auditing and the file still counts as loaded, but a corrected file with the same name
    can be ingested.
    """
    with warehouse.bronze.update() as draft:
        file_events_df = draft.read(BRONZE_EVENTS).filter(
            F.col("source_file") == file_name
        )
        last_row_id = file_events_df.agg(F.max("row_id")).first()[0]
        if last_row_id is None:
            raise MissingInputError(
                f"{warehouse.bronze.folder} holds no row of {file_name}."
            )
        previous_withdrawals = draft.notes.get(WITHDRAWN, {})
        draft.notes[WITHDRAWN] = previous_withdrawals | {file_name: last_row_id}
    return draft.notes[WITHDRAWN] != previous_withdrawals


def is_withdrawn(metadata: Mapping) -> Column:
    """Return a predicate matching the bronze or silver rows that ``metadata`` marks as withdrawn."""
    last_row_ids = metadata.get(WITHDRAWN)
    if not last_row_ids:
        return F.lit(False)
    cutoff_by_file = F.create_map(
        *(F.lit(item) for entry in last_row_ids.items() for item in entry)
    )
    is_withdrawn_file = F.isnotnull("source_file") & F.col("source_file").isin(
        *last_row_ids
    )
    return is_withdrawn_file & (F.col("row_id") <= cutoff_by_file[F.col("source_file")])


def get_active_events(snapshot: Snapshot) -> DataFrame:
    """Return the bronze rows that are not withdrawn, which are the input to silver."""
    return (
        snapshot.read(BRONZE_EVENTS)
        .filter(~is_withdrawn(snapshot.notes))
        .drop("line_id")
    )


@scratch_scope()
def append_deliveries(
    draft: Draft, lines: DataFrame, run_time: datetime | None = None
) -> BronzeSummary:
    """Append CSV files with a new name or content. ``row_id`` continues without gaps, ordered by file and line."""
    deliveries = Deliveries.of(lines)
    if LOADED_FILES in draft:
        deliveries = deliveries.without(draft.read(LOADED_FILES))
        if deliveries.headers.isEmpty():
            return BronzeSummary(None, None, 0, 0)
    last_row_id = draft.notes.get("last_row_id", 0)
    records_df = deliveries.numbered_records(EVENT_LAYOUT, "row_id", last_row_id + 1)
    agg_exprs = (
        F.min("file_name"),
        F.max("file_name"),
        F.count_if(is_accepted()),
        F.count_if(is_rejected()),
    )
    summary, *_ = run_concurrently(
        lines.sparkSession,
        lambda: BronzeSummary(*records_df.agg(*agg_exprs).first()),
        lambda: draft.append(
            BRONZE_EVENTS, _accepted_events(records_df, run_time or datetime.now(UTC))
        ),
        lambda: draft.append(QUARANTINE, rejected_lines(records_df)),
        lambda: draft.append(
            SKIPPED_LINES,
            records_df.filter(F.col("outcome") == SKIPPED).select(
                "line_id", "file_name"
            ),
        ),
        lambda: draft.append(LOADED_FILES, deliveries.fingerprints()),
    )
    draft.notes.setdefault("build", draft.version)
    draft.notes["last_row_id"] = last_row_id + summary.rows_ingested
    log.info("%s", summary)
    return summary


def _accepted_events(records_df: DataFrame, run_time: datetime) -> DataFrame:
    ingested_at = run_time.astimezone(UTC).isoformat(timespec="microseconds")
    lineage = {"source_file": F.col("file_name"), "ingested_at": F.lit(ingested_at)}
    return (
        records_df.filter(is_accepted())
        .withColumns(lineage)
        .select(*BRONZE_COLUMNS, EXTRA_COLUMNS, "line_id")
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first CSV file into bronze and return the ingested rows."""
    warehouse = Warehouse.temporary(spark)
    load_bronze(read_landing_lines(spark, data_dir, all_files=False), warehouse)
    return warehouse.bronze.read(BRONZE_EVENTS).select(*BRONZE_COLUMNS)


def bronze_ingest_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files into one bronze table, parsing each with its own header, and return the ingested rows."""
    warehouse = Warehouse.temporary(spark)
    load_bronze(read_landing_lines(spark, data_dir), warehouse)
    return warehouse.bronze.read(BRONZE_EVENTS).select(*BRONZE_COLUMNS)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed file before loading, reporting whether it is selected, header mismatches and line counts."""
    return Deliveries.of(read_all_landing_lines(spark, data_dir)).audit(EVENT_LAYOUT)


def landing_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines of all CSV files and return them with their rejection reasons."""
    records_df = Deliveries.of(read_landing_lines(spark, data_dir)).records(
        EVENT_LAYOUT
    )
    with Warehouse.temporary(spark).bronze.update() as draft:
        draft.replace(QUARANTINE, rejected_lines(records_df))
    return draft.read(QUARANTINE)


def landing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values to reveal schema drift."""
    return Deliveries.of(read_landing_lines(spark, data_dir)).column_types()
