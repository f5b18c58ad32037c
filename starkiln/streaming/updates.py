"""Exactly-once micro-batch writes to a layer, and streaming reads from one layer into the next."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkiln.errors import JobError
from starkiln.sources.files import SharedPath
from starkiln.sources.layers import VERSIONS_DIR, Draft, Layer
from starkiln.sources.scratch import scratch_scope
from starkiln.sources.tables import StreamSource

_LAST_BATCH = "last_batch"


def start_incremental_updates(
    source: StreamSource,
    layer: Layer,
    process_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that commits the writes of ``process_batch`` for each micro-batch.

    The batch ID is committed atomically with the tables, so replays after a restart are idempotent: a batch either
    committed nothing or is recorded as done. With a trigger interval in ``every``, such as ``"5 minutes"``, the query
    runs until stopped; otherwise it ends after processing all available data.
    """
    checkpoint_dir = f"{layer.folder}/_stream"
    if (
        _LAST_BATCH in layer.current().notes
        and not SharedPath(layer.spark, checkpoint_dir).exists()
    ):
        raise JobError(
            f"{checkpoint_dir} is gone, so it is unknown which input {layer.folder} holds. Start in a new folder."
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > layer.current().notes.get(_LAST_BATCH, -1):
            with scratch_scope(), layer.update() as draft:
                process_batch(draft, source.rows_of(batch_df))
                draft.notes[_LAST_BATCH] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = source.stream.writeStream.foreachBatch(commit_batch)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def stream_appended_rows(layer: Layer, table: str) -> StreamSource:
    """Stream the rows appended to a layer's table. Rows are emitted only after they are committed."""
    layer.current().folders(table)

    def read_appended_rows(manifests_df: DataFrame) -> DataFrame:
        first_commit, last_commit = manifests_df.agg(
            F.min("number"), F.max("number")
        ).first()
        before = layer.as_of(first_commit - 1)
        after = layer.as_of(last_commit)
        old_folders = set(before.folders(table) if table in before else ())
        new_folders = set(after.folders(table))
        if not old_folders <= new_folders:
            raise JobError(
                f"{table} in {layer.folder} was replaced. Start the stream that follows it in a new folder."
            )
        return after.read(table, sorted(new_folders - old_folders))

    reader = layer.spark.readStream.schema("number bigint").option(
        "pathGlobFilter", "*.json"
    )
    return StreamSource(
        reader.option("maxFileAge", "36500d").json(
            f"{layer.folder}/{VERSIONS_DIR}", multiLine=True
        ),
        read_appended_rows,
    )
