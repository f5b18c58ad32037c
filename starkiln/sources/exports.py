"""Export a layer as plain Parquet tables at a stable path, for tools that do not support layer versioning."""

import uuid
from collections.abc import Callable
from functools import partial

from starkiln.errors import ConcurrentWriteError, JobError, MissingInputError
from starkiln.session import run_concurrently
from starkiln.sources.files import SharedPath
from starkiln.sources.layers import Snapshot

_VERSION_MARKER = "_exported_version"


def exported_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def export_layer(
    snapshot: Snapshot,
    folder: str,
    on_written: Callable[[str], None] = lambda table: None,
) -> bool:
    """Export each published table, with all columns, to ``<folder>/<table>.parquet``. Return False if up to date.

    Tables are written to a staging directory and then moved into place with one rename, so readers never see a mix
    of old and new tables, although the folder is briefly absent. The previous export moves to ``<folder>.history``
    for a retention policy to clean up. Raises ``JobError`` if the folder is non-empty and is not an export.
    ``on_written`` is called with each table's name after it is staged and before any table is moved into place.
    """
    spark = snapshot.layer.spark
    folder = folder.rstrip("/")
    if not snapshot:
        raise MissingInputError(
            f"{snapshot.layer.folder} has no tables. Run the {snapshot.layer.job} job first."
        )
    target = SharedPath(spark, folder)
    marker = SharedPath(spark, f"{folder}/{_VERSION_MARKER}")
    if not marker.exists() and target.child_names():
        raise JobError(f"{folder} holds files that are no export. Name a new folder.")
    if marker.exists() and marker.read_text() == snapshot.version:
        return False

    staging_dir = f"{folder}.history/{snapshot.number:06d}-{uuid.uuid4().hex[:12]}"

    def write_table(table: str) -> None:
        snapshot[table].write.parquet(exported_path(f"{staging_dir}/new", table))
        on_written(table)

    # A partitioned table saturates the cluster on its own, so only unpartitioned tables are written concurrently.
    partitioned_tables = [
        table for table in snapshot if snapshot.partition_columns(table)
    ]
    run_concurrently(
        spark,
        *(
            partial(write_table, table)
            for table in snapshot
            if table not in partitioned_tables
        ),
    )
    for table in partitioned_tables:
        write_table(table)
    SharedPath(spark, f"{staging_dir}/new/{_VERSION_MARKER}").write_text(
        snapshot.version
    )
    if target.exists():
        target.rename_if_free(SharedPath(spark, f"{staging_dir}/replaced"))
    if not SharedPath(spark, f"{staging_dir}/new").rename_if_free(target):
        raise ConcurrentWriteError(
            f"{folder} could not be replaced, as another job is using it. Run this one again."
        )
    return True
