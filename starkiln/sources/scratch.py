"""Scratch storage for intermediate results that are reused across Spark jobs and must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkiln.errors import JobError
from starkiln.sources.files import SharedPath

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")
_folders: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a new folder in the cluster's ``spark.checkpoint.dir``. It lasts until the application ends."""
    folder = f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    SharedPath(spark, folder).create_temporary_folder()
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise JobError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="starkiln-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch storage and read them back, truncating the lineage.

    The files are kept until they are released, the enclosing :func:`scratch_scope` exits, or the application ends.
    """
    spark = rows.sparkSession
    folder = create_scratch_dir(spark, "stage")
    path = SharedPath(spark, folder)
    if (scope := _scope.get(None)) is not None:
        scope.callback(path.remove_temporary_folder)
    rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _folders[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _folders.pop(df).remove_temporary_folder()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized in a block or decorated job on exit, so scratch data does not accumulate.

    Yields a function for materializing results that must outlive the scope.
    """
    outer_context = copy_context()
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield lambda rows: outer_context.copy().run(materialize, rows)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection.

    A job that materializes every step then only needs disk space for its largest step, not for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples. Using Arrow embeds them in the plan, so no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
