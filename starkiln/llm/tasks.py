"""Helpers for running vectorised code in Spark tasks, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkiln.functions.columns import as_column
from starkiln.sources.files import SharedPath
from starkiln.sources.scratch import create_scratch_dir

# Vectorised code uses tens of bytes of memory per byte of text, so this keeps a Python worker near 100 MB.
BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through a function that yields the columns of ``schema``, in order."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each whole group. The caller must ensure that group sizes are bounded."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def add_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compute the columns of ``schema`` from ``text`` and append them to the columns in ``keep`` (default: all).

    A new column replaces an existing one with the same name.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = (
        (docs if keep is None else docs.select(*map(as_column, keep)))
        .drop(*added_schema.names)
        .schema
    )
    passthrough_cols = [
        as_column(name).alias(f"kept_{i}")
        for i, name in enumerate(passthrough_schema.names)
    ]

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, batch_bytes):
            yield [*batch.columns[1:], *func(batch["text"])]

    input_df = docs.select(F.col("text").cast("string"), *passthrough_cols)
    return map_batches(
        input_df,
        append_columns,
        StructType([*passthrough_schema.fields, *added_schema.fields]),
    )


def split_text_batches(
    batches: Batches, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has about ``max_bytes`` of ``text``. A text is never split."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        )


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices whose row sizes, excluding the first row, sum to less than ``limit``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is already configured.

    Spark holds several off-heap copies of each batch, which still count towards the container's memory limit.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, _ARROW_BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Ship starkiln to executors, once per application, so they can import it without having it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files("starkiln"), "starkiln"):
            archive.writestr(name, source)
    path = f"{create_scratch_dir(spark, 'code')}/starkiln-tasks.zip"
    SharedPath(spark, path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
