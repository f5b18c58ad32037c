"""Read a landing folder as a DataFrame of lines: ``line_id``, ``file_name`` and ``line_text``.

``line_id`` orders lines within a file and may have gaps. Files are split across tasks like any text input, so one
very large file is read as quickly as many small ones. Spark ignores hidden files, such as those starting with ``_``
or ``.``. These are never silently skipped here: batch loads read a copy, and streams fail with the file names.
"""

import re
from collections.abc import Set
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import JobError, MissingInputError
from starkiln.sources.files import SharedPath
from starkiln.sources.scratch import create_small_df, create_scratch_dir
from starkiln.sources.tables import StreamSource

CSV_SUFFIX = ".csv"
# Lines read directly from files include the byte offset of their input split. A split never spans partitions.
SPLIT_START = "split_start"
# They also include a hash of the file's size and modification time.
FILE_STAMP = "file_stamp"

# File names that Spark's file sources ignore, and a glob that matches a superset of them.
_HIDDEN_NAME_PATTERN = re.compile(
    r"(?!_metadata|_common_metadata)(?:_[^=]*|\..*|.*\._COPYING_)", re.S
)
_HIDDEN_CANDIDATE_GLOB = "{_*,.*,*._COPYING_}"
_COPY_PREFIX = "copy-"

# The lower 33 bits of monotonically_increasing_id() hold the row number within a task.
_ROWS_PER_TASK = 1 << 33
# A task may read several splits, so reserve this many line IDs per byte of a split.
_IDS_PER_BYTE = 1 << 16


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Return the ``file_name`` and ``file_stamp`` of each non-empty file in the folder, without reading contents."""
    if not SharedPath(spark, folder).exists():
        raise MissingInputError(f"The landing folder {folder} does not exist.")
    visible_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
    )
    files = visible_files.select(
        _file_name(), "length", F.unix_millis("modificationTime").alias("modified")
    )
    hidden_files = [
        (name, *SharedPath(spark, f"{folder}/{name}").status())
        for name in _list_hidden_files(spark, folder, suffix)
    ]
    if hidden_files:
        files = files.union(create_small_df(spark, hidden_files, files.schema.toDDL()))
    return files.filter("length > 0").select(
        "file_name", F.xxhash64("length", "modified").alias(FILE_STAMP)
    )


def get_landing_version(
    spark: SparkSession, folder: str, all_files: bool = False
) -> str:
    """Return a fingerprint that changes when a file that :func:`read_lines` reads is added, removed or modified."""
    files = list_files(spark, folder, CSV_SUFFIX)
    if not all_files:
        files = files.orderBy("file_name").limit(1)
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files.columns))
    ).first()
    return f"{folder}:{count}:{digest}"


def read_lines(
    spark: SparkSession,
    folder: str,
    all_files: bool = False,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Read lines from the folder's first CSV file by name, or from every CSV file if ``all_files`` is set.

    Files whose ``file_name`` and ``file_stamp`` already appear in ``loaded`` are skipped without being opened.
    """
    files = list_files(spark, folder, CSV_SUFFIX)
    first_file = files.agg(F.min("file_name")).first()[0]
    if first_file is None:
        raise MissingInputError(f"The landing folder {folder} holds no CSV file.")
    names = None if all_files else {first_file}
    if loaded is not None:
        new_files = files.join(loaded, ["file_name", FILE_STAMP], "left_anti").collect()
        names = {
            row.file_name
            for row in new_files
            if all_files or row.file_name == first_file
        }
    return _read(spark, folder, CSV_SUFFIX, names)


def read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from every file in the folder, CSV or not. An empty file yields one row with a null ``line_id``."""
    non_empty_files = list_files(spark, folder)
    visible_files = [
        unquote(uri.rpartition("/")[2]) for uri in spark.read.text(folder).inputFiles()
    ]
    placeholders = [
        (name, "") for name in visible_files + _list_hidden_files(spark, folder)
    ]
    empty_files = create_small_df(
        spark, placeholders, "file_name string, line_text string"
    ).join(non_empty_files, "file_name", "left_anti")
    return _read(spark, folder, "").unionByName(empty_files, allowMissingColumns=True)


def read_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> StreamSource:
    """Stream lines from CSV files, which must arrive atomically. Hidden CSV files raise at startup or in any batch."""

    def check_no_hidden_files() -> None:
        if hidden_files := _list_hidden_files(spark, folder, CSV_SUFFIX):
            raise JobError(
                f"A stream cannot see {', '.join(hidden_files)} in {folder}. Drop the leading _ or . and go on."
            )

    def transform_batch(batch_df: DataFrame) -> DataFrame:
        check_no_hidden_files()
        return _with_line_ids(batch_df)

    check_no_hidden_files()
    # By default Spark ignores files a week older than the newest, and copies often keep their modification time.
    reader = spark.readStream.option("pathGlobFilter", f"*{CSV_SUFFIX}").option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return StreamSource(_with_file_metadata(reader.text(folder)), transform_batch)


def text_to_lines(text_df: DataFrame) -> DataFrame:
    """Convert a Spark text source scan into lines with IDs and file metadata."""
    return _with_line_ids(_with_file_metadata(text_df))


def _list_hidden_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    names = filter(
        _HIDDEN_NAME_PATTERN.fullmatch,
        SharedPath(spark, folder).matches(_HIDDEN_CANDIDATE_GLOB),
    )
    return [
        name
        for name in names
        if name.endswith(suffix) and SharedPath(spark, f"{folder}/{name}").is_file()
    ]


def _read(
    spark: SparkSession, folder: str, suffix: str, names: Set[str] | None = None
) -> DataFrame:
    text_df = spark.read.option("pathGlobFilter", f"*{suffix}").text(folder)
    lines = text_to_lines(
        text_df if names is None else text_df.filter(_file_name().isin(*names))
    )
    hidden_files = [
        name
        for name in _list_hidden_files(spark, folder, suffix)
        if names is None or name in names
    ]
    if not hidden_files:
        return lines
    staging_dir = create_scratch_dir(spark, "landing")
    for index, name in enumerate(hidden_files):
        SharedPath(spark, f"{folder}/{name}").copy_to(
            SharedPath(spark, f"{staging_dir}/{_COPY_PREFIX}{index}")
        )
    index = F.substring("file_name", len(_COPY_PREFIX) + 1, 10).cast("int")
    return lines.union(
        text_to_lines(spark.read.text(staging_dir)).withColumn(
            "file_name", F.lit(hidden_files)[index]
        )
    )


def _with_line_ids(lines: DataFrame) -> DataFrame:
    """Derive ``line_id`` from split offset and row position, without a shuffle. Apply directly after the file scan."""
    line_id = F.col(
        SPLIT_START
    ) * _IDS_PER_BYTE + F.monotonically_increasing_id().bitwiseAND(_ROWS_PER_TASK - 1)
    return lines.select(
        line_id.alias("line_id"), "file_name", "line_text", SPLIT_START, FILE_STAMP
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _file_name(),
        F.col("_metadata.file_block_start").alias(SPLIT_START),
        F.xxhash64(
            "_metadata.file_size", F.unix_millis("_metadata.file_modification_time")
        ).alias(FILE_STAMP),
        F.col("value").alias("line_text"),
    )


def _file_name() -> Column:
    # Spark URI-encodes the name but leaves "+" literal, so escape it to stop url_decode from turning it into a space.
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")
