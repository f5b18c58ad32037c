"""Read and write web archives (WARC 1.1, ISO 28500). Each task streams whole files, one record at a time."""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import BadDataError, naming_missing_input
from starkiln.llm.binary_files import prepare_output_dir, create_file, open_file
from starkiln.llm.tasks import BATCH_BYTES, Batches, Columns, map_batches
from starkiln.sources.files import SharedPath

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 31
_GZIP_LEVEL = 1

Headers = list[tuple[str, str]]


class Record(NamedTuple):
    """A WARC record: ordered header fields (names may repeat) and a content block."""

    headers: Headers
    block: bytes

    def compressed(self) -> bytes:
        """Serialize the record as a separate gzip member, so that a reader can start at any record.

        Sets ``Content-Length``, adds ``WARC-Block-Digest`` if missing, and omits headers whose value is None.
        """
        non_null_headers = (
            (name, value) for name, value in self.headers if value is not None
        )
        fields = [
            (name, value)
            for name, value in non_null_headers
            if name.lower() != "content-length"
        ]
        if not any(name.lower() == "warc-block-digest" for name, _ in fields):
            fields.append(("WARC-Block-Digest", digest(self.block)))
        lines = (
            f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
            for name, value in fields
        )
        header_text = "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(self.block)}", "", ""]
        )
        return zlib.compress(
            b"".join([header_text.encode(), self.block, b"\r\n\r\n"]),
            _GZIP_LEVEL,
            _GZIP_FORMAT,
        )


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def record_id(*parts: str | None) -> str:
    """Build a deterministic record id from ``parts``, so that a rerun writes the same records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def read_headers(stream: BinaryIO) -> Headers:
    """Read WARC or HTTP headers up to the first blank line, unfolding indented continuation lines."""
    headers: Headers = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            headers.append((name, value.strip(" \t")))
    return headers


def read_records(path: str) -> Iterator[Record]:
    """Yield all records of a plain or gzipped file. A corrupt or truncated file raises BadDataError with its path."""
    with open_file(path) as raw:
        is_gzipped = raw.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        raw.seek(0)
        stream = io.BufferedReader(
            pa.CompressedInputStream(raw, "gzip") if is_gzipped else raw, BATCH_BYTES
        )
        try:
            while line := stream.readline():
                if line.strip():
                    yield _read_record(line, stream)
        except (OSError, ValueError) as error:
            raise BadDataError(
                f"{path} cannot be read as a web archive: {error}"
            ) from error


def _read_record(first_line: bytes, stream: BinaryIO) -> Record:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with a version")
    headers = read_headers(stream)
    length = int(headers_to_dict(headers).get("content-length", -1))
    if length < 0 or len(block := stream.read(length)) < length:
        raise ValueError("a record has no length or is cut off")
    return Record(headers, block)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of each archive in a directory, partitioned by file size. No content is read."""
    with naming_missing_input(f"There is no folder of web archives at {folder}."):
        return (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.warc*")
            .load(folder)
            .select("path")
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives into one row per record, with columns ``file``, ``headers`` (name-value pairs) and ``block``."""

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for records in _batch_records(read_records(path)):
                yield [path] * len(records), *zip(*records, strict=True)

    schema = (
        "file string, headers array<struct<name: string, value: string>>, block binary"
    )
    return map_batches(list_archives(spark, folder), read_partition, schema)


def write_archives(records: DataFrame, folder: str) -> None:
    """Write rows of ``headers`` and ``block`` to a new directory, one file per partition. Null blocks become empty."""
    spark = records.sparkSession
    folder = prepare_output_dir(spark, folder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        path = f"{folder}/{TaskContext.get().partitionId():07d}.warc.gz"
        with create_file(path) as stream:
            for batch in batches:
                for headers, block in zip(
                    batch["headers"], batch["block"], strict=True
                ):
                    fields = zip(
                        *(column.to_pylist() for column in headers.values.flatten()),
                        strict=True,
                    )
                    stream.write(Record(list(fields), block.as_py()).compressed())
        yield [[path]]

    non_null_records = records.selectExpr(
        "coalesce(headers, array()) AS headers", "coalesce(block, X'') AS block"
    )
    map_batches(non_null_records, write_partition, "path string").write.format(
        "noop"
    ).mode("append").save()
    mark_complete(spark, folder)


def mark_complete(spark: SparkSession, folder: str) -> None:
    SharedPath(spark, f"{folder}/_SUCCESS").write_text("")


def header(name: str) -> Column:
    """Return the first value of the named header in the ``headers`` column, or null if absent."""
    return F.get(
        F.filter("headers", lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record.block) + 64 * len(record.headers)
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
