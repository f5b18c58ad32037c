"""Direct binary file I/O from Spark tasks on a mounted disk, HDFS or an object store supported by Arrow."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from starkiln.errors import JobError
from starkiln.sources.files import SharedPath

_BUFFER_BYTES = 1 << 20


def prepare_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the fully qualified URI of an output directory, raising ``JobError`` if it is not empty."""
    path = SharedPath(spark, output_dir)
    if path.child_names():
        raise JobError(f"{output_dir} is not empty. Write to a new folder.")
    return path.address()


def open_file(address: str) -> pa.NativeFile:
    filesystem, path = _locate(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks publish no partial file."""
    filesystem, path = _locate(address)
    parent_dir, file_name = posixpath.split(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _locate(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", address)
    # Hadoop paths are not percent-encoded and use the Hadoop-specific s3a scheme for S3.
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", address), safe="/:@"))
