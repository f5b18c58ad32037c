"""Small-file I/O and directory listings, using the same Hadoop file system that Spark uses for a path."""

import re
import uuid

from pyspark.sql import SparkSession


def _escape_glob(name: str) -> str:
    """Escape Hadoop glob metacharacters so that ``name`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)


class SharedPath:
    """A path on local disk, HDFS or an object store. Intended for metadata and reports, not table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(location)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def address(self) -> str:
        """Return the fully qualified URI, including the scheme, for use on any cluster node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def status(self) -> tuple[int, int]:
        """Return the file size in bytes and the modification time in epoch milliseconds."""
        status = self._system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        entries = self._system.globStatus(
            self._hadoop.Path(f"{_escape_glob(self._path.toString())}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries or ()
        )

    def last_match(self) -> str | None:
        """Treat this path as a glob and return the last matching name in sort order, or None if nothing matches."""
        matches = self._system.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Write to a temporary file and rename it over this path, so that readers never see a partial write."""
        temp_path = SharedPath(
            self._spark, f"{self._path.toString()}.{uuid.uuid4().hex}.pending"
        )
        temp_path.write_text(text)
        rename_enum = self._hadoop.Options.Rename
        rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(temp_path._path, self._path, rename_options)

    def copy_to(self, target: "SharedPath") -> None:
        delete_source = False
        conf = self._system.getConf()
        self._hadoop.FileUtil.copy(
            self._system, self._path, target._system, target._path, delete_source, conf
        )

    def rename_if_free(self, target: "SharedPath") -> bool:
        """Rename this path unless ``target`` already exists. Return whether the rename succeeded."""
        return not target.exists() and self._system.rename(self._path, target._path)

    def create_temporary_folder(self) -> None:
        """Create this directory and register it for deletion on application exit. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete this directory now, but only if this application created it as a temporary directory."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)
