"""A layer: a directory of Parquet tables with atomic multi-table commits and snapshot isolation.

An update writes new directories next to the existing ones, then commits a small JSON manifest that lists the
directories of every table. A job that fails midway commits nothing, so it is safe to rerun. Data is never modified
in place or deleted. A layer supports one writer at a time and any number of readers.

The directories are standard Spark partitions, ``<table>/_write=<id>/<column>=<value>``, so partition pruning applies.
"""

import copy
import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starkiln.errors import ConcurrentWriteError, MissingInputError, SchemaError
from starkiln.functions.columns import quoted
from starkiln.session import run_concurrently
from starkiln.sources.files import SharedPath

VERSIONS_DIR = "_versions"

_WRITE = "_write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layer:
    """A layer's location and the job that populates it. The job is named in the error for a missing table."""

    spark: SparkSession
    folder: str
    job: str

    def current(self) -> "Snapshot":
        """Return the latest committed snapshot. Later commits do not affect it."""
        latest = self._path(f"{VERSIONS_DIR}/*.json").last_match()
        return self.as_of(int(latest.removesuffix(".json")) if latest else 0)

    def as_of(self, commit_number: int) -> "Snapshot":
        """Return the snapshot as of the given commit number."""
        return (
            Snapshot(self, **json.loads(self._listing(commit_number).read_text()))
            if commit_number
            else Snapshot(self)
        )

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def update(self) -> Iterator["Draft"]:
        """Commit all writes in the block atomically. Nothing is committed if the block raises."""
        base = self.current()
        draft = Draft(
            self,
            base.number + 1,
            uuid.uuid4().hex,
            *copy.deepcopy((base.tables, base.notes)),
        )
        yield draft
        if (draft.tables, draft.notes) == (base.tables, base.notes):
            return
        manifest = {
            "number": draft.number,
            "version": draft.version,
            "tables": draft.tables,
            "notes": draft.notes,
        }
        pending_path = self._path(f"{VERSIONS_DIR}/{draft.version}.pending")
        pending_path.write_text(json.dumps(manifest, indent=1))
        if not pending_path.rename_if_free(self._listing(draft.number)):
            raise ConcurrentWriteError(
                f"Another job changed {self.folder} meanwhile. Run this one again."
            )

    def unlisted_folders(self) -> list[str]:
        """Return directories unreferenced by the current snapshot, for retention cleanup while no job is running."""
        referenced = {
            folder
            for metadata in self.current().tables.values()
            for folder in metadata["folders"]
        }
        ancestors = {
            folder[:index]
            for folder in referenced
            for index, char in enumerate(folder)
            if char == "/"
        }
        pending = self._path(".").matches(f"*/{_WRITE}=*")
        unreferenced = []
        while pending:
            folder = pending.pop()
            if folder in ancestors:
                pending += [
                    f"{folder}/{child}" for child in self._path(folder).matches("*=*")
                ]
            elif folder not in referenced:
                unreferenced.append(f"{self.folder}/{folder}")
        return sorted(unreferenced)

    def _listing(self, commit_number: int) -> SharedPath:
        return self._path(f"{VERSIONS_DIR}/{commit_number:012d}.json")

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{relative_path}")


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """A consistent view of a layer's tables, keyed by name. ``notes`` holds job metadata committed with them."""

    layer: Layer
    number: int = 0
    version: str | None = None
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    _opened: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def __contains__(self, table: object) -> bool:
        return table in self.tables

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def folders(self, table: str) -> list[str]:
        """Return the paths of a table's Parquet directories."""
        if table not in self:
            raise MissingInputError(
                f"{self.layer.folder} has no table {table}. Run the {self.layer.job} job first."
            )
        return [
            f"{self.layer.folder}/{folder}" for folder in self.tables[table]["folders"]
        ]

    def partition_columns(self, table: str) -> list[str]:
        return self.tables[table]["partition_by"]

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given directories."""
        cache_key = (table, *(self.folders(table) if folders is None else folders))
        if cache_key not in self._opened:
            schema = StructType.fromJson(self.tables[table]["schema"])
            columns = [quoted(name) for name in schema.names]
            reader = self.layer.spark.read.schema(schema.add(_WRITE, "string"))
            reader = reader.option("basePath", f"{self.layer.folder}/{table}")
            self._opened[cache_key] = reader.parquet(*cache_key[1:]).selectExpr(
                *columns
            )
        return self._opened[cache_key]

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for table, df in self.items():
            df.createOrReplaceTempView(table)


class Draft(Snapshot):
    """An uncommitted snapshot of a layer. It reads its own writes, and different tables may be written concurrently."""

    def start_over(self) -> None:
        """Clear all tables and job metadata. Readers see the previous snapshot until this draft is committed."""
        self.tables.clear()
        self.notes.clear()

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Overwrite the table with ``df``."""
        self.tables.pop(table, None)
        self.append(table, df, partition_by, gather)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.layer.spark,
            *(partial(self.replace, table, df) for table, df in tables.items()),
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Append rows matching the table's schema and partitioning, and return them as read back from storage.

        ``gather`` rebalances the rows so that a small partition gets one file and a large one is split across tasks.
        The shuffle is unnecessary for rows just read from the same partitions or already ordered by partition.
        """
        layout = {"schema": df.schema.jsonValue(), "partition_by": list(partition_by)}
        metadata = self.tables.get(table, layout | {"folders": []})
        mismatches = _schema_signature(metadata) ^ _schema_signature(layout)
        if mismatches:
            raise SchemaError(
                f"The stored table {table} and its new rows differ in {', '.join(sorted(mismatches))}."
            )
        folder = f"{table}/{_WRITE}={self.number:06d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.layer.folder}/{folder}"
        output_df = (
            df.hint("rebalance", *partition_by) if partition_by and gather else df
        )
        output_df.write.parquet(path, partitionBy=list(partition_by) or None)
        new_folders = [folder]
        if partition_by:
            partitions = SharedPath(self.layer.spark, path).matches(
                "/".join(f"{name}=*" for name in partition_by)
            )
            new_folders = [f"{folder}/{partition}" for partition in partitions]
        self.tables[table] = metadata | {"folders": metadata["folders"] + new_folders}
        return self.read(
            table, [f"{self.layer.folder}/{new_folder}" for new_folder in new_folders]
        )

    def drop_partitions(self, table: str, column: str, values: Collection[int]) -> None:
        """Remove partitions from the manifest where the integer partition ``column`` is in ``values``."""
        self.take_partitions(table, [column], [(value,) for value in values])

    def take_partitions(
        self, table: str, columns: Sequence[str], values: Iterable[Sequence[int | None]]
    ) -> list[str]:
        """Remove partitions matching ``values`` on ``columns`` from the manifest and return their paths."""
        target_keys = {
            tuple(_NULL_PARTITION if part is None else str(part) for part in value)
            for value in values
        }
        metadata = self.tables[table]
        remaining = []
        removed = []
        for folder in metadata["folders"]:
            partition_spec = dict(
                segment.split("=") for segment in folder.split("/")[1:]
            )
            (
                removed
                if tuple(partition_spec[name] for name in columns) in target_keys
                else remaining
            ).append(folder)
        metadata["folders"] = remaining
        return [f"{self.layer.folder}/{folder}" for folder in removed]


def _schema_signature(metadata: dict) -> set[str]:
    columns = {
        column.simpleString() for column in StructType.fromJson(metadata["schema"])
    }
    return columns | {f"partitioning by {metadata['partition_by']}"}
