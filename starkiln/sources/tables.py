"""Batch and streaming readers for Parquet source tables with a declared schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starkiln.errors import naming_missing_input
from starkiln.operators.cleaning import require_columns


@dataclass(frozen=True)
class StreamSource:
    """A streaming DataFrame and a function that maps each micro-batch to the rows to process."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


@dataclass(frozen=True)
class SourceTable:
    """A source table's name and DDL schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet path with the declared schema. Fail on missing columns, which Spark would fill with nulls."""
        raw_df = self.read_as_stored(spark, path)
        declared_schema = StructType.fromDDL(self.schema)
        require_columns(raw_df, declared_schema.names, path)
        return raw_df.to(declared_schema)

    def read_as_stored(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a path without schema enforcement, for jobs that handle missing and unknown columns themselves."""
        with naming_missing_input(f"There are no {self.name} at {path}."):
            return spark.read.parquet(path)

    def watch(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> StreamSource:
        """Stream the Parquet files of this source as they arrive in a directory."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return StreamSource(reader.parquet(folder))
