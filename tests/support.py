"""Test helpers for building small inputs, running SQL in DuckDB and comparing tables."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starkiln.operators.joins import BROADCAST_BYTES_SETTING
from starkiln.sources.scratch import create_small_df
from starkiln.sources.tables import SourceTable

# These settings treat every table as large: nothing is broadcast, and shuffles keep several partitions.
CLUSTER_LIKE_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def make_source_df(
    spark: SparkSession, source: SourceTable, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame with the source's schema from dictionaries. Omitted columns are null."""
    column_names = StructType.fromDDL(source.schema).names
    return create_small_df(
        spark, [[row.get(name) for name in column_names] for row in rows], source.schema
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def quantile(values: Sequence[float | None], p: float) -> float | None:
    """Return the exact, linearly interpolated quantile of the finite values, or None if there are none."""
    sorted_values = sorted(
        float(value) for value in values if value is not None and math.isfinite(value)
    )
    if not sorted_values:
        return None
    position = p * (len(sorted_values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + (high - low) * (position - math.floor(position))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in the directory registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def write_landing_files(
    data_dir: str, landing_dir: Path, keep: Callable[[str], bool] = bool
) -> str:
    """Write the landing_lines table out as text files, filtering file names with `keep`."""
    landing_dir.mkdir(exist_ok=True)
    files = run_sql(
        data_dir,
        "SELECT file_name, list(line_text ORDER BY line_id) FROM landing_lines GROUP BY ALL",
    )
    for name, lines in rows_of(files):
        if keep(name):
            (landing_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(landing_dir)


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples. Floats are compared last so rounding errors do not affect the order."""
    table = _to_arrow(table)

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order and rounding errors."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} differ from {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        rows_of(actual), rows_of(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
