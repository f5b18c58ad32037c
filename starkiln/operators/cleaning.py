"""Column validation, non-finite value handling and deduplication."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.errors import SchemaError
from starkiln.functions.columns import ColumnOrName, quoted
from starkiln.functions.numbers import finite
from starkiln.operators.joins import find_hot_keys


def require_columns(rows: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``SchemaError`` that lists all missing required columns."""
    present = set(rows.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the required column(s) {', '.join(missing)}."
        )


def present_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in ``names`` that exist in the DataFrame, in the order given."""
    present = set(rows.columns)
    return [name for name in names if name in present]


def null_non_finite(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN and infinite values with null in floating-point columns, optionally limited to ``columns``."""
    selected = set(rows.columns if columns is None else columns)
    float_columns = [
        name
        for name, data_type in rows.dtypes
        if name in selected and data_type in ("double", "float")
    ]
    return rows.withColumns({name: finite(name) for name in float_columns})


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys`` (null-safe), keeping the first row. ``order`` must break all ties between distinct rows.

    Spark plans this as a window group limit on both sides of the shuffle. Each task therefore emits at most one row
    per key, so even a hot key reaches its reducer as one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def keep_first_in_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, with the result evenly range-partitioned by key and ready to write.

    Spark applies no group limit before a range shuffle, so hot keys are deduplicated first to avoid skew.
    ``rows`` is read up to five times, so it should be materialized or cheap to recompute.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    if hot_keys := [key for key, _ in find_hot_keys(rows, key_hash)]:
        is_hot = F.expr(key_hash).isin(hot_keys)
        rows = rows.filter(~is_hot).union(keep_first(rows.filter(is_hot), keys, order))
    return keep_first(rows.repartitionByRange(*keys), keys, order)
