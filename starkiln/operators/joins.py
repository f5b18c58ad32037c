"""Joins that broadcast a table if its measured size allows, and otherwise salt hot keys to reduce skew."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starkiln.functions.columns import as_column, quoted
from starkiln.sources.scratch import create_small_df

BROADCAST_BYTES_SETTING = "spark.starkiln.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Size salt buckets at a quarter of an average partition, since several buckets may hash to the same partition.
_SALT_BUCKETS_PER_TASK = 4
_HOT_KEY_SAMPLE = 0.01


class TableSize(NamedTuple):
    rows: int
    fits_broadcast: bool


def estimate_table_size(table: DataFrame) -> TableSize:
    """Count the table's rows and compare its estimated uncompressed size with ``spark.starkiln.broadcastBytes``."""
    threshold = int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(table.columns)}L"] + [
        f"coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    row_count, size_bytes = table.selectExpr(
        "count(*)", f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).first()
    return TableSize(row_count, size_bytes <= threshold)


def fits_broadcast(table: DataFrame) -> bool:
    return estimate_table_size(table).fits_broadcast


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    small: bool | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has one or a few rows per key.

    A small table is broadcast, which avoids shuffling ``rows``. Otherwise each hot key of ``rows`` is salted in
    proportion to its frequency, and only its lookup rows are replicated. Both sides are read twice, so they should be
    materialized or cheap to recompute. Pass ``small`` if the table's size is already known. In a chain of joins, pass
    the first DataFrame as ``keys_from`` so that hot key detection does not recompute the earlier joins.
    """
    if small is None:
        small = fits_broadcast(table)
    if small:
        return _join(rows, F.broadcast(table), on, how, null_safe)
    salted_df, replicated_df, keys = _salt_hot_keys(rows, table, on, keys_from)
    return _join(salted_df, replicated_df, keys, how, null_safe).drop(*keys[len(on) :])


def range_partitioned_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe left :func:`lookup_join` against a large ``table`` with at most one row per key.

    The result is evenly range-partitioned by the join key, so it can be written by key range without another shuffle.
    A regular join would hash-partition the keys, so this unions both sides and sorts each lookup row ahead of its
    matching rows instead.
    """
    salted_df, replicated_df, keys = _salt_hot_keys(rows, table, on, keys_from)
    keys, values = [quoted(name) for name in keys], [
        quoted(name) for name in table.columns if name not in on
    ]
    union_df = salted_df.unionByName(
        replicated_df.select(*keys, F.struct(*values).alias("_entry")),
        allowMissingColumns=True,
    )
    is_left_row = F.isnull("_entry")
    window = (
        Window.partitionBy(*keys)
        .orderBy(is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    enriched_df = union_df.repartitionByRange(*keys).withColumn(
        "_found", F.first("_entry").over(window)
    )
    key_casts = {name: as_column(name).cast(rows.schema[name].dataType) for name in on}
    return (
        enriched_df.filter(is_left_row)
        .withColumns(key_casts)
        .select(*map(quoted, rows.columns), "_found.*")
    )


def join_with_stored(
    rows: DataFrame, stored_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join incoming rows to a much larger stored table using null-safe equality. Keys must be unique on both sides.

    If the incoming keys can be broadcast, a semi join prefilters the stored table so it is never shuffled in full.
    ``rows`` is read three times, so it should be materialized.
    """
    keys_df = rows.select(*keys)
    if fits_broadcast(keys_df):
        stored_df = _join(
            stored_df, F.broadcast(keys_df), keys, "left_semi", null_safe=True
        )
    return _join(rows, stored_df, keys, how, null_safe=True)


def filter_new_keys(
    rows: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not yet in the stored table."""
    return join_with_stored(rows, stored_df.select(*keys), keys, "left_anti")


def find_hot_keys(rows: DataFrame, key_hash: str) -> list[tuple[int, int]]:
    """Return the hash and salt bucket count of each key that would overload a task.

    There are at most a few hot keys per shuffle partition. Sampling affects only row distribution, never query results.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = (
        rows.selectExpr(f"{key_hash} AS key")
        .sample(_HOT_KEY_SAMPLE, seed=0)
        .groupBy("key")
        .count()
    )
    num_buckets = F.ceil(
        F.try_divide(
            F.col("count") * total_buckets, counts_df.agg(F.sum("count")).scalar()
        )
    )
    return (
        counts_df.filter("count > 1")
        .select("key", num_buckets.alias("pieces"))
        .filter("pieces > 1")
        .collect()
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str], keys_from: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys and return both sides with their join keys: ``on``, followed by a salt column if any key is hot."""
    # Cast to a common type so that equal keys have the same hash even if one side has a wider type.
    key_types = rows.select(*on).union(table.select(*on)).dtypes
    key_hash = f"xxhash64({', '.join(f'cast({quoted(name)} AS {data_type})' for name, data_type in key_types)})"
    hot_keys = find_hot_keys(rows if keys_from is None else keys_from, key_hash)
    if not hot_keys:
        return rows, table, list(on)
    hot_keys_df = F.broadcast(
        create_small_df(rows.sparkSession, hot_keys, "_hash bigint, _pieces int")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(hot_keys_df, F.expr(f"{key_hash} = _hash"), "left").fillna(
            1, "_pieces"
        )
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop("_hash", "_pieces")

    salted_df = add_salt(rows, "spark_partition_id() % _pieces")
    replicated_df = add_salt(table, "explode(sequence(0, _pieces - 1))")
    return salted_df, replicated_df, [*on, "_salt"]


def _join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    # Alias the join keys to avoid ambiguous column references when `table` is derived from `rows`.
    aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(name)} {operator} {alias}" for name, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )
