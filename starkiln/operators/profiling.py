"""Data profiling for any table. Spark does not treat NaN as null, so apply ``null_non_finite`` first."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starkiln.functions.columns import (
    ColumnOrName,
    as_column,
    named,
    quoted,
    sql_string_literal,
)
from starkiln.functions.numbers import double_sql
from starkiln.operators.joins import lookup_join
from starkiln.operators.quantiles import column_quantiles
from starkiln.sources.scratch import materialize, create_small_df

# SQL expressions keyed by output column name.
AggregateExprs = dict[str, str]


def aggregate_to_rows(df: DataFrame, row_exprs: Iterable[AggregateExprs]) -> DataFrame:
    """Return one row per entry of ``row_exprs``, each of which maps column names to SQL aggregates or constants.

    All output rows are computed in one scan and are returned even if the input is empty.
    """
    struct_fields = (
        ", ".join(f"{sql} AS {quoted(name)}" for name, sql in exprs.items())
        for exprs in row_exprs
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in struct_fields)
    return df.agg(F.expr(f"array({structs_sql}) AS lines")).selectExpr("inline(lines)")


def aggregate_per_column(
    df: DataFrame,
    columns: Iterable[str],
    build_exprs: Callable[[str, str], AggregateExprs],
) -> DataFrame:
    """Return one row per column with ``column_name`` and the aggregates from ``build_exprs(name, quoted_name)``."""
    return aggregate_to_rows(
        df,
        (
            {"column_name": sql_string_literal(name), **build_exprs(name, quoted(name))}
            for name in columns
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and null and non-null counts."""
    row_exprs = (
        {
            "column_no": str(position),
            "column_name": sql_string_literal(name),
            "data_type": sql_string_literal(data_type),
            "row_count": "count(*)",
            "non_null_count": f"count({quoted(name)})",
            "null_count": f"count(*) - count({quoted(name)})",
        }
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return aggregate_to_rows(df, row_exprs)


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles for ``columns`` (default: all numeric)."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    if not columns:
        return describe(df.sparkSession.range(0)).limit(0)
    quartiles = column_quantiles(df, columns, (0.25, 0.5, 0.75))
    return aggregate_per_column(
        df, columns, lambda name, col_sql: summary_stat_exprs(col_sql, *quartiles[name])
    )


def summary_stat_exprs(
    col_sql: str, q1: float | None, median: float | None, q3: float | None
) -> AggregateExprs:
    """Build the :func:`describe` aggregates for one column with precomputed quartiles."""
    return {
        "value_count": f"count({col_sql})",
        "mean": f"avg(double({col_sql}))",
        "std": f"stddev_samp({col_sql})",
        "min_value": f"double(min({col_sql}))",
        "q1": double_sql(q1),
        "median": double_sql(median),
        "q3": double_sql(q3),
        "max_value": f"double(max({col_sql}))",
    }


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its number of ``extra_copies``, treating nulls as equal.

    Only row hashes are shuffled to find candidate duplicates, and only the candidates are compared on all columns.
    """
    columns = list(map(as_column, df.columns))
    hashed_df = df.withColumn("_row_hash", F.xxhash64(*columns))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_row_hash").count().filter("count > 1").select("_row_hash")
    )
    candidates_df = lookup_join(
        hashed_df, duplicate_hashes_df, ["_row_hash"], "left_semi"
    )
    return (
        candidates_df.groupBy(*columns)
        .agg((F.count("*") - 1).alias("extra_copies"))
        .filter("extra_copies > 0")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each non-null value, most frequent first."""
    value = as_column(column)
    counts_df = (
        df.filter(value.isNotNull()).groupBy(value).agg(F.count("*").alias("row_count"))
    )
    return counts_df.orderBy(F.desc("row_count"), value)


def grouped_mean(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return each non-null key's ``row_count``, along with the ``value_count`` and ``mean`` of ``column``."""
    group_key = as_column(key)
    value = as_column(column)
    agg_exprs = {
        "row_count": F.count("*"),
        "value_count": F.count(value),
        "mean": F.avg(value),
    }
    return df.filter(group_key.isNotNull()).groupBy(group_key).agg(*named(agg_exprs))


def top_n_rows(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, ranked from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count values in equal-width bins from min to max, returning ``bin_no``, both edges and ``row_count``.

    Each bin includes its lower edge, and the last also includes the maximum. Empty bins are returned. A constant
    column uses a range of width 1, and a column with no non-null values has no bins.
    """
    values_df = df.select(as_column(column).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    edges = _bin_edges(*values_df.agg(F.min("value"), F.max("value")).first(), num_bins)
    empty_bins_df = create_small_df(
        df.sparkSession,
        [
            (bin_no, edges[bin_no - 1], edges[bin_no], 0)
            for bin_no in range(1, len(edges))
        ],
        "bin_no int, lower_edge double, upper_edge double, row_count bigint",
    )
    if not edges:
        return empty_bins_df
    counts_df = values_df.groupBy(
        _bin_number(F.col("value"), edges, 1, num_bins).alias("bin_no")
    ).count()
    # Safe to broadcast: there is at most one row per bin.
    joined_df = empty_bins_df.join(F.broadcast(counts_df), "bin_no", "left")
    return joined_df.withColumn("row_count", F.coalesce("count", "row_count")).drop(
        "count"
    )


def _bin_edges(low: float | None, high: float | None, num_bins: int) -> list[float]:
    if low is None:
        return []
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [low + i * ((high - low) / num_bins) for i in range(num_bins)] + [high]


def _bin_number(value: Column, edges: Sequence[float], first: int, last: int) -> Column:
    """Find the bin by binary search, since dividing by the bin width can put a value on an edge in the wrong bin."""
    if first == last:
        return F.lit(first)
    middle = (first + last) // 2
    return F.when(
        value < edges[middle], _bin_number(value, edges, first, middle)
    ).otherwise(_bin_number(value, edges, middle + 1, last))
