"""Approximate statistics from mergeable sketches, using one scan and fixed-size state per column."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import quoted
from starkiln.functions.numbers import double_sql
from starkiln.operators.profiling import AggregateExprs, aggregate_per_column

# 2^14 registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 256
# Keeps the frequency error below one fifth of the requested minimum frequency.
_TRACKED_PER_FREQUENT_VALUE = 20
# The rank error of a KLL sketch of size k exceeds 3 / k about 1% of the time and practically never exceeds 8 / k.
_KLL_ITEMS_PER_ERROR = 8
_KLL_MAX_ITEMS = 65_535


def distinct_sketch_sql(name: str) -> str:
    """Return a SQL aggregate that builds a HyperLogLog sketch of a column's non-null values, of any type."""
    return f"hll_sketch_agg(nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL), {_LOG_REGISTERS})"


def distinct_estimate_sql(sketch_expr: str) -> str:
    """Return a SQL aggregate that merges HyperLogLog sketches and estimates the distinct count."""
    return f"hll_sketch_estimate(hll_union_agg({sketch_expr}))"


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its exact ``non_null_count`` and its ``distinct_estimate``."""

    def build_agg_exprs(name: str, partial_column: str) -> AggregateExprs:
        return {
            "non_null_count": f"coalesce(sum({partial_column}.value_count), 0)",
            "distinct_estimate": distinct_estimate_sql(f"{partial_column}.sketch"),
        }

    return aggregate_per_column(
        _build_partial_sketches(df, columns, distinct_sketch_sql),
        columns,
        build_agg_exprs,
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> dict[str, list[float | None]]:
    """Estimate quantiles with KLL sketches. Each result is a column value within ``rank_error`` of its target rank."""
    sketch_size = math.ceil(_KLL_ITEMS_PER_ERROR / rank_error)
    if sketch_size > _KLL_MAX_ITEMS:
        raise ValueError(
            f"No sketch reaches a rank error of {rank_error}. Use exact quantiles."
        )

    def sketch_sql(name: str) -> str:
        return f"kll_sketch_agg_double(double({quoted(name)}), {sketch_size})"

    def build_agg_exprs(name: str, partial_column: str) -> AggregateExprs:
        merged_sql = f"kll_merge_agg_double({partial_column}.sketch, {sketch_size})"
        ranks_sql = ", ".join(map(double_sql, probabilities))
        quantiles_sql = (
            f"kll_sketch_get_quantile_double({merged_sql}, array({ranks_sql}))"
        )
        return {
            "found": f"if(sum({partial_column}.value_count) > 0, {quantiles_sql}, NULL)"
        }

    results = aggregate_per_column(
        _build_partial_sketches(df, columns, sketch_sql), columns, build_agg_exprs
    ).collect()
    return {name: values or [None] * len(probabilities) for name, values in results}


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_frequency: float
) -> DataFrame:
    """Return each column's frequent values as ``column_name``, ``frequent_value`` (a string) and ``count_estimate``.

    ``min_frequency`` is a fraction of the column's non-null values. Every value that reaches it is included, and
    none below half of it.
    """
    max_tracked = math.ceil(_TRACKED_PER_FREQUENT_VALUE / min_frequency)

    def sketch_sql(name: str) -> str:
        return f"approx_top_k_accumulate(string({quoted(name)}), {max_tracked}) FILTER (WHERE {quoted(name)} IS NOT NULL)"

    partials_df = _build_partial_sketches(df, columns, sketch_sql).unpivot(
        [], list(map(quoted, columns)), "column_name", "part"
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(part.sketch, {max_tracked}), {math.ceil(2 / min_frequency)}) AS top"
    # Use a grouped aggregation, because a global one fails in Spark when a task has no sketches to combine.
    merged_df = partials_df.groupBy("column_name").agg(
        F.expr("sum(part.value_count) AS value_count"), F.expr(top_k_sql)
    )
    return (
        merged_df.selectExpr("column_name", "value_count", "inline(top)")
        .filter(F.col("count") >= 0.75 * min_frequency * F.col("value_count"))
        .selectExpr("column_name", "item AS frequent_value", "count AS count_estimate")
    )


def _build_partial_sketches(
    df: DataFrame, columns: Sequence[str], sketch_sql: Callable[[str], str]
) -> DataFrame:
    """Return one row per merge group, with a struct of ``value_count`` and ``sketch`` named after each column."""
    agg_exprs = (
        F.expr(
            f"struct(count({quoted(name)}) AS value_count, {sketch_sql(name)} AS sketch) AS {quoted(name)}"
        )
        for name in columns
    )
    return (
        df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(*agg_exprs)
    )
