"""Exact quantiles per group, for any number of groups of any size.

Small groups are sorted within a task. Large groups use iterative histogram refinement, like whole-column quantiles,
but since there may be many of them, their buckets stay in DataFrames between passes.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.columns import quoted
from starkiln.functions.numbers import finite
from starkiln.operators.joins import lookup_join, estimate_table_size
from starkiln.operators.quantiles import (
    BUCKET_EXPR_BY_PASS,
    aggregate_buckets,
    unpivot_values,
)
from starkiln.sources.scratch import materialize

MAX_SORTABLE_GROUP_ROWS = 20_000

_HAS_UNRESOLVED_RANKS = "exists(cells, c -> c.low < c.high AND exists(ranks, r -> r > c.below AND r < c.below + c.size - 1))"


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_sortable_rows: int = MAX_SORTABLE_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group with its ``keys`` and ``quantiles``, which holds one array per column.

    The array is null if the column has no finite values in the group. ``df`` is read several times, so it should be
    materialized.
    """
    large_keys_df = materialize(
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_sortable_rows)
        .select(*keys)
    )
    size = estimate_table_size(large_keys_df)
    if not size.rows:
        return _quantiles_by_sorting(df, keys, columns, probabilities)

    small_groups_df = lookup_join(
        df, large_keys_df, keys, "left_anti", null_safe=True, small=size.fits_broadcast
    )
    large_groups_df = lookup_join(
        df, large_keys_df, keys, "left_semi", null_safe=True, small=size.fits_broadcast
    )
    values_df = unpivot_values(
        large_groups_df, [quoted(name) for name in columns], keys
    )
    refined_df = _quantiles_by_refinement(
        values_df, [*keys, "column_no"], probabilities
    ).unionByName(large_keys_df, allowMissingColumns=True)
    pivot_sql = ", ".join(
        f"max(if(column_no = {index}, quantiles, NULL))"
        for index in range(len(columns))
    )
    large_quantiles_df = refined_df.groupBy(*keys).agg(
        F.expr(f"array({pivot_sql}) AS quantiles")
    )
    return _quantiles_by_sorting(small_groups_df, keys, columns, probabilities).union(
        large_quantiles_df
    )


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    sorted_values = F.array(
        *(F.sort_array(F.collect_list(finite(name).cast("double"))) for name in columns)
    )
    # Partial aggregation does not shrink collect_list output, so shuffle the raw rows and build each list once.
    grouped_df = df.repartition(*keys).groupBy(*keys).agg(sorted_values.alias("lists"))
    quantiles = _interpolation_sql(
        probabilities, "size(v)", lambda rank: f"v[int({rank})]"
    )
    return grouped_df.select(
        *keys,
        F.expr(
            f"transform(lists, v -> if(size(v) > 0, {quantiles}, NULL)) AS quantiles"
        ),
    )


def _quantiles_by_refinement(
    values_df: DataFrame, series_keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    resolved_dfs = []
    candidates_df = values_df.selectExpr("*", "bigint(NULL) AS total", "0L AS start")
    for depth in range(len(BUCKET_EXPR_BY_PASS)):
        buckets_df = aggregate_buckets(
            candidates_df, [*series_keys, "total", "start"], depth
        )
        state_df = materialize(
            _cells_with_wanted_ranks(buckets_df, series_keys, probabilities)
        )
        resolved_dfs.append(state_df.filter(f"NOT {_HAS_UNRESOLVED_RANKS}"))
        unresolved_df = state_df.filter(_HAS_UNRESOLVED_RANKS).select(
            *series_keys, "total", F.inline("cells")
        )
        size = estimate_table_size(unresolved_df)
        if not size.rows:
            break
        joined_df = lookup_join(
            values_df,
            unresolved_df,
            series_keys,
            "inner",
            null_safe=True,
            small=size.fits_broadcast,
        )
        candidates_df = joined_df.filter(
            "value BETWEEN low AND high"
        ).withColumnRenamed("below", "start")

    def value_at(rank: str) -> str:
        contains_rank = f"{rank} >= c.below AND {rank} < c.below + c.size"
        return f"transform(filter(cells, c -> {contains_rank}), c -> if({rank} = c.below, c.low, c.high))[0]"

    quantiles = F.expr(_interpolation_sql(probabilities, "total", value_at))
    return reduce(DataFrame.union, resolved_dfs).select(
        *series_keys, quantiles.alias("quantiles")
    )


def _cells_with_wanted_ranks(
    buckets_df: DataFrame, series_keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per series with the target ``ranks`` and the histogram buckets (``cells``) that contain them.

    ``start`` is the first rank of a bucket's parent. ``total`` is the number of values in the series; it is null on
    input to the first pass, which computes it from all the values.
    """
    preceding = (
        Window.partitionBy(*series_keys, "start")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = ", ".join(
        f"{round_fn}({p!r}D * (total - 1))"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    )
    return (
        buckets_df.repartition(*series_keys)
        .withColumn(
            "below",
            F.col("start") + F.coalesce(F.sum("size").over(preceding), F.lit(0)),
        )
        .withColumn(
            "total",
            F.coalesce("total", F.sum("size").over(Window.partitionBy(*series_keys))),
        )
        .withColumn("ranks", F.expr(f"array({ranks})"))
        .filter("exists(ranks, r -> r >= below AND r < below + size)")
        .groupBy(*series_keys, "total", "ranks")
        .agg(F.collect_list(F.struct("below", "size", "low", "high")).alias("cells"))
    )


def _interpolation_sql(
    probabilities: Sequence[float], count_sql: str, value_at: Callable[[str], str]
) -> str:
    """Build SQL for an array of interpolated quantiles, given SQL for the value count and the value at a rank."""
    positions = ", ".join(f"{p!r}D * ({count_sql} - 1)" for p in probabilities)
    lower = value_at("floor(_at)")
    upper = value_at("ceil(_at)")
    return f"transform(array({positions}), _at -> {lower} + ({upper} - {lower}) * (_at - floor(_at)))"
