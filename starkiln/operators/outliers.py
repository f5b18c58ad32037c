"""Outlier detection with Tukey's fences: values more than 1.5 interquartile ranges (IQR) below Q1 or above Q3."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import as_column, quoted
from starkiln.functions.numbers import double_sql
from starkiln.operators.group_quantiles import group_quantiles
from starkiln.operators.joins import lookup_join
from starkiln.operators.profiling import AggregateExprs, aggregate_per_column
from starkiln.operators.quantiles import OrderStatistics, column_quantiles
from starkiln.sources.scratch import materialize

IQR_MULTIPLIER = 1.5
QUARTILES = (0.25, 0.5, 0.75)

Number = TypeVar("Number", float, Column)


def fences(
    q1: Number, q3: Number, multiplier: float = IQR_MULTIPLIER
) -> tuple[Number, Number]:
    """Return the lower and upper Tukey fences."""
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


@dataclass(frozen=True)
class Quartiles:
    """A column's quartiles, all ``None`` if it has no non-null values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None

    @property
    def fences(self) -> tuple[float | None, float | None]:
        return (None, None) if self.q1 is None else fences(self.q1, self.q3)

    def outlier_sql(self, column: str) -> str:
        """Build an outlier predicate that is never null. Nulls and values exactly on a fence are not outliers."""
        lower, upper = map(double_sql, self.fences)
        return (
            f"coalesce({quoted(column)} < {lower} OR {quoted(column)} > {upper}, false)"
        )


def has_outlier(quartiles: Mapping[str, Quartiles]) -> Column:
    """Return a predicate that is true for rows with an outlier in any of the columns."""
    return F.expr(
        " OR ".join(
            col_quartiles.outlier_sql(name) for name, col_quartiles in quartiles.items()
        )
    )


def find_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, Quartiles]:
    """Compute each column's quartiles, exactly unless ``rank_error`` is set. ``df`` should be materialized."""
    return {
        name: Quartiles(*values)
        for name, values in column_quantiles(df, columns, QUARTILES, rank_error).items()
    }


def flag_outliers(
    df: DataFrame, quartiles: Mapping[str, Quartiles], prefix: str
) -> DataFrame:
    """Add an outlier flag named ``<prefix><column>`` for each column, without dropping any rows."""
    return df.withColumns(
        {
            prefix + name: F.expr(col_quartiles.outlier_sql(name))
            for name, col_quartiles in quartiles.items()
        }
    )


def fence_report(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Return one row per column with its quartiles, fences and counts of low and high outliers."""

    def build_exprs(name: str, col_sql: str) -> AggregateExprs:
        col_quartiles = quartiles[name]
        lower, upper = map(double_sql, col_quartiles.fences)
        return {
            "value_count": f"count({col_sql})",
            "q1": double_sql(col_quartiles.q1),
            "q3": double_sql(col_quartiles.q3),
            "lower_fence": lower,
            "upper_fence": upper,
            "low_outliers": f"count_if({col_sql} < {lower})",
            "high_outliers": f"count_if({col_sql} > {upper})",
        }

    return aggregate_per_column(df, quartiles, build_exprs)


def box_plot_stats(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Return one row of box plot statistics per column. Whiskers end at the most extreme values within the fences."""

    def build_exprs(name: str, col_sql: str) -> AggregateExprs:
        q1, median, q3 = map(double_sql, astuple(quartiles[name]))
        is_outlier = quartiles[name].outlier_sql(name)
        return {
            "q1": q1,
            "median": median,
            "q3": q3,
            "whisker_low": f"least({q1}, min({col_sql}) FILTER (WHERE NOT {is_outlier}))",
            "whisker_high": f"greatest({q3}, max({col_sql}) FILTER (WHERE NOT {is_outlier}))",
            "outlier_count": f"count_if({is_outlier})",
        }

    return aggregate_per_column(df, quartiles, build_exprs)


def impact_report(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Return one row per column with the count, mean and sample standard deviation, with and without its outliers."""

    # The means reuse the counts because Spark disables whole-stage codegen for aggregates with more than 100 fields.
    def build_exprs(name: str, col_sql: str) -> AggregateExprs:
        inlier = f"if({quartiles[name].outlier_sql(name)}, NULL, {col_sql})"
        return {
            "value_count": f"count({col_sql})",
            "mean_all": f"try_divide(sum(double({col_sql})), count({col_sql}))",
            "std_all": f"stddev_samp({col_sql})",
            "inlier_count": f"count({inlier})",
            "mean_inliers": f"try_divide(sum(double({inlier})), count({inlier}))",
            "std_inliers": f"stddev_samp({inlier})",
        }

    return aggregate_per_column(df, quartiles, build_exprs)


def find_outliers_by_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value outside its group's fences. ``df`` is read several times, so it should be materialized.

    The output columns are ``id_cols``, ``keys``, ``column_name``, ``reading``, ``lower_fence`` and ``upper_fence``.
    """
    quartiles_df = materialize(group_quantiles(df, keys, columns, (0.25, 0.75)))
    lower, upper = fences(
        F.expr("quantiles[column_no][0]"), F.expr("quantiles[column_no][1]")
    )
    exploded_values = F.posexplode(
        F.array(*(as_column(name).cast("double") for name in columns))
    )
    return (
        lookup_join(df, quartiles_df, keys, "inner", null_safe=True)
        .select(
            *id_cols, *keys, "quantiles", exploded_values.alias("column_no", "reading")
        )
        .withColumn("column_name", F.lit(list(columns))[F.col("column_no")])
        .withColumns({"lower_fence": lower, "upper_fence": upper})
        .filter("reading < lower_fence OR reading > upper_fence")
        .select(*id_cols, *keys, "column_name", "reading", "lower_fence", "upper_fence")
    )


def trim_outliers_iteratively(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeatedly remove each column's outliers until none are left, then summarise the remaining values.

    The remaining values always form a contiguous rank range, so no rows are rewritten, and all columns are processed
    together. ``rounds`` counts the iterations that removed values. ``df`` should be materialized.
    """
    order_stats = OrderStatistics(df, columns)
    rank_ranges = {name: range(order_stats.count(name)) for name in columns}
    iterations = dict.fromkeys(columns, 0)
    bounds = dict.fromkeys(columns, (None, None))
    active_ranges = {
        name: rank_range for name, rank_range in rank_ranges.items() if rank_range
    }
    while active_ranges:
        new_bounds = {
            name: fences(*quartiles)
            for name, quartiles in order_stats.quantiles(
                active_ranges, (0.25, 0.75)
            ).items()
        }
        bounds.update(new_bounds)
        active_ranges = {}
        for name, inlier_range in order_stats.spans_within(new_bounds).items():
            remaining = range(
                max(rank_ranges[name].start, inlier_range.start),
                min(rank_ranges[name].stop, inlier_range.stop),
            )
            if remaining != rank_ranges[name]:
                rank_ranges[name] = active_ranges[name] = remaining
                iterations[name] += 1
    min_max = order_stats.quantiles(rank_ranges, (0, 1))

    def build_exprs(name: str, col_sql: str) -> AggregateExprs:
        lower, upper, min_value, max_value = map(
            double_sql, (*bounds[name], *min_max[name])
        )
        is_inlier = f"{col_sql} BETWEEN {min_value} AND {max_value}"
        return {
            "rounds": str(iterations[name]),
            "kept_count": f"count_if({is_inlier})",
            "removed_count": f"count({col_sql}) - count_if({is_inlier})",
            "lower_fence": lower,
            "upper_fence": upper,
            "mean_kept": f"avg({col_sql}) FILTER (WHERE {is_inlier})",
        }

    return aggregate_per_column(df, columns, build_exprs)
