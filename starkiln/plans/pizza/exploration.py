"""Exploratory analysis of the POS export. Duplicates and rows with invalid dates are included unless noted."""

import logging
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkiln.functions.dates import weekday_name
from starkiln.functions.text import recode
from starkiln.operators import profiling
from starkiln.operators.correlation import correlations, fit_least_squares, pearson_sql
from starkiln.operators.outliers import box_plot_stats, find_quartiles, has_outlier
from starkiln.plans.pizza.export import (
    SIZE_NAMES,
    read_lines,
    normalize_lines,
    expand_size_codes,
)
from starkiln.session import run_concurrently

log = logging.getLogger(__name__)

PRICE_COLUMNS = ("total_price", "unit_price")
PRICE_FEATURES = ("quantity", "unit_price")

_REPORT_ITEM_LABELS = {"value_count": "count", "min_value": "min", "max_value": "max"}


def eda_report(lines: DataFrame) -> DataFrame:
    """Build the EDA report in long format, with columns ``section``, ``item`` and ``figure``."""
    sections = {
        "overview": {"rows": "count(*)", "columns": str(len(lines.columns))},
        "nulls": {name: f"count_if({name} IS NULL)" for name in lines.columns},
        "correlation": {
            feature: pearson_sql(feature, "total_price") for feature in PRICE_FEATURES
        },
    }
    quartiles, duplicates = run_concurrently(
        lines.sparkSession,
        lambda: find_quartiles(lines, PRICE_COLUMNS),
        lambda: profiling.duplicate_rows(lines),
    )
    for price_column, stats in quartiles.items():
        summary = profiling.summary_stat_exprs(
            price_column, stats.q1, stats.median, stats.q3
        )
        summary["outliers"] = f"count_if({stats.outlier_sql(price_column)})"
        sections[price_column] = {
            _REPORT_ITEM_LABELS.get(name, name): expr for name, expr in summary.items()
        }
    row_exprs = (
        {"section": f"'{section}'", "item": f"'{item}'", "figure": f"double({expr})"}
        for section, metrics in sections.items()
        for item, expr in metrics.items()
    )
    report_dfs = [
        profiling.aggregate_to_rows(lines, row_exprs),
        duplicates.selectExpr(
            "'overview'", "'duplicate_rows'", "coalesce(sum(extra_copies), 0)"
        ),
        _mean_price_by_size(lines).selectExpr(
            "stack(2, 'size_rows', pizza_size, double(row_count), 'size_mean_price', pizza_size, mean)"
        ),
    ]
    return reduce(DataFrame.union, report_dfs)


def is_price_outlier(lines: DataFrame) -> Column:
    """Return a boolean column that is true where ``total_price`` is outside the IQR fences."""
    return has_outlier(find_quartiles(lines, ["total_price"]))


def _mean_price_by_size(lines: DataFrame) -> DataFrame:
    return profiling.grouped_mean(expand_size_codes(lines), "pizza_size", "unit_price")


def pizza_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts, nulls, duplicates, price distributions, correlations and prices by size."""
    return eda_report(read_lines(spark, data_dir))


def pizza_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first order lines in file order (by ``pizza_id``)."""
    return profiling.top_n_rows(
        read_lines(spark, data_dir), ["pizza_id"], rows, "row_no"
    )


def pizza_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, non-null count and null count."""
    return profiling.profile_columns(read_lines(spark, data_dir))


def pizza_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profiling.describe(read_lines(spark, data_dir))


def pizza_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated row with its number of extra occurrences."""
    return profiling.duplicate_rows(read_lines(spark, data_dir))


def pizza_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pizza sizes by order line count, before and after expanding the size codes."""
    raw_counts = profiling.value_counts(read_lines(spark, data_dir), "pizza_size")
    stacked_df = raw_counts.withColumn(
        "name", recode("pizza_size", SIZE_NAMES)
    ).selectExpr(
        "stack(2, 'raw', pizza_size, 'recoded', name) AS (stage, pizza_size)",
        "row_count",
    )
    counts = stacked_df.groupBy("stage", "pizza_size").agg(
        F.sum("row_count").alias("line_count")
    )
    rank_window = Window.partitionBy("stage").orderBy(
        F.desc("line_count"), "pizza_size"
    )
    return counts.withColumn("size_rank", F.row_number().over(rank_window))


def pizza_price_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean unit price for each pizza size."""
    mean_prices = _mean_price_by_size(read_lines(spark, data_dir))
    return mean_prices.selectExpr(
        "pizza_size", "value_count AS priced_lines", "mean AS mean_unit_price"
    )


def pizza_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, pizzas and revenue by weekday and hour, using only rows with a valid date and time."""
    group_keys = weekday_name("order_datetime").alias("weekday"), F.hour(
        "order_datetime"
    ).alias("hour")
    return (
        normalize_lines(read_lines(spark, data_dir))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("pizzas"),
            F.sum("total_price").alias("revenue"),
        )
    )


def pizza_price_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for total price and unit price."""
    lines = read_lines(spark, data_dir)
    return box_plot_stats(lines, find_quartiles(lines, PRICE_COLUMNS))


def pizza_price_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Return a histogram of total price with equal-width bins."""
    counts = profiling.histogram(read_lines(spark, data_dir), "total_price", bins)
    return counts.withColumnRenamed("row_count", "line_count")


def pizza_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose total price is an outlier, and log their count."""
    lines = read_lines(spark, data_dir)
    outliers = lines.filter(is_price_outlier(lines))
    log.info("%d lines have a total price outside the fences.", outliers.count())
    return outliers


def pizza_top_outliers(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the outlier order lines with the highest total price."""
    lines = read_lines(spark, data_dir)
    return profiling.top_n_rows(
        lines.filter(is_price_outlier(lines)),
        [F.desc("total_price"), "pizza_id"],
        rows,
        "price_rank",
    )


def pizza_priciest_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line with the highest unit price."""
    return (
        read_lines(spark, data_dir)
        .orderBy(F.desc_nulls_last("unit_price"), "pizza_id")
        .limit(1)
    )


def pizza_outliers_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price outlier rate per quantity, to show whether outliers come from large orders or data errors."""
    lines = read_lines(spark, data_dir).dropna(subset="total_price")
    outlier_count = F.count_if(is_price_outlier(lines))
    return lines.groupBy("quantity").agg(
        F.count("*").alias("line_count"),
        outlier_count.alias("outlier_count"),
        (outlier_count / F.count("*")).alias("outlier_share"),
        F.avg("total_price").alias("mean_total_price"),
    )


def pizza_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of quantity, unit price and total price."""
    return correlations(
        read_lines(spark, data_dir),
        list(product((*PRICE_FEATURES, "total_price"), repeat=2)),
    )


def pizza_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of total price on quantity and unit price."""
    regression_df = fit_least_squares(
        read_lines(spark, data_dir), "total_price", PRICE_FEATURES
    )
    return regression_df.withColumnRenamed("row_count", "line_count")
