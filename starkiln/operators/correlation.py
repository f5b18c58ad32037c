"""Pearson correlation and linear regression on numeric columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import as_column, named
from starkiln.functions.numbers import double_sql

# Features are treated as collinear if their correlation matrix is singular within rounding error.
_SINGULARITY_THRESHOLD = 1e-12


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair in one scan, using the rows where both are non-null.

    Returns ``column_a``, ``column_b``, ``pair_count`` and ``correlation``. The correlation is null if either column
    is constant, a case in which Spark's ``corr`` fails or returns rounding noise.
    """
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    values_df = df.select(
        F.array(*(as_column(name).cast("double") for name in names)).alias("values")
    )
    # A null row does not affect the aggregates, but ensures an output row for every pair even if the input is empty.
    values_df = values_df.union(
        df.sparkSession.sql("SELECT cast(NULL AS array<double>)")
    )
    index_pairs = ", ".join(
        f"struct({names.index(a)} AS a, {names.index(b)} AS b)"
        for a, b in dict.fromkeys(pairs)
    )
    pairs_df = values_df.selectExpr("values", f"inline(array({index_pairs}))")
    pairs_df = pairs_df.selectExpr("a", "b", "values[a] AS x", "values[b] AS y")
    stats_df = pairs_df.groupBy("a", "b").agg(
        F.expr("count(x, y)").alias("pair_count"),
        F.expr(pearson_sql("x", "y")).alias("correlation"),
    )
    return stats_df.select(
        F.get(F.lit(names), F.col("a")).alias("column_a"),
        F.get(F.lit(names), F.col("b")).alias("column_b"),
        "pair_count",
        F.expr("if(a = b, signum(correlation), correlation) AS correlation"),
    )


def pearson_sql(a: str, b: str) -> str:
    """Build a SQL aggregate for the Pearson correlation of two SQL expressions, as in :func:`correlations`."""
    x = f"double(nvl2({b}, {a}, NULL))"
    y = f"double(nvl2({a}, {b}, NULL))"
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"CASE WHEN NOT ({both_vary}) OR isnan({r}) THEN NULL WHEN abs({r}) > 1 THEN signum({r}) ELSE {r} END"


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Regress ``target`` on ``features`` by ordinary least squares, ignoring rows where any of them is missing.

    Returns one row: ``row_count``, ``intercept``, ``<feature>_coefficient`` for each feature, ``rmse`` and
    ``r_squared``. All but the count are null if the solution is not unique. One scan computes the covariances and a
    second the residuals, because deriving them from the covariances would lose precision for a close fit.
    """
    complete_df = df.select(
        *(as_column(name).cast("double").alias(name) for name in (target, *features))
    ).dropna()
    coefficients = _solve_coefficients(complete_df, target, features) or [None] * (
        len(features) + 1
    )
    intercept, *slopes = (
        F.expr(double_sql(coefficient)) for coefficient in coefficients
    )
    actual = as_column(target)
    fitted = sum(
        (slope * as_column(name) for slope, name in zip(slopes, features, strict=True)),
        intercept,
    )
    mse = F.avg((actual - fitted) ** 2)
    aggs = {
        "row_count": F.count("*"),
        "intercept": intercept,
        **{
            f"{name}_coefficient": slope
            for name, slope in zip(features, slopes, strict=True)
        },
        "rmse": F.sqrt(mse),
        "r_squared": F.when(
            F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ),
    }
    return complete_df.agg(*named(aggs))


def _solve_coefficients(
    complete_df: DataFrame, target: str, features: Sequence[str]
) -> list[float] | None:
    """Return the intercept followed by the slopes, or ``None`` if there is no unique solution."""
    xs = [as_column(name) for name in features]
    y = as_column(target)
    has_variance, means, covariances = complete_df.agg(
        F.array(*(F.min(x) < F.max(x) for x in xs)),
        F.array(*map(F.avg, [*xs, y])),
        F.array(*(F.array(*(F.covar_pop(x, other) for other in [*xs, y])) for x in xs)),
    ).first()
    if not all(has_variance) or not np.isfinite(covariances).all():
        return None
    cov_xx = np.array(covariances)[:, :-1]
    cov_xy = np.array(covariances)[:, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    corr_matrix = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(corr_matrix).min() < _SINGULARITY_THRESHOLD:
        return None
    slopes = np.linalg.solve(corr_matrix, cov_xy / stddevs) / stddevs
    return [float(means[-1] - slopes @ means[:-1]), *map(float, slopes)]
