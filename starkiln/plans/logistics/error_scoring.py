"""Score the outliers flagged in the silver layer to distinguish load errors from genuine extreme values.

Each flagged reading gets three evidence scores, each from 0 to 1:

- ``impossible``: the value is outside the metric's physically valid range.
- ``repeated``: the exact value is far more frequent than nearby values, suggesting a sentinel or a stuck sensor.
- ``unexplained``: the value is far from what the event's other metrics predict. For example, high utilization
  explains a high inventory level.
"""

import math
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.numbers import double_sql
from starkiln.operators.joins import lookup_join
from starkiln.operators.outliers import Quartiles, find_quartiles, has_outlier
from starkiln.operators.quantiles import unpivot_values
from starkiln.plans.logistics.schema import METRICS
from starkiln.plans.logistics.silver import read_events
from starkiln.session import run_concurrently
from starkiln.sources.scratch import materialize

# Physically valid range of each metric, in the metric's own unit.
VALID_RANGES = {
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "inventory_level": (0, math.inf),
    "temperature": (-90, 60),
    "humidity": (0, 100),
    "waiting_time": (0, math.inf),
    "user_transaction_amount": (-math.inf, math.inf),
    "user_purchase_frequency": (0, math.inf),
    "asset_utilization": (0, 100),
    "demand_forecast": (0, math.inf),
}
# These metrics are naturally long-tailed, so they are scored on a logarithmic (asinh) scale.
_LONG_TAILED = ("waiting_time", "user_transaction_amount", "user_purchase_frequency")
# Standardized residual at which a reading is assigned a 50% probability of being an error.
_EVEN_ODDS_DEVIATIONS = 8
# The odds of an error grow with this power of the residual, assuming genuine values are heavy-tailed.
_STEEPNESS = 6
_IDENTIFIERS = ("row_id", "asset_id", "event_time")


def score_outliers(events: DataFrame) -> DataFrame:
    """Return one row per outlier event, with an ``error_score`` from 0 (genuine extreme) to 1 (certain error).

    ``suspect_metric``, ``reading`` and ``evidence`` describe the largest contributor to the score.
    """
    scored = _compute_outlier_evidence(
        materialize(events.select(*_IDENTIFIERS, *METRICS))
    ).selectExpr(
        "*",
        "(1 - impossible) * (1 - repeated) * (1 - unexplained) AS trust",
        "if(impossible = 1, 'impossible', if(repeated > unexplained, 'repeated', 'unexplained')) AS evidence",
    )
    suspect_reading = F.min(
        F.struct("trust", "column_no", "metric", "value", "evidence")
    )
    return scored.groupBy(*_IDENTIFIERS).agg(
        F.count("*").cast("int").alias("flagged_metrics"),
        suspect_reading["metric"].alias("suspect_metric"),
        suspect_reading["value"].alias("reading"),
        suspect_reading["evidence"].alias("evidence"),
        (1 - F.product("trust")).alias("error_score"),
    )


def _compute_outlier_evidence(events: DataFrame) -> DataFrame:
    """Return the three evidence scores, with one row per event and outlier metric."""
    quartiles = find_quartiles(events, METRICS)
    (z_scores, weights), spikes = run_concurrently(
        events.sparkSession,
        lambda: _fit_cross_metric_regressions(events.filter(~has_outlier(quartiles))),
        lambda: materialize(_find_frequency_spikes(events, quartiles)),
    )
    flagged = events.filter(has_outlier(quartiles)).withColumn(
        "scores", F.expr(f"array({', '.join(z_scores)})")
    )
    readings = unpivot_values(flagged, METRICS, [*_IDENTIFIERS, "scores"])
    outliers = readings.filter(
        _is_out_of_range(quartiles[name].fences for name in METRICS)
    )

    residual = sum(
        _lookup_by_metric(weights[:, index]) * F.col("scores")[index]
        for index in range(len(METRICS))
    )
    return lookup_join(outliers, spikes, ["column_no", "value"]).withColumns(
        {
            "metric": F.lit(list(METRICS))[F.col("column_no")],
            "impossible": _is_out_of_range(VALID_RANGES[name] for name in METRICS).cast(
                "double"
            ),
            "repeated": F.coalesce("repeated", F.lit(0.0)),
            "unexplained": 1
            - 1 / (1 + (residual / _EVEN_ODDS_DEVIATIONS) ** _STEEPNESS),
        }
    )


def _is_out_of_range(ranges: Iterable[tuple[float | None, float | None]]) -> Column:
    """Check whether the row's ``value`` is outside the range for its metric."""
    lower_bounds, upper_bounds = zip(*ranges, strict=True)
    return ~F.col("value").between(
        _lookup_by_metric(lower_bounds), _lookup_by_metric(upper_bounds)
    )


def _lookup_by_metric(values: Iterable[float | None]) -> Column:
    """Look up a per-metric value by the row's ``column_no``."""
    return F.expr(f"array({', '.join(map(double_sql, values))})[column_no]")


def _fit_cross_metric_regressions(inliers: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return a SQL z-score expression for each metric (0 for nulls) and a weight matrix for those z-scores.

    The dot product of row ``i`` and the z-scores is the standardized residual of metric ``i`` in a linear regression
    on all other metrics. The coefficients come from the precision (inverse correlation) matrix.
    """
    scaled = [
        f"asinh({name})" if name in _LONG_TAILED else f"double({name})"
        for name in METRICS
    ]
    means, stddevs = inliers.selectExpr(
        *(
            f"array({', '.join(f'coalesce({agg_fn}({value}), 0)' for value in scaled)})"
            for agg_fn in ("avg", "stddev")
        )
    ).first()
    z_scores = [
        f"coalesce(({value} - {double_sql(mean)}) / {double_sql(stddev or 1)}, 0)"
        for value, mean, stddev in zip(scaled, means, stddevs, strict=True)
    ]
    rows, columns = np.triu_indices(len(METRICS), 1)
    standardized = inliers.selectExpr(
        *(f"{z_score} AS z{index}" for index, z_score in enumerate(z_scores))
    )
    products = standardized.selectExpr(
        *(f"coalesce(avg(z{i} * z{j}), 0)" for i, j in zip(rows, columns, strict=True))
    )
    # Regularize the diagonal to keep the matrix invertible when metrics are collinear.
    correlation = np.eye(len(METRICS)) * 1.001
    correlation[rows, columns] = correlation[columns, rows] = products.first()
    precision = np.linalg.inv(correlation)
    return z_scores, precision / np.sqrt(np.abs(np.diag(precision)))[:, None]


def _find_frequency_spikes(
    events: DataFrame, quartiles: Mapping[str, Quartiles]
) -> DataFrame:
    """Return the ``column_no``, ``value`` and ``repeated`` score of each unusually frequent value.

    A value's count is compared with the total for its bin and the two adjacent bins, each half an interquartile range
    wide. In a genuine tail the bin nearer the median always has more readings, so no value reaches half of the total.
    """
    metric_quartiles = [quartiles[name] for name in METRICS]
    median = _lookup_by_metric(q.median for q in metric_quartiles)
    bin_width = _lookup_by_metric(
        (q.q3 - q.q1) / 2 if q.q1 != q.q3 else 1.0 for q in metric_quartiles
    )
    binned = unpivot_values(events, METRICS).withColumn(
        "band", F.rint((F.col("value") - median) / bin_width)
    )
    # Outliers are at least three bins from the median, so skip the central bins, which hold most of the values.
    value_counts = (
        binned.filter("abs(band) >= 2").groupBy("column_no", "band", "value").count()
    )
    bin_stats = value_counts.groupBy("column_no", "band").agg(
        F.sum("count").alias("readings"),
        F.max("count").alias("peak"),
        F.max_by("value", "count").alias("value"),
    )
    exploded = bin_stats.withColumn("step", F.explode(F.lit([-1, 0, 1])))
    spikes = exploded.groupBy("column_no", F.col("band") + F.col("step")).agg(
        F.sum("readings").alias("nearby"),
        F.expr("max(peak) FILTER (WHERE step = 0) AS peak"),
        F.expr("max(value) FILTER (WHERE step = 0) AS value"),
    )
    return spikes.selectExpr(
        "column_no", "value", "2 * peak / (nearby + 2) - 1 AS repeated"
    ).filter("repeated > 0")


def outlier_error_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flagged event by how likely it is to be a load error rather than a genuine extreme value."""
    return score_outliers(read_events(spark, data_dir))
