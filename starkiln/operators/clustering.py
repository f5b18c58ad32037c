"""K-means clustering of 2D points, with few passes over the data.

The points are first aggregated into a coarse grid, on which Spark's k-means can try several initialisations cheaply.
The best one is then refined on all points, with one aggregation per iteration, and usually converges in one or two
iterations. The result never has an empty cluster and is validated against the original points before it is returned.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import quoted
from starkiln.session import run_concurrently
from starkiln.sources.scratch import materialize, scratch_scope

Point = tuple[float, float]

_N_INITIALISATIONS = 4


def nearest_centre(x: str, y: str, centres: Sequence[Point]) -> Column:
    """Return the index of the cluster centre nearest to the point."""
    distances = _squared_distances_sql(x, y, centres)
    return F.expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def fit_kmeans(
    points: DataFrame, x: str, y: str, count: int, cell: float, tolerance: float
) -> list[Point]:
    """Fit k-means and return ``count`` sorted centres, or fewer if there are fewer distinct points.

    Each centre has at least one assigned point and lies within ``tolerance`` of its cluster's mean. ``cell`` is the
    grid cell width used for initialisation. ``points`` should be materialized.
    """
    points = points.selectExpr(f"double({quoted(x)}) AS x", f"double({quoted(y)}) AS y")
    centres = _select_initial_centres(points, count, cell)
    while centres := sorted(centres):
        assigned_df = points.withColumn("cluster", nearest_centre("x", "y", centres))
        aggs = (
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.expr("min(x) < max(x) OR min(y) < max(y) AS spread"),
        )
        clusters = sorted(assigned_df.groupBy("cluster").agg(*aggs).collect())
        active = [centres[row.cluster] for row in clusters]
        means = [(row.x, row.y) for row in clusters]
        splittable_ids = [row.cluster for row in clusters if row.spread]
        if len(active) < count and splittable_ids:
            centres = [
                *active,
                _find_farthest_point(
                    assigned_df.filter(F.col("cluster").isin(splittable_ids)), active
                ),
            ]
        elif max(map(math.dist, active, means)) <= tolerance:
            return active
        else:
            centres = means
    return []


def _squared_distances_sql(x: str, y: str, centres: Sequence[Point]) -> str:
    def sq_diff(axis: str, centre: float) -> str:
        return f"({quoted(axis)} - ({centre!r}D)) * ({quoted(axis)} - ({centre!r}D))"

    return f"cast(array({', '.join(f'{sq_diff(x, cx)} + {sq_diff(y, cy)}' for cx, cy in centres)}) AS array<double>)"


def _find_farthest_point(points: DataFrame, centres: Sequence[Point]) -> Point:
    distance = F.expr(f"array_min({_squared_distances_sql('x', 'y', centres)})")
    return tuple(points.select("x", "y").orderBy(distance.desc(), "x", "y").first())


@scratch_scope()
def _select_initial_centres(points: DataFrame, count: int, cell: float) -> list[Point]:
    """Return the lowest-cost centres from several k-means runs on the grid cells, weighted by point count."""
    grid = points.groupBy(
        F.floor(F.col("x") / cell).alias("column"),
        F.floor(F.col("y") / cell).alias("row"),
    )
    cells_df = materialize(
        grid.agg(
            F.array(F.avg("x"), F.avg("y")).alias("place"), F.count("*").alias("weight")
        )
    )
    first_cells = cells_df.select("place").take(count + 1)
    if len(first_cells) <= count or count == 1:
        return [tuple(row.place) for row in first_cells[:count]]

    def fit(seed: int) -> tuple[float, list[Point]]:
        kmeans = KMeans(weightCol="weight", k=count, seed=seed, tol=cell / 10)
        model = kmeans.fit(cells_df.withColumn("features", array_to_vector("place")))
        return model.summary.trainingCost, [
            tuple(centre.tolist()) for centre in model.clusterCenters()
        ]

    return min(
        run_concurrently(
            points.sparkSession,
            *(partial(fit, seed) for seed in range(_N_INITIALISATIONS)),
        )
    )[1]
