"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., 2005).

An extra coordinate lifts all vectors onto a sphere, where a larger inner product means a smaller distance. Each vector
is keyed by its nearest pivot and its distance to that pivot, and vectors are grouped by annulus. A query probes the
annuli from nearest to farthest. By the triangle inequality, the gap between an annulus's radii and the query's distance
to the pivot is a lower bound on the distance to any vector in that annulus. The search stops when this bound exceeds
the query's k-th smallest distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starkiln.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from starkiln.llm.tables import EMBEDDINGS, bounded_sample
from starkiln.llm.tasks import Batches, Columns, map_batches
from starkiln.sources.scratch import (
    release_materialized,
    materialize,
    releasing_shuffles,
    scratch_scope,
    create_small_df,
)

_QUERY_BLOCK = 512
_INITIAL_ANNULI = 2
_EXPANSION_FACTOR = 8
_LLOYD_STEPS = 8
# Far larger than the floating-point error of unit-sphere distances, so rounding never prunes an annulus.
_ROUNDING_TOLERANCE = 1e-6


class Pivots(NamedTuple):
    """Pivots in the lifted space, the boundary radii of each pivot's annuli, and the maximum vector norm."""

    points: np.ndarray
    radii: np.ndarray
    longest: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, n_pivots: int, n_annuli: int
    ) -> Self:
        """Fit k-means centroids as pivots, with equal-frequency annuli. A poor fit affects speed, not correctness."""
        lifted = _lift_vectors(sample, max_norm)
        points = lifted[:n_pivots].copy()
        for _ in range(_LLOYD_STEPS):
            nearest = _distances(lifted, points).argmin(axis=1)
            for pivot in np.unique(nearest):
                points[pivot] = lifted[nearest == pivot].mean(axis=0)
        distances = _distances(lifted, points)
        nearest, quantiles = distances.argmin(axis=1), np.arange(1, n_annuli) / n_annuli
        used = np.unique(nearest)
        return cls(
            points[used],
            np.array(
                [np.quantile(distances[nearest == p, p], quantiles) for p in used]
            ),
            max_norm,
        )

    @property
    def dimensions(self) -> int:
        return self.points.shape[1] - 1

    def key(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            distances = _distances(
                _lift_vectors(
                    _to_padded_matrix(batch["vector"], self.dimensions), self.longest
                ),
                self.points,
            )
            pivot = distances.argmin(axis=1)
            distance = distances.min(axis=1)
            local_annulus = (distance[:, None] > self.radii[pivot]).sum(axis=1)
            yield batch["vec_id"], batch["vector"], pivot, distance, pivot * (
                self.radii.shape[1] + 1
            ) + local_annulus


class AnnulusDirectory(NamedTuple):
    """The id, pivot, and minimum and maximum pivot distance of each non-empty annulus."""

    pivots: Pivots
    annulus: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def route(self, batches: Batches, first: int, last: int) -> Iterator[Columns]:
        """Route blocks of queries to the annuli ranked ``[first, last)`` by distance, skipping pruned annuli."""
        for block in (
            batch.slice(i, _QUERY_BLOCK)
            for batch in batches
            for i in range(0, len(batch), _QUERY_BLOCK)
        ):
            vectors = _to_padded_matrix(block["vector"], self.pivots.dimensions).astype(
                np.float64
            )
            norms = np.linalg.norm(vectors, axis=1)
            norms[norms == 0] = 1
            lifted = np.pad(vectors / norms[:, None], [(0, 0), (0, 1)])
            pivot_distances = _distances(lifted, self.pivots.points)[:, self.pivot]
            lower_bounds = np.maximum(
                np.maximum(self.inner - pivot_distances, pivot_distances - self.outer),
                0,
            )
            probe_order = np.lexsort((pivot_distances, lower_bounds))[:, first:last]
            cosines = block["to_beat"].to_numpy() / norms / self.pivots.longest
            search_radii = np.sqrt(np.maximum(2 - 2 * cosines, 0)) + _ROUNDING_TOLERANCE
            probe_mask = np.zeros(lower_bounds.shape, bool)
            np.put_along_axis(probe_mask, probe_order, True, axis=1)
            probe_mask &= lower_bounds <= search_radii[:, None]
            queries = block.to_struct_array()
            for column in np.flatnonzero(probe_mask.any(axis=0)):
                routed = queries.filter(probe_mask[:, column])
                yield [self.annulus[column]], to_list_array(
                    routed, sizes_to_offsets([len(routed)])
                )


@dataclass(frozen=True)
class PivotIndex:
    """Vectors grouped into blocks by annulus, with a directory of at most ``max_pivots * n_annuli`` entries.

    An indexed or query vector is dropped if it or its id is null, or if it has a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate rows are separate candidates. Other columns are ignored.
    """

    blocks: DataFrame
    lanes: DataFrame
    directory: AnnulusDirectory

    @classmethod
    def build(
        cls,
        df: DataFrame,
        max_pivots: int = 256,
        n_annuli: int = 4,
        block_rows: int = 2048,
        sample_rows: int = 20_000,
    ) -> Self:
        """Index all ``vec_id`` and ``vector`` rows. Only pivot fitting uses a sample, of up to ``sample_rows`` rows."""
        spark = df.sparkSession
        vectors = materialize(_filter_valid_vectors(df))
        n_rows, dimensions, max_norm = vectors.selectExpr(
            "count(*)",
            "max(size(vector))",
            "sqrt(max(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)))",
        ).first()
        sample = bounded_sample(vectors, sample_rows, "vec_id").toArrow()["vector"]
        sample = (
            _to_padded_matrix(sample, dimensions)
            if len(sample)
            else np.zeros((1, dimensions or 0))
        )
        pivots = Pivots.fit(
            sample,
            max_norm or 1.0,
            min(max_pivots, math.isqrt(n_rows) // 8 + 1),
            n_annuli,
        )

        schema = f"vec_id bigint, vector {dict(vectors.dtypes)['vector']}, pivot int, distance double, annulus int"
        keyed = materialize(
            map_batches(vectors, pivots.key, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        annulus_stats = keyed.groupBy("annulus", "pivot").agg(
            F.min("distance"), F.max("distance"), F.count("*")
        )
        *entries, sizes = (
            column.to_numpy()
            for column in annulus_stats.toArrow().sort_by("annulus").columns
        )
        splits = F.broadcast(
            _cuts(
                spark,
                dict(zip(entries[0].tolist(), sizes.tolist(), strict=True)),
                block_rows,
            )
        )
        bucketed = keyed.join(splits, "annulus").withColumn(
            "block", F.expr("pmod(xxhash64(row), blocks)")
        )
        by_block = bucketed.groupBy("annulus", F.expr("block % lanes AS lane"), "block")
        blocks = by_block.agg(
            F.collect_list(F.struct("vec_id", "vector")).alias("rows")
        )
        index = cls(
            materialize(blocks.drop("block")),
            splits.drop("blocks"),
            AnnulusDirectory(pivots, *entries),
        )
        release_materialized(vectors, keyed)
        return index

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        wave_queries: int = 100_000,
    ) -> DataFrame:
        """Return each query's top ``k`` matches by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by ascending id. Integer vectors give exact integer scores, which must fit in 64 bits. The
        result is empty if there are no queries or the index is empty. Queries are replicated to each annulus they
        probe, so they are processed in batches sized by ``wave_queries`` to bound disk usage.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        valid_queries = _filter_valid_vectors(queries).select(
            F.monotonically_increasing_id().alias("query"), "*"
        )
        valid_queries = materialize(
            valid_queries.withColumnRenamed("vec_id", "query_id")
        )
        n_batches = valid_queries.count() // wave_queries + 1
        query_batches = (
            valid_queries.filter(f"pmod(xxhash64(query), {n_batches}) = {i}")
            for i in range(n_batches)
        )
        with releasing_shuffles(queries.sparkSession):
            return reduce(
                DataFrame.union,
                (self._expand(batch, k, skip_own_id) for batch in query_batches),
            )

    def _expand(self, queries: DataFrame, k: int, skip_own_id: bool) -> DataFrame:
        """Probe more annuli in each round, pruning with the k-th best score from the previous rounds."""
        score_type = (
            "double"
            if "double" in f"{queries.dtypes} {self.blocks.dtypes}"
            else "bigint"
        )
        schema = f"query bigint, query_id bigint, vec_id bigint, score {score_type}"
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        top_k = create_small_df(queries.sparkSession, [], f"{schema}, rank int")
        first, last = 0, _INITIAL_ANNULI
        with scratch_scope() as keep:
            while first < len(self.directory.annulus):
                thresholds = top_k.filter(F.col("rank") == k).selectExpr(
                    "query", "double(score) AS to_beat"
                )
                search_df = queries.join(thresholds, "query", "left").fillna(
                    -math.inf, "to_beat"
                )
                route = partial(self.directory.route, first=first, last=last)
                probes = map_batches(
                    search_df,
                    route,
                    f"annulus int, queries array<{search_df.schema.simpleString()}>",
                )
                probes = probes.join(self.lanes, "annulus").selectExpr(
                    "*", "explode(sequence(0L, lanes - 1)) AS lane"
                )
                block_pairs = probes.join(
                    self.blocks.hint("merge"), ["annulus", "lane"]
                ).select("queries", "rows")
                matches = map_batches(
                    block_pairs,
                    partial(_top_k_per_block, k=k, skip_own_id=skip_own_id),
                    schema,
                )
                top_k = materialize(
                    top_k.drop("rank")
                    .union(matches)
                    .withColumn("rank", rank)
                    .filter(F.col("rank") <= k)
                )
                first, last = last, last * _EXPANSION_FACTOR
            return keep(top_k.select("query_id", "rank", "vec_id", "score"))


def _cuts(spark: SparkSession, sizes: dict[int, int], block_rows: int) -> DataFrame:
    """Compute each annulus's number of bounded-size ``blocks`` and of ``lanes`` (join salts, proportional to size)."""
    rows_per_task = sum(sizes.values()) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    lanes = {
        annulus: math.ceil(size / rows_per_task) for annulus, size in sizes.items()
    }
    rows = [
        (annulus, lanes[annulus], max(lanes[annulus], size // block_rows + 1))
        for annulus, size in sizes.items()
    ]
    return create_small_df(spark, rows, "annulus int, lanes int, blocks int")


def _top_k_per_block(batches: Batches, k: int, skip_own_id: bool) -> Iterator[Columns]:
    """For each pair of query and row blocks, yield every query's top ``k`` matches that meet its score threshold."""
    for batch in batches:
        for query_block, row_block in zip(batch["queries"], batch["rows"], strict=True):
            queries, rows = query_block.values, row_block.values.sort(by="vec_id")
            query_ids = queries.field("query_id").to_numpy()
            vec_ids = rows.field("vec_id").to_numpy()
            dimensions = int(rows.field("vector").value_lengths().to_numpy().max())
            scores = _inner_products(
                *(
                    _to_padded_matrix(side.field("vector"), dimensions)
                    for side in (queries, rows)
                )
            )
            eligible = scores >= queries.field("to_beat").to_numpy()[:, None]
            if skip_own_id:
                eligible &= query_ids[:, None] != vec_ids
            query_idx, row_idx = np.nonzero(
                _top_k_mask(scores, eligible, min(k, len(vec_ids)))
            )
            yield queries.field("query").take(query_idx), query_ids[query_idx], vec_ids[
                row_idx
            ], scores[query_idx, row_idx]


def _top_k_mask(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest eligible scores, breaking ties by lowest column index."""
    kth = np.partition(np.where(eligible, scores, scores.min()), -k, axis=1)[:, [-k]]
    above = eligible & (scores > kth)
    tied = eligible & (scores == kth)
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use much faster float64 arithmetic when it is guaranteed exact."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.result_type(queries, vectors))
    return queries @ vectors.T


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    element_type = (
        "bigint"
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = df.filter(F.isnotnull("vec_id") & is_finite)
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", f"cast(vector AS array<{element_type}>) AS vector"
    )


def _to_padded_matrix(
    vectors: pa.ListArray | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, truncating extra components, which would only be multiplied by zero."""
    values, offsets = from_list_array(vectors)
    sizes = np.diff(offsets)
    if np.all(sizes == dimensions):
        return values.reshape(len(sizes), dimensions)
    matrix = np.zeros((len(sizes), max(dimensions, sizes.max())), values.dtype)
    matrix[parent_indices(offsets), concat_ranges(np.zeros_like(sizes), sizes)] = values
    return matrix[:, :dimensions]


def _lift_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared, 0))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches for every 50th id, excluding itself, with components scaled by 256 and floored."""
    quantized = F.transform(
        "embedding", lambda x: F.when(F.abs(x) < math.inf, F.floor(256 * x))
    )
    vectors = EMBEDDINGS.read(spark, data_dir).select(
        "vec_id", quantized.alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5, skip_own_id=True
    )
