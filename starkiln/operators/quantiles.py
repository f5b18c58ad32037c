"""Exact, linearly interpolated quantiles without a global sort or a single-task aggregation.

Quantile ``p`` of ``n`` sorted values lies at position ``p * (n - 1)``, between two adjacent ranks. Spark's
``percentile`` finds them by merging all distinct values in one task. This module refines a histogram instead:

1. Count the values in logarithmic buckets, recording each bucket's minimum and maximum.
2. Find the bucket containing a target rank. The rank is resolved if it is on an edge or the values are all equal.
3. Otherwise split that bucket into finer buckets and repeat.

Each pass is one scan with map-side aggregation, so only bucket statistics are shuffled, and their size does not grow
with the row count. Low-precision measurements take one or two passes; double precision needs at most five.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import quoted

# SQL for the bucket of ``value`` in each pass. Each pass splits a bucket of the previous pass into at most 4,096.
BUCKET_EXPR_BY_PASS = (
    *(f"floor(ln(abs(value)) * {2**bits}D)" for bits in (9, 21, 33, 42)),
    "value",
)

_BUCKET_DTYPE = np.dtype(
    [("low", "f8"), ("high", "f8"), ("size", "i8"), ("depth", "i1")]
)


def column_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Return the quantiles of each column's finite values, or ``None`` entries if it has no finite values.

    Results are exact by default. ``rank_error`` sets the allowed relative rank error, which can save later passes.
    """
    order_stats = OrderStatistics(rows, columns)
    return order_stats.quantiles(
        {name: range(order_stats.count(name)) for name in columns},
        probabilities,
        rank_error,
    )


def unpivot_values(
    rows: DataFrame, value_exprs: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot SQL expressions to one row per finite value, with ``keys``, a zero-based ``column_no`` and ``value``."""
    doubles_sql = ", ".join(f"double({expr})" for expr in value_exprs)
    unpivoted_df = rows.selectExpr(
        *map(quoted, keys), f"posexplode(array({doubles_sql})) AS (column_no, value)"
    )
    return unpivoted_df.filter("abs(value) < double('Infinity')")


def aggregate_buckets(
    values_df: DataFrame, group_keys: Sequence[str], depth: int
) -> DataFrame:
    """Compute ``size``, ``low`` and ``high`` for each group's non-empty buckets at the given refinement depth."""
    bucketed_df = values_df.selectExpr(
        "*", "signum(value) AS sign", f"{BUCKET_EXPR_BY_PASS[depth]} AS cell"
    )
    agg_exprs = (
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return (
        bucketed_df.groupBy(*group_keys, "sign", "cell")
        .agg(*agg_exprs)
        .drop("sign", "cell")
    )


class OrderStatistics:
    """Exact order statistics over the finite values of the given columns, using zero-based ranks.

    All columns share each scan of ``rows``, which should be materialized. Refined buckets are cached, so later
    queries for nearby ranks often need no further scan.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._rows = rows
        self._cells = self._count({name: quoted(name) for name in columns}, depth=0)

    def count(self, column: str) -> int:
        return int(self._cells[column]["size"].sum())

    def quantiles(
        self,
        rank_ranges: Mapping[str, range],
        probabilities: Sequence[float],
        rank_error: float = 0.0,
    ) -> dict[str, list[float | None]]:
        """Return the quantiles of the values in each column's rank range, or ``None`` entries if it is empty."""
        positions = {
            name: [p * (len(ranks) - 1) for p in probabilities]
            for name, ranks in rank_ranges.items()
            if ranks
        }
        adjacent_ranks = {
            name: [
                rank_ranges[name][round_fn(position)]
                for position in targets
                for round_fn in (math.floor, math.ceil)
            ]
            for name, targets in positions.items()
        }
        results = {name: [None] * len(probabilities) for name in rank_ranges}
        for name, values in self._answer(
            adjacent_ranks, partial(_value_at_rank, rank_error=rank_error)
        ).items():
            intervals = zip(values[::2], values[1::2], positions[name], strict=True)
            results[name] = [
                low + (high - low) * (position % 1) for low, high, position in intervals
            ]
        return results

    def spans_within(
        self, limits: Mapping[str, tuple[float, float]]
    ) -> dict[str, range]:
        """Return the rank range of the values between each column's lower and upper limit, inclusive."""
        bounds = {
            name: [lower, math.nextafter(upper, math.inf)]
            for name, (lower, upper) in limits.items()
        }
        return {
            name: range(*counts)
            for name, counts in self._answer(bounds, _count_below).items()
        }

    def _answer(
        self, queries: Mapping[str, Sequence], lookup: Callable
    ) -> dict[str, list]:
        """Refine buckets until every query is resolved.

        ``lookup(cells, query)`` returns a bucket index and a result, which is ``None`` if that bucket is too coarse.
        """
        while True:
            results = {
                name: [lookup(self._cells[name], query) for query in batch]
                for name, batch in queries.items()
            }
            unresolved = {
                (name, index)
                for name, pairs in results.items()
                for index, value in pairs
                if value is None
            }
            if not unresolved:
                return {
                    name: [value for _, value in pairs]
                    for name, pairs in results.items()
                }
            depth = min(self._cells[name]["depth"][index] for name, index in unresolved)
            split_indices = {}
            for name, index in sorted(unresolved):
                if self._cells[name]["depth"][index] == depth:
                    split_indices.setdefault(name, []).append(index)
            self._split(split_indices, depth + 1)

    def _split(self, split_indices: Mapping[str, Sequence[int]], depth: int) -> None:
        def filtered_value_sql(name: str) -> str:
            value_sql = f"double({quoted(name)})"
            ranges = self._cells[name][split_indices[name]][["low", "high"]].tolist()
            predicate = " OR ".join(
                f"{value_sql} BETWEEN {low!r}D AND {high!r}D" for low, high in ranges
            )
            return f"if({predicate}, {value_sql}, NULL)"

        for name, sub_buckets in self._count(
            {name: filtered_value_sql(name) for name in split_indices}, depth
        ).items():
            buckets = np.concatenate(
                [np.delete(self._cells[name], split_indices[name]), sub_buckets]
            )
            self._cells[name] = buckets[np.argsort(buckets["low"])]

    def _count(
        self, value_exprs: Mapping[str, str], depth: int
    ) -> dict[str, np.ndarray]:
        if not value_exprs:
            return {}
        histogram = aggregate_buckets(
            unpivot_values(self._rows, list(value_exprs.values())), ["column_no"], depth
        )
        histogram = histogram.toArrow().sort_by("low")
        buckets = np.empty(histogram.num_rows, _BUCKET_DTYPE)
        buckets["depth"] = depth
        for field in ("low", "high", "size"):
            buckets[field] = histogram[field].to_numpy()
        column_no = histogram["column_no"].to_numpy()
        return {
            name: buckets[column_no == index] for index, name in enumerate(value_exprs)
        }


def _value_at_rank(
    cells: np.ndarray, rank: int, rank_error: float
) -> tuple[int, float | None]:
    cum_counts = np.cumsum(cells["size"])
    index = int(np.searchsorted(cum_counts, rank, side="right"))
    low, high, size, _ = cells[index].item()
    distance, nearest_bound = min(
        (rank - (cum_counts[index] - size), low), (cum_counts[index] - 1 - rank, high)
    )
    return index, (
        nearest_bound
        if low == high or distance <= rank_error * cum_counts[-1]
        else None
    )


def _count_below(cells: np.ndarray, limit: float) -> tuple[int, int | None]:
    index = int(np.searchsorted(cells["high"], limit))
    straddles_limit = index < len(cells) and cells["low"][index] < limit
    return index, None if straddles_limit else int(cells["size"][:index].sum())
