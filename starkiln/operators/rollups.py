"""Grouping set helpers for computing totals at multiple grains in one aggregation."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import first_matching_label, named

GroupingSets = Mapping[str, Sequence[str]]


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: GroupingSets,
    agg_exprs: Mapping[str, Column],
    label_column: str = "total_level",
) -> DataFrame:
    """Aggregate by each grouping set. ``label_column`` names the set, distinguishing subtotal nulls from real nulls.

    Spark replicates every row once per grouping set, so pre-aggregating to the finest grain is usually faster.
    """
    columns = get_grouping_columns(grouping_sets)

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in keys
        )

    label = first_matching_label(
        {
            name: F.grouping_id() == get_grouping_id(keys)
            for name, keys in grouping_sets.items()
        }
    )
    grouped = df.groupingSets([list(keys) for keys in grouping_sets.values()], *columns)
    return grouped.agg(label.alias(label_column), *named(agg_exprs)).select(
        label_column, *columns, *agg_exprs
    )


def get_grouping_columns(grouping_sets: GroupingSets) -> list[str]:
    """Return the distinct columns used across all grouping sets."""
    return list(
        dict.fromkeys(column for keys in grouping_sets.values() for column in keys)
    )


def cube_grouping_sets(columns: Sequence[str]) -> GroupingSets:
    """Return a cube's grouping sets, keyed by comma-separated column names, or ``total`` for the grand total."""
    subsets = (
        subset
        for size in range(len(columns), -1, -1)
        for subset in combinations(columns, size)
    )
    return {",".join(subset) or "total": subset for subset in subsets}
