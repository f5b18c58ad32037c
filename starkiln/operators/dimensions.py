"""Dimension tables and their surrogate keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.joins import (
    TableSize,
    lookup_join,
    range_partitioned_lookup,
    join_with_stored,
)
from starkiln.operators.numbering import add_row_numbers
from starkiln.sources.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are the distinct values of ``natural_key``, numbered by first appearance.

    If ``keeps_nulls`` is set, null is a valid natural key value. Otherwise, a row with a null in its natural key gets
    a null surrogate key. ``attributes`` returns the columns derived from the natural key.
    """

    table: str
    key: str
    natural_key: tuple[str, ...]
    keeps_nulls: bool = False
    attributes: Callable[[], Mapping[str, Column]] = dict

    def members(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Build the full dimension from ``df``, with consecutive surrogate keys starting at 1."""
        return self._numbered(self._first_appearances(df, order), order, 0)

    def sort_out(
        self, df: DataFrame, order: Sequence[str], stored_df: DataFrame, last_key: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the key map of the existing members in ``df``, and the new members with keys after ``last_key``.

        The stored dimension is read once, and neither result is larger than ``df``.
        """
        incoming_df = materialize(self._first_appearances(df, order))
        joined = materialize(
            join_with_stored(incoming_df, self.key_map(stored_df), self.natural_key)
        )
        is_new = F.isnull(self.key)
        return self.key_map(joined.filter(~is_new)), self._numbered(
            joined.filter(is_new).drop(self.key), order, last_key
        )

    def key_map(self, members_df: DataFrame) -> DataFrame:
        """Select the surrogate and natural key columns needed to load a fact table."""
        return members_df.select(self.key, *self.natural_key)

    def _first_appearances(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        candidates_df = (
            df if self.keeps_nulls else df.dropna(subset=list(self.natural_key))
        )
        return candidates_df.groupBy(*self.natural_key).agg(
            F.min(F.struct(*order)).alias("_first")
        )

    def _numbered(
        self, members_df: DataFrame, order: Sequence[str], last_key: int
    ) -> DataFrame:
        numbered_df = add_row_numbers(
            members_df,
            [F.col("_first")[name] for name in order],
            self.key,
            last_key + 1,
        )
        return numbered_df.drop("_first").withColumns(dict(self.attributes()))


def assign_keys(
    df: DataFrame,
    key_maps: Mapping[Dimension, tuple[DataFrame, TableSize]],
    range_dimension: Dimension | None = None,
) -> DataFrame:
    """Replace each dimension's natural key with its surrogate key, given its key map and that map's size.

    ``range_dimension`` is looked up last, with a shuffle that range-partitions the result by its natural key.
    """
    keyed_df = df
    # Run broadcast joins first: they replace strings with surrogate keys, so the shuffle joins move narrower rows.
    for small in (True, False):
        for dimension, (key_map, size) in key_maps.items():
            if size.fits_broadcast == small and dimension != range_dimension:
                on = dimension.natural_key
                keyed_df = lookup_join(
                    keyed_df,
                    key_map,
                    on,
                    "left",
                    dimension.keeps_nulls,
                    small,
                    keys_from=df,
                ).drop(*on)
    if range_dimension:
        (key_map, _), on = key_maps[range_dimension], range_dimension.natural_key
        keyed_df = range_partitioned_lookup(keyed_df, key_map, on, keys_from=df).drop(
            *on
        )
    return keyed_df


def hash_key(columns: Sequence[str]) -> Column:
    """Return a deterministic, non-null bigint hash key of the column values that is stable across loads."""
    # Spark's hash skips nulls; without the null flags, (null, 'a') and ('a', null) would collide.
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )


def extract_parent_table(
    df: DataFrame, key: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Normalise ``columns`` into a parent table. Return ``df`` with them replaced by ``key``, and the parent table.

    Hash keys need neither a sort nor a join. Two members can share a key only through a 64-bit hash collision, which
    a uniqueness check on the parent table detects.
    """
    keyed_df = df.withColumn(key, hash_key(columns))
    return keyed_df.drop(*columns), keyed_df.select(key, *columns).distinct()
