"""Merge incoming rows into a target table, creating it if it does not exist.

The caller's ``combine`` function is applied to the union of existing and incoming rows: keeping the first row per key
gives an upsert, and summing by key gives running totals. ``partition_col`` is the table's partition column, a non-null
integer such as a month, which must be the same for all rows of a key. Only partitions with incoming rows are read.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName, as_column
from starkiln.operators.cleaning import keep_first
from starkiln.operators.joins import fits_broadcast, lookup_join, join_with_stored
from starkiln.sources.layers import Draft
from starkiln.sources.scratch import materialize

Combine = Callable[[DataFrame], DataFrame]

# Rewriting is cheaper than a key lookup when the affected partitions are at most this many times the batch size.
_REWRITE_FACTOR = 4


def count_rows_by_partition(
    df: DataFrame, partition_col: ColumnOrName
) -> dict[int, int]:
    """Return the row count for each partition value, such as a month, in ``df``."""
    return dict(df.groupBy(partition_col).count().collect())


def filter_partitions(
    df: DataFrame, partition_col: ColumnOrName, values: Collection[int]
) -> DataFrame:
    """Return the rows in the given partitions. Partition pruning skips all other files."""
    return df.filter(as_column(partition_col).isin(*values))


def merge_table(
    draft: Draft, table: str, source_df: DataFrame, combine: Combine
) -> None:
    """Merge the incoming rows by rewriting the whole table."""
    draft.replace(
        table,
        combine(
            draft.read(table).unionByName(source_df) if table in draft else source_df
        ),
    )


def merge_by_key(
    draft: Draft,
    table: str,
    source_df: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    combine: Combine,
) -> None:
    """Combine incoming rows with existing rows that share their keys. Other existing rows are not aggregated."""
    if table in draft:
        source_df = materialize(combine(source_df))
        target_df = filter_partitions(
            draft.read(table),
            partition_col,
            count_rows_by_partition(source_df, partition_col),
        )
        matched_df = materialize(
            lookup_join(
                target_df, source_df.select(*keys), keys, "left_semi", null_safe=True
            )
        )
        delete_by_key(draft, table, matched_df, keys, partition_col)
        source_df = source_df.unionByName(matched_df)
    draft.append(table, combine(source_df), [partition_col])


def delete_by_key(
    draft: Draft,
    table: str,
    deletes_df: DataFrame,
    keys: Sequence[str],
    partition_col: str,
) -> None:
    """Delete keys by rewriting their partitions. Existing rows are not shuffled if the keys can be broadcast."""
    affected_partitions = count_rows_by_partition(deletes_df, partition_col)
    if affected_partitions and table in draft:
        deletes_df = deletes_df.select(*keys)
        target_df = filter_partitions(
            draft.read(table), partition_col, affected_partitions
        )
        can_broadcast = fits_broadcast(deletes_df)
        remaining_df = lookup_join(
            target_df,
            deletes_df,
            keys,
            "left_anti",
            null_safe=True,
            small=can_broadcast,
        )
        draft.drop_partitions(table, partition_col, affected_partitions)
        draft.append(table, remaining_df, [partition_col], gather=not can_broadcast)


def merge_first_rows(
    draft: Draft,
    table: str,
    source_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partition_col: str,
) -> None:
    """Upsert the incoming rows, keeping the first row per key by ``order`` across existing and incoming rows.

    Write volume scales with the batch size. A small batch is joined to the existing keys and its new keys are
    appended; a partition is then rewritten only in the rare case that one of its rows is superseded.
    """
    deduplicate = partial(keep_first, keys=keys, order=order)
    if table not in draft:
        draft.append(table, deduplicate(source_df), [partition_col])
        return
    partition_counts = count_rows_by_partition(source_df, partition_col)
    target_df = filter_partitions(draft.read(table), partition_col, partition_counts)
    if target_df.count() <= _REWRITE_FACTOR * sum(partition_counts.values()):
        draft.drop_partitions(table, partition_col, partition_counts)
        draft.append(
            table, deduplicate(target_df.unionByName(source_df)), [partition_col]
        )
        return

    sort_key = F.struct(*order)
    joined_df = join_with_stored(
        materialize(deduplicate(source_df)),
        target_df.select(*keys, sort_key.alias("_stored_place")),
        keys,
    )
    upserts_df = materialize(
        joined_df.filter(
            F.isnull("_stored_place") | (sort_key < F.col("_stored_place"))
        )
    )
    delete_by_key(
        draft,
        table,
        upserts_df.filter("_stored_place IS NOT NULL"),
        keys,
        partition_col,
    )
    draft.append(table, upserts_df.drop("_stored_place"), [partition_col])
