"""Consecutive row numbers and running totals for tables of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName, as_column
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import materialize, create_small_df

# monotonically_increasing_id() puts the partition ID in the upper bits and the row index in the lower 33 bits.
_PARTITION_ID_SQL = "cast(shiftright(_place, 33) AS int)"
_PARTITION_ROW_INDEX_SQL = f"(_place & {(1 << 33) - 1})"


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a row number column that counts from ``start`` in the given order, which must have no ties.

    An unpartitioned window would run in a single task. A range-partitioned sort instead spreads the rows evenly
    across tasks, regardless of the value distribution.
    """
    return add_row_numbers_presorted(df.orderBy(*order), output_col, start)


def add_row_numbers_presorted(
    sorted_df: DataFrame, output_col: str, start: int = 1, only: Column | None = None
) -> DataFrame:
    """Number rows in their existing partition and row order. Rows matching ``only`` must come first in each partition.

    Rows are indexed within each partition, then shifted by a per-partition offset. They are materialized first, so
    the numbers are stable across task retries. Rows that do not match ``only`` are kept with a null row number.
    """
    should_number = F.lit(True) if only is None else only
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    row_number = F.expr(_PARTITION_ROW_INDEX_SQL) + start
    if len(indexed_df.inputFiles()) > 1:
        partition_counts = dict(
            sorted(
                indexed_df.groupBy(F.expr(_PARTITION_ID_SQL))
                .agg(F.count_if(should_number))
                .collect()
            )
        )
        offsets = zip(
            partition_counts,
            accumulate(partition_counts.values(), initial=0),
            strict=False,
        )
        offsets_df = create_small_df(
            indexed_df.sparkSession, offsets, "_task int, _task_offset bigint"
        )
        indexed_df = indexed_df.join(
            F.broadcast(offsets_df), F.expr(f"{_PARTITION_ID_SQL} = _task"), "left"
        )
        row_number += F.col("_task_offset")
    return indexed_df.select(
        F.when(should_number, row_number).alias(output_col), "*"
    ).drop("_place", "_task", "_task_offset")


def add_row_numbers_by_run(
    df: DataFrame,
    run_keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    start: int,
    only: Column,
) -> DataFrame:
    """Number rows matching ``only`` by ``run_keys``, then ``order``. Rows sharing a run key must be in one partition.

    This holds for the input splits of freshly scanned files. Only one count per run is shuffled, not the rows.
    """
    sorted_df = df.sortWithinPartitions(~only, *run_keys, *order)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    run_sizes_df = (
        indexed_df.filter(only)
        .groupBy(*run_keys)
        .agg(F.count("*").alias("_size"), F.min("_place").alias("_first"))
    )
    offsets_df = add_running_total(
        materialize(run_sizes_df), run_keys, "_size", "_before"
    ).selectExpr(*run_keys, "_before - _first AS _shift")
    row_number = F.when(only, F.col("_place") + F.col("_shift") + start)
    return lookup_join(indexed_df, materialize(offsets_df), run_keys).select(
        row_number.alias(output_col), *df.columns
    )


def add_running_total(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    amount: ColumnOrName,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``amount`` within each group, excluding the current row. ``df`` is read twice.

    Rows are range-partitioned so no task has to hold a whole group, and each partition is offset by the totals of the
    preceding ones. Null keys form a group, null amounts count as 0, and ties are ordered arbitrarily.
    """
    repartitioned_df = df.withColumn(
        "_amount", F.coalesce(as_column(amount), F.lit(0))
    ).repartitionByRange(*by, *order)
    with_partition_id_df = materialize(
        repartitioned_df.withColumn("_stretch", F.spark_partition_id())
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("_amount")

    totals_df = with_partition_id_df.groupBy(*by, "_stretch").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets_df = totals_df.withColumn(
        "_amount", sum_preceding(Window.partitionBy(*by).orderBy("_stretch"))
    )
    # Add each partition's offset as a synthetic row that sorts first in its window.
    combined_df = with_partition_id_df.withColumn("_real", F.lit(True)).unionByName(
        offsets_df, allowMissingColumns=True
    )
    partition_window = Window.partitionBy(*by, "_stretch").orderBy(
        F.asc_nulls_first("_real"), *order
    )
    return (
        combined_df.withColumn(output_col, sum_preceding(partition_window))
        .filter("_real")
        .drop("_amount", "_stretch", "_real")
    )
