"""Skew-resistant window functions that avoid processing a key's entire history in one task.

Rows are first partitioned into periods by :func:`in_months` or :func:`in_even_stretches`. Windows run within a period
and get values from other periods through one summary row per period. Each window partition therefore holds only one
period of a key, or that key's summary rows.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starkiln.functions.columns import named
from starkiln.functions.dates import year_month
from starkiln.sources.scratch import materialize

# The period ID column. It is never null and is non-decreasing over time within a key.
PERIOD = "_period"


def in_months(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Partition by key and calendar month. This is the cheaper option, but needs bounded rows per key and month."""
    # The windows and the summaries reuse this shuffle, so Spark computes the upstream plan only once.
    return rows.withColumn(PERIOD, year_month(time)).repartition(*keys, PERIOD)


def in_even_stretches(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], length: int = 50_000
) -> DataFrame:
    """Split into periods of at most ``length`` rows, regardless of skew. Requires a range sort and materialization."""
    period_id = F.expr(f"monotonically_increasing_id() DIV {length}")
    return materialize(rows.orderBy(*keys, *order).withColumn(PERIOD, period_id))


@dataclass(frozen=True)
class PeriodWindowFunction:
    """A window function that can be computed from per-period partial results.

    ``across`` evaluates over the other rows of a window, ``summary`` aggregates a whole period given the sort key,
    and ``combine`` merges the result from a row's own period with the result from the other periods.
    """

    value: Column
    across: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(value: Column) -> PeriodWindowFunction:
    """Build a window function for the last preceding non-null value. Wrap ``value`` in a struct for a plain lag."""
    return PeriodWindowFunction(
        value,
        across=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        combine=F.coalesce,
    )


def next_row_struct(*columns: str) -> PeriodWindowFunction:
    """Build a window function that returns the next row's ``columns`` as a struct, or null for the last row."""
    value = F.struct(*columns)
    return PeriodWindowFunction(
        value,
        across=lambda column, window: F.lead(column).over(window),
        summary=lambda order: F.min_by(value, order),
        combine=F.coalesce,
    )


def count_preceding_rows() -> PeriodWindowFunction:
    """Build a window function that counts the preceding rows."""
    return PeriodWindowFunction(
        F.lit(1),
        across=_sum_preceding,
        summary=lambda order: F.count("*"),
        combine=operator.add,
    )


def count_following_rows() -> PeriodWindowFunction:
    """Build a window function that counts the following rows."""

    def sum_following(column: Column, window: WindowSpec) -> Column:
        # Spark evaluates an unbounded-following frame in quadratic time; subtracting from the total is linear.
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(column).over(full_frame) - _sum_preceding(column, window) - column

    return PeriodWindowFunction(
        F.lit(1),
        across=sum_following,
        summary=lambda order: F.count("*"),
        combine=operator.add,
    )


def add_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **window_fns: PeriodWindowFunction,
) -> DataFrame:
    """Add one column per window function to rows that are already split into periods.

    ``keys`` must be non-null and ``order`` must have no ties.
    """
    period_window = Window.partitionBy(*keys, PERIOD).orderBy(*order)
    summary_window = Window.partitionBy(*keys).orderBy(PERIOD)

    summaries_df = rows.groupBy(*keys, PERIOD).agg(
        *named({name: fn.summary(F.struct(*order)) for name, fn in window_fns.items()})
    )
    cross_period_df = summaries_df.select(
        *keys,
        PERIOD,
        *(
            fn.across(F.col(name), summary_window).alias(f"_{name}")
            for name, fn in window_fns.items()
        ),
    )
    within_period_df = rows.withColumns(
        {name: fn.across(fn.value, period_window) for name, fn in window_fns.items()}
    )
    return (
        within_period_df.join(cross_period_df, [*keys, PERIOD])
        .withColumns(
            {
                name: fn.combine(F.col(name), F.col(f"_{name}"))
                for name, fn in window_fns.items()
            }
        )
        .drop(*(f"_{name}" for name in window_fns))
    )


def build_scd2_versions(
    states_df: DataFrame, keys: Sequence[str], time: str, attributes: Sequence[str]
) -> DataFrame:
    """Build a type 2 slowly changing dimension from states that are unique per key and time and split into periods.

    A version is a run of consecutive rows with null-safe equal ``attributes``. It is valid from its first timestamp
    until the next version starts, exclusive. Null timestamps sort first. ``state_count`` is the length of the run.
    """
    state = F.struct(*attributes)
    with_previous_df = add_window_columns(
        states_df.select(*keys, PERIOD, time, *attributes),
        keys,
        [time],
        before=previous_non_null(state),
        later=count_following_rows(),
    )
    version_starts_df = materialize(
        with_previous_df.filter(~F.col("before").eqNullSafe(state)).drop("before")
    )
    versions_df = add_window_columns(
        version_starts_df,
        keys,
        [time],
        earlier=count_preceding_rows(),
        next=next_row_struct(time, "later"),
    )
    return versions_df.select(
        *keys,
        (F.col("earlier") + 1).alias("version_no"),
        *attributes,
        F.col(time).alias("valid_from"),
        F.col("next")[time].alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        F.expr("later - coalesce(next.later, -1)").alias("state_count"),
    )


def as_of(
    facts_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    time: str,
    fact_id: str,
    output_column: str,
) -> DataFrame:
    """As-of join each fact to its key's latest change at or before its time, added as a struct (null if none).

    ``fact_id`` must be unique and non-null, and changes must be unique per ``keys`` and ``time``. The tables are
    unioned into one timeline, so the cost stays linear even where a range join would be many-to-many.
    """
    attributes = [
        column for column in changes_df.columns if column not in (*keys, time)
    ]
    change_events_df = changes_df.select(
        *keys, time, F.struct(*attributes).alias("_attributes")
    )
    # Changes have a null fact ID, so they sort before facts with the same timestamp.
    order = [time, fact_id]
    timeline_df = in_even_stretches(
        facts_df.unionByName(change_events_df, allowMissingColumns=True), keys, order
    )
    filled_df = add_window_columns(
        timeline_df,
        keys,
        order,
        **{output_column: previous_non_null(F.col("_attributes"))},
    )
    return filled_df.dropna(subset=fact_id).select(*facts_df.columns, output_column)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(column: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(_preceding_frame(window)), F.lit(0))
