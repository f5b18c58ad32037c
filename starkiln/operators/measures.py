"""Named, dashboard-style measures that can be evaluated with any grouping and any slicers.

Unlike in SQL, a measure with its own filter, such as "status is Delivered", *overrides* any slicer or grouping on
that column instead of narrowing it further. On empty input, counts are 0 and all other measures are null.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.columns import all_of
from starkiln.operators.joins import lookup_join
from starkiln.operators.rollups import (
    GroupingSets,
    get_grouping_columns,
    aggregate_grouping_sets,
)

# Selected value(s) by column. None or an empty collection means no filter; a null in a collection matches nothing.
Slicers = Mapping[str, object]


@dataclass(frozen=True)
class AdditiveAggregate:
    """The sum of a SQL expression over rows. Unlike means and ratios, it can be rolled up across groups."""

    name: str
    term: str
    column: str | None = None
    replaces_filter: bool = False

    def obeys(self, column: str) -> bool:
        return not (self.replaces_filter and column == self.column)


@dataclass(frozen=True)
class Measure:
    """A SQL formula that references its additive aggregates by name."""

    name: str
    formula: str
    tallies: tuple[AdditiveAggregate, ...]


_ROW_COUNT_AGGREGATE = AdditiveAggregate("_rows", "1L")


def row_count(name: str) -> Measure:
    return Measure(
        name, f"coalesce({_ROW_COUNT_AGGREGATE.name}, 0)", (_ROW_COUNT_AGGREGATE,)
    )


def count_where(name: str, column: str, equals: str = "true") -> Measure:
    """Count the rows where ``column`` equals a SQL literal, overriding any other filter on that column."""
    agg = AdditiveAggregate(
        f"_{name}", f"if({column} = {equals}, 1L, 0L)", column, replaces_filter=True
    )
    return Measure(name, f"coalesce({agg.name}, 0)", (agg,))


def total(column: str) -> Measure:
    agg = AdditiveAggregate(f"_total_{column}", column, column)
    return Measure(f"total_{column}", agg.name, (agg,))


def mean(column: str) -> Measure:
    sum_agg = AdditiveAggregate(f"_sum_{column}", f"double({column})", column)
    count_agg = AdditiveAggregate(f"_count_{column}", f"nvl2({column}, 1L, 0L)", column)
    return Measure(
        f"mean_{column}",
        f"try_divide({sum_agg.name}, {count_agg.name})",
        (sum_agg, count_agg),
    )


def ratio(name: str, numerator: Measure, denominator: Measure) -> Measure:
    return Measure(
        name,
        f"try_divide({numerator.formula}, {denominator.formula})",
        numerator.tallies + denominator.tallies,
    )


def difference(name: str, left: Measure, right: Measure) -> Measure:
    return Measure(
        name, f"({left.formula} - {right.formula})", left.tallies + right.tallies
    )


def referenced_columns(measures: Iterable[Measure]) -> list[str]:
    """Return the input columns required by the measures."""
    return list(
        dict.fromkeys(agg.column for agg in _unique_aggregates(measures) if agg.column)
    )


def apply_slicers(df: DataFrame, slicers: Slicers) -> DataFrame:
    """Return the rows that match all slicers."""
    return df.filter(all_of(_slicer_conditions(slicers).values()))


def pushdown_filters(
    measures: Sequence[Measure], slicers: Slicers
) -> dict[str, Column]:
    """Return the filters no measure overrides, for pushdown to the scan. The rest apply inside the aggregates."""
    aggregates = _unique_aggregates(measures)
    conditions = _slicer_conditions(slicers)
    return {
        column: conditions[column]
        for column in conditions
        if all(agg.obeys(column) for agg in aggregates)
    }


def evaluate(
    df: DataFrame,
    measures: Sequence[Measure],
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Evaluate the measures for each group with matching rows. Without grouping, return exactly one row."""
    aggregates = _unique_aggregates(measures)
    conditions = _slicer_conditions(slicers or {})
    df = df.filter(
        all_of(
            conditions.pop(column)
            for column in pushdown_filters(measures, slicers or {})
        )
    )
    sums_df = df.groupBy(*by).agg(
        *(_filtered_sum(agg, F.expr(agg.term), conditions) for agg in aggregates)
    )
    return _finalise_measures(sums_df, measures, by)


def evaluate_with_distinct(
    df: DataFrame, measures: Sequence[Measure], column: str, output_col: str
) -> DataFrame:
    """Return one row with the measures and the non-null distinct count of ``column`` as ``output_col``, in one scan."""
    aggregates = _unique_aggregates(measures)
    sums_df = _cells(df, aggregates, [column]).agg(
        *_rollup_sums(aggregates), F.count(column).alias(output_col)
    )
    return _finalise_measures(
        sums_df, [*measures, Measure(output_col, output_col, ())], by=()
    )


def evaluate_levels(
    df: DataFrame, measures: Sequence[Measure], levels: GroupingSets, level_col: str
) -> DataFrame:
    """Evaluate the measures per grouping set, named in ``level_col``, after pre-aggregating to the finest grain."""
    aggregates = _unique_aggregates(measures)
    columns = get_grouping_columns(levels)
    sum_exprs = {agg.name: F.sum(agg.name) for agg in aggregates}
    return _finalise_measures(
        aggregate_grouping_sets(
            _cells(df, aggregates, columns), levels, sum_exprs, level_col
        ),
        measures,
        columns,
        [level_col],
    )


def evaluate_breakdowns(
    df: DataFrame,
    measures: Sequence[Measure],
    grain: Sequence[str],
    attributes: Mapping[str, Column],
) -> DataFrame:
    """Evaluate the measures by each attribute separately in one scan, keyed by ``attribute`` and a string ``value``.

    Attributes must derive from the ``grain`` columns. Rows are pre-aggregated to that grain before being exploded.
    """
    aggregates = _unique_aggregates(measures)
    attribute_structs = [
        F.struct(F.lit(name).alias("attribute"), value.cast("string").alias("value"))
        for name, value in attributes.items()
    ]
    exploded_df = _cells(df, aggregates, grain).select(
        F.inline(F.array(*attribute_structs)), "*"
    )
    sums_df = exploded_df.groupBy("attribute", "value").agg(*_rollup_sums(aggregates))
    return _finalise_measures(sums_df, measures, ["attribute", "value"])


def evaluate_views(
    df: DataFrame,
    measures: Sequence[Measure],
    views_df: DataFrame,
    view_key: str,
    selection_cols: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the measures for every saved view's slicers in one scan. Without grouping, every view gets a row.

    ``selection_cols`` maps each sliced column to the array column of ``views_df`` holding its selected values. List the
    highest-cardinality column first; no measure may override its filter. Raw rows are never joined to views. They
    are pre-aggregated, and each view joins to the aggregates of its selected values, or to the subtotals if unfiltered.
    """
    aggregates = _unique_aggregates(measures)
    (primary_col, primary_selection_col), *other_selections = selection_cols.items()
    group_cols = list(dict.fromkeys([*(column for column, _ in other_selections), *by]))

    selections_df = views_df.select(
        view_key,
        *(name for _, name in other_selections),
        _is_unfiltered(primary_selection_col).alias("_any"),
        F.explode_outer(F.array_distinct(primary_selection_col)).alias("_chosen"),
    )
    selected_values_df = selections_df.selectExpr(
        f"_chosen AS {primary_col}", "_chosen AS _named"
    ).distinct()
    preaggregated_df = (
        _cells(
            lookup_join(df, selected_values_df, [primary_col]),
            aggregates,
            ["_named", *group_cols],
        )
        .groupingSets([["_named", *group_cols], group_cols], "_named", *group_cols)
        .agg(
            (F.grouping("_named") == 1).alias("_is_subtotal"), *_rollup_sums(aggregates)
        )
        .filter("_is_subtotal OR _named IS NOT NULL")
    )
    conditions = {
        column: _is_unfiltered(name) | F.array_contains(name, F.col(column))
        for column, name in other_selections
    }
    joined_df = selections_df.join(
        preaggregated_df, F.expr("_any = _is_subtotal AND _chosen <=> _named"), "left"
    )
    sums_df = joined_df.groupBy(view_key, *by).agg(
        *(_filtered_sum(agg, F.col(agg.name), conditions) for agg in aggregates)
    )
    return _finalise_measures(sums_df, measures, by, [view_key])


def _unique_aggregates(measures: Iterable[Measure]) -> list[AdditiveAggregate]:
    return list(
        dict.fromkeys(
            [
                _ROW_COUNT_AGGREGATE,
                *(agg for measure in measures for agg in measure.tallies),
            ]
        )
    )


def _slicer_conditions(slicers: Slicers) -> dict[str, Column]:
    selections = {column: _as_list(selection) for column, selection in slicers.items()}
    return {
        column: F.col(column).isin(*values)
        for column, values in selections.items()
        if values
    }


def _as_list(selection: object) -> list:
    if isinstance(selection, Collection) and not isinstance(selection, str | bytes):
        return list(selection)
    return [] if selection is None else [selection]


def _is_unfiltered(selection_col: str) -> Column:
    return F.expr(f"coalesce(array_size({selection_col}), 0) = 0")


def _cells(
    df: DataFrame, aggregates: Sequence[AdditiveAggregate], grain: Sequence[str]
) -> DataFrame:
    return df.groupBy(*grain).agg(
        *(F.expr(f"sum({agg.term}) AS {agg.name}") for agg in aggregates)
    )


def _rollup_sums(aggregates: Sequence[AdditiveAggregate]) -> list[Column]:
    return [F.expr(f"sum({agg.name}) AS {agg.name}") for agg in aggregates]


def _filtered_sum(
    agg: AdditiveAggregate, term: Column, conditions: Mapping[str, Column]
) -> Column:
    active_filters = [
        condition for column, condition in conditions.items() if agg.obeys(column)
    ]
    return F.sum(
        F.when(all_of(active_filters), term) if active_filters else term
    ).alias(agg.name)


def _finalise_measures(
    sums_df: DataFrame,
    measures: Sequence[Measure],
    by: Sequence[str],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Roll up each aggregate over the grouping column it overrides, drop filtered-out groups and apply the formulas."""
    window_sums = {
        agg.name: F.sum(agg.name).over(
            Window.partitionBy(*partition_cols, *filter(agg.obeys, by))
        )
        for agg in _unique_aggregates(measures)
        if not all(map(agg.obeys, by))
    }
    sums_df = sums_df.withColumns(window_sums)
    if by:
        sums_df = sums_df.filter(f"{_ROW_COUNT_AGGREGATE.name} > 0")
    return sums_df.selectExpr(
        *partition_cols,
        *by,
        *(f"{measure.formula} AS {measure.name}" for measure in measures),
    )
