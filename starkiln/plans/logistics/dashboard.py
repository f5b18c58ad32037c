"""Fleet dashboard measures and the tables that back each panel.

Each panel is computed from denormalized events. These can come from the stored star schema, as in
:func:`refresh_dashboard`, or directly from cleaned events, so a one-off query does not need to build the star schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkiln.errors import SchemaError
from starkiln.functions.dates import calendar_attributes
from starkiln.operators import measures as m
from starkiln.operators.cleaning import present_columns
from starkiln.operators.relationships import Tables, require_unique_keys
from starkiln.operators.rollups import cube_grouping_sets
from starkiln.plans.logistics.geography import map_grid
from starkiln.plans.logistics.gold import (
    ASSET,
    RELATIONSHIPS,
    select_star_columns,
    materialize_star,
)
from starkiln.plans.logistics.schema import DASHBOARD_VIEWS, MISMATCH_FLAG, Warehouse
from starkiln.plans.logistics.silver import read_events
from starkiln.session import run_concurrently
from starkiln.sources.scratch import materialize, scratch_scope

UTILIZATION_TARGET = 80.0

EVENTS = m.row_count("events")
DELAYED_EVENTS = m.count_where("delayed_events", "logistics_delay")
DELAYED_SHARE = m.ratio("delayed_share", DELAYED_EVENTS, EVENTS)
MISMATCH_EVENTS = m.count_where("mismatch_events", MISMATCH_FLAG)
MEAN_WAIT = m.mean("waiting_time")
MEAN_DEMAND = m.mean("demand_forecast")
MEANS = (MEAN_WAIT, m.mean("asset_utilization"), m.mean("inventory_level"), MEAN_DEMAND)
TOTAL_AMOUNT = m.total("user_transaction_amount")

# Event-level measures. The "Delayed" shipment status is distinct from the delay flag.
EVENT_MEASURES = (
    EVENTS,
    DELAYED_EVENTS,
    m.difference("undelayed_events", EVENTS, DELAYED_EVENTS),
    DELAYED_SHARE,
    MISMATCH_EVENTS,
    m.count_where("status_delivered", "shipment_status", "'Delivered'"),
    m.count_where("status_in_transit", "shipment_status", "'In Transit'"),
    m.count_where("status_delayed", "shipment_status", "'Delayed'"),
    *MEANS,
    TOTAL_AMOUNT,
    m.total("demand_forecast"),
)
# Counts asset dimension rows. Filters do not propagate from the fact table, so only the asset slicer applies.
TOTAL_ASSETS = m.row_count("total_assets")
MEASURES = {measure.name: measure for measure in (*EVENT_MEASURES, TOTAL_ASSETS)}

# Maps each slicer to the saved-view column that holds its selected values.
VIEW_FILTER_COLUMNS = {
    "asset_id": "asset_filter",
    "shipment_status": "status_filter",
    "year": "year_filter",
    "month": "month_filter",
}
SLICER_CUBE = "slicer_cube"


def query_star(
    star: Tables,
    measures: Sequence[str] = (),
    by: Sequence[str] = (),
    slicers: m.Slicers | None = None,
) -> DataFrame:
    """Evaluate measures (default: all), grouped and filtered by any star columns. Unused dimensions are not read."""
    names = list(measures or MEASURES)
    slicers = slicers or {}
    unknown = [name for name in names if name not in MEASURES]
    if unknown:
        raise SchemaError(
            f"Unknown measure(s) {', '.join(unknown)}. Choose from {', '.join(MEASURES)}."
        )
    selected = [measure for measure in EVENT_MEASURES if measure.name in names]
    events = select_star_columns(
        star,
        [*by, *slicers, *m.referenced_columns(selected)],
        m.pushdown_filters(selected, slicers),
    )
    result = m.evaluate(events, selected, by, slicers)
    return result.withColumn(
        TOTAL_ASSETS.name, _fleet_size(star[ASSET.table], by, slicers)
    ).select(*by, *names)


def _fleet_size(assets: DataFrame, by: Sequence[str], slicers: m.Slicers) -> Column:
    """Count assets per result row: the row's own asset if grouped by asset, otherwise all that match the slicers."""
    if asset_group_columns := present_columns(assets, by):
        return F.isnotnull(asset_group_columns[0]).cast("bigint")
    filtered_assets = m.apply_slicers(
        assets, {column: slicers[column] for column in present_columns(assets, slicers)}
    )
    return m.evaluate(filtered_assets, [TOTAL_ASSETS]).scalar()


def view_measures(events: DataFrame, assets: DataFrame, views: DataFrame) -> DataFrame:
    """Evaluate all fifteen measures for each saved view."""
    event_kpis = m.evaluate_views(
        events, EVENT_MEASURES, views, "view_id", VIEW_FILTER_COLUMNS
    )
    asset_kpis = m.evaluate_views(
        assets,
        [TOTAL_ASSETS],
        views,
        "view_id",
        {"asset_id": VIEW_FILTER_COLUMNS["asset_id"]},
    )
    return event_kpis.join(asset_kpis, "view_id")


def view_traffic_shares(events: DataFrame, views: DataFrame) -> DataFrame:
    """Return each traffic status's event count and share of events within each saved view."""
    counts = m.evaluate_views(
        events, [EVENTS], views, "view_id", VIEW_FILTER_COLUMNS, by=["traffic_status"]
    )
    return counts.withColumn(
        "event_share",
        F.col("events") / F.sum("events").over(Window.partitionBy("view_id")),
    )


def overview(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one summary row with all measures and the gap between mean utilization and its target."""
    fleet_size = m.evaluate(assets, [TOTAL_ASSETS]).scalar()
    return _add_utilization_gap(
        m.evaluate(events, EVENT_MEASURES).withColumn(TOTAL_ASSETS.name, fleet_size)
    )


def _add_utilization_gap(kpis: DataFrame) -> DataFrame:
    return kpis.withColumns(
        {
            "utilization_target": F.lit(UTILIZATION_TARGET),
            "utilization_gap": F.col("mean_asset_utilization") - UTILIZATION_TARGET,
        }
    )


def monthly_trend(events: DataFrame) -> DataFrame:
    """Return mean waiting time and forecast demand by year and month. Null event times form their own group."""
    return m.evaluate(events, [EVENTS, MEAN_WAIT, MEAN_DEMAND], by=["year", "month"])


def aggregate_by_calendar_field(events: DataFrame) -> DataFrame:
    """Aggregate the measures separately by year, month, day, hour, weekday and weekend flag."""
    fields = {**calendar_attributes("date"), "hour": F.col("hour")}
    del fields["date"]
    breakdowns = m.evaluate_breakdowns(events, EVENT_MEASURES, ["date", "hour"], fields)
    return breakdowns.withColumnsRenamed(
        {"attribute": "calendar_field", "value": "field_value"}
    )


def build_scorecard(events: DataFrame) -> DataFrame:
    """Aggregate the measures per asset. The target check rounds the mean so summation order cannot affect it."""
    meets_target = F.round("mean_asset_utilization", 6) >= UTILIZATION_TARGET
    return m.evaluate(events, EVENT_MEASURES, by=["asset_id"]).withColumn(
        "meets_target", meets_target
    )


def build_slicer_cube(events: DataFrame) -> DataFrame:
    """Pre-aggregate the main measures for every slicer combination, so dashboards can avoid a fact table scan."""
    return m.evaluate_levels(
        events,
        [EVENTS, DELAYED_EVENTS, *MEANS],
        cube_grouping_sets(list(VIEW_FILTER_COLUMNS)),
        "grouped_by",
    )


@scratch_scope()
def refresh_dashboard(
    warehouse: Warehouse, views: DataFrame | None = None
) -> list[str]:
    """Recompute all panels from the stored star schema, publish them atomically, and return their table names."""
    star = warehouse.gold.current()
    require_unique_keys(star, RELATIONSHIPS)
    columns = [
        *VIEW_FILTER_COLUMNS,
        "traffic_status",
        "date",
        "hour",
        "latitude",
        "longitude",
        *m.referenced_columns(EVENT_MEASURES),
    ]
    # The time dimension join is expensive, so materialize it once for all panels.
    events = materialize(select_star_columns(star, columns))
    assets = star[ASSET.table]
    panels = {
        "fleet_overview": overview(events, assets),
        "monthly_trend": monthly_trend(events),
        "calendar_breakdown": aggregate_by_calendar_field(events),
        "asset_scorecard": build_scorecard(events),
        "map_grid": map_grid(events),
        SLICER_CUBE: build_slicer_cube(events),
    }
    if views is not None:
        panels["view_measures"] = view_measures(events, assets, views)
        panels["view_traffic_shares"] = view_traffic_shares(events, views)
    with warehouse.dashboard.update() as draft:
        draft.start_over()
        draft.replace_all(panels)
    return list(panels)


def _read_wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir).withColumns(calendar_attributes("event_time"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, validate that its relationships are many-to-one, and evaluate every saved view."""
    star = materialize_star(spark, data_dir)

    def build_panel() -> DataFrame:
        events = select_star_columns(
            star, [*VIEW_FILTER_COLUMNS, *m.referenced_columns(EVENT_MEASURES)]
        )
        return view_measures(
            events, star[ASSET.table], DASHBOARD_VIEWS.read(spark, data_dir)
        )

    return run_concurrently(
        spark, build_panel, lambda: require_unique_keys(star, RELATIONSHIPS)
    )[0]


def adhoc_kpi_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (),
    by: Sequence[str] = ("year", "traffic_status"),
    slicers: m.Slicers | None = None,
) -> DataFrame:
    """Run an ad hoc query on the stored star schema. Defaults to all measures by year and traffic status."""
    return query_star(materialize_star(spark, data_dir), measures, by, slicers)


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary KPIs for all events. With no asset dimension, distinct assets are counted in the same scan."""
    events = read_events(spark, data_dir)
    return _add_utilization_gap(
        m.evaluate_with_distinct(events, EVENT_MEASURES, "asset_id", TOTAL_ASSETS.name)
    )


def traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traffic status's share of the events that match each saved view."""
    return view_traffic_shares(
        _read_wide_events(spark, data_dir), DASHBOARD_VIEWS.read(spark, data_dir)
    )


def monthly_wait_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend of waiting time and forecast demand."""
    return monthly_trend(_read_wide_events(spark, data_dir))


def calendar_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measures by each calendar field."""
    return aggregate_by_calendar_field(_read_wide_events(spark, data_dir))


def asset_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's measures and whether its utilization meets the target."""
    return build_scorecard(read_events(spark, data_dir))


def kpis_by_shipment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by shipment and traffic status. The three status counts ignore the shipment status grouping."""
    return m.evaluate(
        read_events(spark, data_dir),
        EVENT_MEASURES,
        by=["shipment_status", "traffic_status"],
    )


def delay_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay measures by reported reason, showing where a reason is recorded without a delay."""
    measures = [EVENTS, DELAYED_EVENTS, DELAYED_SHARE, MISMATCH_EVENTS, MEAN_WAIT]
    return m.evaluate(
        read_events(spark, data_dir), measures, by=["logistics_delay_reason"]
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the slicer cube as a dashboard table and return it."""
    with Warehouse.temporary(spark).dashboard.update() as draft:
        draft.replace(
            SLICER_CUBE, build_slicer_cube(_read_wide_events(spark, data_dir))
        )
    return draft.read(SLICER_CUBE)
