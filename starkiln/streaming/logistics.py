"""Streaming jobs for truck events. Each needs its own layer, and results are independent of micro-batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkiln.functions.dates import hour_start, year_month
from starkiln.operators.cleaning import keep_first
from starkiln.operators.joins import lookup_join
from starkiln.operators.measures import referenced_columns, evaluate
from starkiln.operators.merging import (
    filter_partitions,
    merge_first_rows,
    merge_table,
    count_rows_by_partition,
    delete_by_key,
)
from starkiln.plans.logistics.bronze import append_deliveries
from starkiln.plans.logistics.dashboard import (
    DELAYED_EVENTS,
    DELAYED_SHARE,
    EVENTS,
    MEAN_WAIT,
    TOTAL_AMOUNT,
)
from starkiln.plans.logistics.schema import EVENT_KEY, EVENT_MONTH, LOAD_ORDER
from starkiln.plans.logistics.silver import (
    SILVER_EVENTS,
    convert_types,
    flag_delay_rule,
)
from starkiln.session import run_concurrently
from starkiln.sources.layers import Draft, Layer
from starkiln.sources.scratch import materialize
from starkiln.sources.tables import StreamSource
from starkiln.streaming.updates import start_incremental_updates

HOURLY_KPIS = "hourly_kpis"
COUNTED_EVENTS = "counted_events"
LATEST_STATE = "asset_latest_state"

HOURLY_MEASURES = (EVENTS, DELAYED_EVENTS, DELAYED_SHARE, MEAN_WAIT, TOTAL_AMOUNT)
STATE_COLUMNS = (
    "asset_id",
    "row_id",
    "event_time",
    "latitude",
    "longitude",
    "shipment_status",
    "traffic_status",
    "logistics_delay",
    "inventory_level",
    "asset_utilization",
)

_HOUR = "hour_start"


def stream_bronze(
    source: StreamSource, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Append incoming CSV files to bronze and quarantine malformed lines. Each micro-batch contains whole files."""
    return start_incremental_updates(source, layer, append_deliveries, every)


def stream_silver(
    bronze: StreamSource, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain a typed, deduplicated and rule-checked silver table.

    A record with an earlier load order replaces the stored one even if it arrives in a later micro-batch.
    """

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        merge_first_rows(
            draft,
            SILVER_EVENTS,
            flag_delay_rule(_cast_events(batch_df)),
            EVENT_KEY,
            LOAD_ORDER,
            EVENT_MONTH,
        )

    return start_incremental_updates(bronze, layer, merge_batch, every)


def stream_hourly_figures(
    bronze: StreamSource, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain delay, wait time and amount KPIs by hour and traffic status, including late-arriving events."""
    return start_incremental_updates(bronze, layer, update_hourly_figures, every)


def update_hourly_figures(draft: Draft, bronze: DataFrame) -> None:
    """Recompute the KPIs for the hours affected by these raw events, leaving other hours unchanged.

    A duplicate must not be counted twice and may replace the stored event. The few columns the KPIs need
    are therefore stored per event, and the affected hours are re-aggregated from them.
    """
    required_columns = (
        *EVENT_KEY,
        *LOAD_ORDER,
        "traffic_status",
        *referenced_columns(HOURLY_MEASURES),
        EVENT_MONTH,
    )
    events_df = (
        _cast_events(bronze).dropna(subset="event_time").select(*required_columns)
    )
    hour_col = hour_start("event_time").alias(_HOUR)
    affected_hours_df, _ = run_concurrently(
        bronze.sparkSession,
        lambda: materialize(events_df.select(hour_col, EVENT_MONTH).distinct()),
        lambda: merge_first_rows(
            draft, COUNTED_EVENTS, events_df, EVENT_KEY, LOAD_ORDER, EVENT_MONTH
        ),
    )
    stored_events_df = filter_partitions(
        draft.read(COUNTED_EVENTS),
        EVENT_MONTH,
        count_rows_by_partition(affected_hours_df, EVENT_MONTH),
    )
    affected_events_df = lookup_join(
        stored_events_df.select("*", hour_col),
        affected_hours_df.select(_HOUR),
        [_HOUR],
        "left_semi",
    )
    kpis_df = evaluate(
        affected_events_df, HOURLY_MEASURES, by=[_HOUR, "traffic_status"]
    )
    delete_by_key(draft, HOURLY_KPIS, affected_hours_df, [_HOUR], EVENT_MONTH)
    draft.append(
        HOURLY_KPIS, kpis_df.withColumn(EVENT_MONTH, year_month(_HOUR)), [EVENT_MONTH]
    )


def stream_latest_state(
    bronze: StreamSource, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest event per truck, for a live map. A late-arriving older event never replaces a newer one."""

    def get_latest_states(states_df: DataFrame) -> DataFrame:
        return keep_first(states_df, ["asset_id"], [F.desc("event_time"), *LOAD_ORDER])

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        states_df = (
            convert_types(batch_df)
            .dropna(subset=list(EVENT_KEY))
            .select(*STATE_COLUMNS, "ingested_at")
        )
        merge_table(draft, LATEST_STATE, states_df, get_latest_states)

    return start_incremental_updates(bronze, layer, merge_batch, every)


def _cast_events(bronze: DataFrame) -> DataFrame:
    return convert_types(bronze).withColumn(EVENT_MONTH, year_month("event_time"))
