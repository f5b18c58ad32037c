"""DuckDB SQL queries for the dashboard panels."""

from starkiln.plans.logistics.gold_sql import CALENDAR
from starkiln.plans.logistics.silver_sql import CLEAN_EVENTS

_WIDE = f"WITH {CLEAN_EVENTS}, wide AS (SELECT *, {CALENDAR} FROM events)"
_FLEET_SIZE = "(SELECT count(DISTINCT asset_id) FROM events)"
_MEANS = ("waiting_time", "asset_utilization", "inventory_level", "demand_forecast")
_STATUSES = {
    "status_delivered": "Delivered",
    "status_in_transit": "In Transit",
    "status_delayed": "Delayed",
}


def _measures_sql(predicate: str = "true") -> str:
    """Build SQL for the fourteen event measures. ``predicate`` is the status filter, which the status counts ignore."""
    return f"""count(row_id) FILTER ({predicate}) AS events,
    count(*) FILTER ({predicate} AND logistics_delay) AS delayed_events,
    count(*) FILTER ({predicate} AND NOT logistics_delay) AS undelayed_events,
    avg(logistics_delay::INT) FILTER ({predicate}) AS delayed_share,
    count(*) FILTER ({predicate} AND dq_delay_reason_mismatch) AS mismatch_events,
    {", ".join(f"count(*) FILTER (shipment_status = '{status}') AS {name}" for name, status in _STATUSES.items())},
    {", ".join(f"avg({name}) FILTER ({predicate}) AS mean_{name}" for name in _MEANS)},
    sum(user_transaction_amount) FILTER ({predicate}) AS total_user_transaction_amount,
    (sum(demand_forecast) FILTER ({predicate}))::BIGINT AS total_demand_forecast"""


def _filter_predicate(filter_column: str, column: str) -> str:
    return f"(coalesce(len({filter_column}), 0) = 0 OR list_contains({filter_column}, {column}))"


_VIEW_PREDICATE = " AND ".join(
    [
        _filter_predicate("asset_filter", "asset_id"),
        _filter_predicate("year_filter", "year"),
        _filter_predicate("month_filter", "month"),
    ]
)
_STATUS_PREDICATE = _filter_predicate("status_filter", "shipment_status")

DASHBOARD_REFRESH = f"""{_WIDE}
SELECT view_id, {_measures_sql(_STATUS_PREDICATE)},
    (SELECT count(DISTINCT asset_id) FROM events WHERE {_filter_predicate("asset_filter", "asset_id")}) AS total_assets
FROM dashboard_views LEFT JOIN wide ON {_VIEW_PREDICATE}
GROUP BY view_id, asset_filter
"""

TRAFFIC_SHARE = f"""{_WIDE}
SELECT view_id, traffic_status, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY view_id) AS event_share
FROM dashboard_views JOIN wide ON {_VIEW_PREDICATE} AND {_STATUS_PREDICATE}
GROUP BY view_id, traffic_status
"""

ADHOC_KPI_QUERY = f"""{_WIDE}
SELECT year, traffic_status, {_measures_sql()}, {_FLEET_SIZE} AS total_assets FROM wide GROUP BY year, traffic_status
"""

FLEET_OVERVIEW = f"""{_WIDE}
SELECT {_measures_sql()}, {_FLEET_SIZE} AS total_assets,
    80::DOUBLE AS utilization_target, avg(asset_utilization) - 80 AS utilization_gap
FROM wide
"""

MONTHLY_WAIT_AND_DEMAND = f"""{_WIDE}
SELECT year, month, count(*) AS events,
    avg(waiting_time) AS mean_waiting_time, avg(demand_forecast) AS mean_demand_forecast
FROM wide GROUP BY year, month
"""

CALENDAR_BREAKDOWN = f"{_WIDE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{field}' AS calendar_field, wide.{field}::VARCHAR AS field_value, {_measures_sql()} FROM wide GROUP BY 2"
    for field in ("year", "month", "day", "hour", "weekday", "is_weekend")
)

ASSET_SCORECARD = f"""{_WIDE}
SELECT asset_id, {_measures_sql()}, round(avg(asset_utilization), 6) >= 80 AS meets_target FROM wide GROUP BY asset_id
"""

KPIS_BY_SHIPMENT_STATUS = f"""{_WIDE}
SELECT * REPLACE ({", ".join(f"(sum({name}) OVER same_traffic)::BIGINT AS {name}" for name in _STATUSES)})
FROM (SELECT shipment_status, traffic_status, {_measures_sql()} FROM wide GROUP BY shipment_status, traffic_status)
WINDOW same_traffic AS (PARTITION BY traffic_status)
"""

DELAY_REASON_BREAKDOWN = f"""{_WIDE}
SELECT logistics_delay_reason, events, delayed_events, delayed_share, mismatch_events, mean_waiting_time
FROM (SELECT logistics_delay_reason, {_measures_sql()} FROM wide GROUP BY logistics_delay_reason)
"""

_SLICERS = ("asset_id", "shipment_status", "year", "month")
_GROUPED_BY = ", ".join(
    f"CASE grouping({name}) WHEN 0 THEN '{name}' END" for name in _SLICERS
)

SLICER_CUBE = f"""{_WIDE}
SELECT coalesce(nullif(concat_ws(',', {_GROUPED_BY}), ''), 'total') AS grouped_by, {", ".join(_SLICERS)},
    count(*) AS events, count(*) FILTER (logistics_delay) AS delayed_events,
    {", ".join(f"avg({name}) AS mean_{name}" for name in _MEANS)}
FROM wide GROUP BY CUBE ({", ".join(_SLICERS)}) HAVING count(*) > 0
"""
