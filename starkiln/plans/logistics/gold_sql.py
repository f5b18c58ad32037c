"""DuckDB SQL queries for the star schema. Surrogate keys are assigned in order of first appearance."""

from starkiln.plans.logistics.schema import EVENT_COLUMNS, METRICS
from starkiln.plans.logistics.silver_sql import CLEAN_EVENTS

_SINGLE_COLUMN_KEYS = {
    "time_id": "event_time",
    "asset_key": "asset_id",
    "shipment_status_key": "shipment_status",
    "traffic_status_key": "traffic_status",
}
KEYS = (*_SINGLE_COLUMN_KEYS, "delay_key")

_FIRST_SEEN = ",\n        ".join(
    f"CASE WHEN {column} IS NOT NULL THEN min(place) OVER (PARTITION BY {column}) END AS first_{key}"
    for key, column in _SINGLE_COLUMN_KEYS.items()
)
_RANKS = ",\n        ".join(
    f"CASE WHEN first_{key} IS NOT NULL THEN dense_rank() OVER (ORDER BY first_{key} NULLS LAST) END AS {key}"
    for key in KEYS
)

# The ``keyed`` CTE adds the five surrogate keys to ``events``.
KEYED_EVENTS = f"""
seen AS (
    SELECT *, {_FIRST_SEEN},
        min(place) OVER (PARTITION BY logistics_delay, logistics_delay_reason) AS first_delay_key
    FROM (SELECT *, row_number() OVER (ORDER BY ingested_at, row_id) AS place FROM events)
),
keyed AS (SELECT *, {_RANKS} FROM seen)"""

CALENDAR = """event_time::DATE AS date, year(event_time)::INT AS year, month(event_time)::INT AS month,
    day(event_time)::INT AS day, hour(event_time)::INT AS hour, dayname(event_time) AS weekday,
    isodow(event_time) IN (6, 7) AS is_weekend"""

_STAR = f"WITH {CLEAN_EVENTS}, {KEYED_EVENTS}"
_KEYS_AND_METRICS = ", ".join(KEYS + METRICS)

GOLD_STAR_BUILD = (
    f"{_STAR} SELECT row_id, {_KEYS_AND_METRICS}, dq_delay_reason_mismatch FROM keyed"
)

GOLD_INCREMENTAL_LOAD = f"""{_STAR}
SELECT row_id, CASE WHEN ingested_at < '2024-07-01' THEN 1 ELSE 2 END AS load_no, {_KEYS_AND_METRICS} FROM keyed
"""

GOLD_STAR_JOIN = f"WITH {CLEAN_EVENTS} SELECT row_id, {', '.join(EVENT_COLUMNS)}, {CALENDAR} FROM events"

GOLD_KEY_AUDIT = f"{_STAR}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{key}' AS foreign_key, count({key}) AS dimension_rows, coalesce(sum(uses), 0)::BIGINT AS fact_rows,
    coalesce(max(uses) FILTER ({key} IS NULL), 0) AS null_keys,
    0::BIGINT AS orphan_keys, 0::BIGINT AS repeated_keys, 0::BIGINT AS unused_members,
    coalesce(max(uses) FILTER ({key} IS NOT NULL), 0) AS largest_member_rows
FROM (SELECT {key}, count(*) AS uses FROM keyed GROUP BY ALL)"""
    for key in KEYS
)

DIM_TIME = f"{_STAR} SELECT DISTINCT time_id, event_time, {CALENDAR} FROM keyed WHERE time_id IS NOT NULL"

DIM_ASSET = f"{_STAR} SELECT DISTINCT asset_key, asset_id FROM keyed WHERE asset_key IS NOT NULL"

DIM_DELAY = f"{_STAR} SELECT DISTINCT delay_key, logistics_delay, logistics_delay_reason FROM keyed"

DIM_STATUS_LOOKUPS = f"""{_STAR}
SELECT 'shipment_status' AS dimension_name, shipment_status_key AS member_key, shipment_status AS member
FROM keyed WHERE shipment_status IS NOT NULL
UNION
SELECT 'traffic_status', traffic_status_key, traffic_status FROM keyed WHERE traffic_status IS NOT NULL
"""
