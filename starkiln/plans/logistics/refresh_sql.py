"""DuckDB SQL for the refreshes from landing lines."""

from starkiln.operators.outliers_sql import iqr_outlier_ctes
from starkiln.plans.logistics.bronze_sql import PARSED_LINES
from starkiln.plans.logistics.gold_sql import KEYED_EVENTS, KEYS
from starkiln.plans.logistics.schema import EVENT_COLUMNS, METRICS
from starkiln.plans.logistics.silver_sql import (
    CLEAN_EVENTS,
    MERGED_EVENTS,
    cleaning_ctes,
)


def _layer_audit_sql(lines: str, silver: str, prior_count: str) -> str:
    """Build the audit query for ``silver``, loaded from ``prior_count`` existing bronze rows plus ``lines``.

    Expects the outlier fences in the ``boxes`` CTE.
    """
    metric_cases = " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in METRICS)
    return f"""
SELECT 'bronze' AS table_name, {prior_count} + count(*) FILTER (outcome = 'accepted') AS row_count,
    count(*) FILTER (outcome NOT IN ('accepted', 'skipped')) AS rows_dropped,
    NULL::BIGINT AS mismatch_rows, NULL::BIGINT AS outlier_rows, NULL::BIGINT AS null_key_rows
FROM {lines}
UNION ALL
SELECT 'silver', count(*), {prior_count} + (SELECT count(*) FILTER (outcome = 'accepted') FROM {lines}) - count(*),
    count(*) FILTER (dq_delay_reason_mismatch), count(*) FILTER (has_outlier), NULL
FROM (
    SELECT *, EXISTS (FROM boxes WHERE CASE name {metric_cases} END NOT BETWEEN lower_fence AND upper_fence) AS has_outlier
    FROM {silver}
)
UNION ALL SELECT 'dim_tiempo', count(DISTINCT event_time), NULL, NULL, NULL, NULL FROM {silver}
UNION ALL SELECT 'dim_activo', count(DISTINCT asset_id), NULL, NULL, NULL, NULL FROM {silver}
UNION ALL SELECT 'dim_estado_envio', count(DISTINCT shipment_status), NULL, NULL, NULL, NULL FROM {silver}
UNION ALL SELECT 'dim_trafico', count(DISTINCT traffic_status), NULL, NULL, NULL, NULL FROM {silver}
UNION ALL
SELECT 'dim_demora', count(DISTINCT row(logistics_delay, logistics_delay_reason)), NULL, NULL, NULL, NULL FROM {silver}
UNION ALL
SELECT 'fact_envio_evento', count(*), NULL, count(*) FILTER (dq_delay_reason_mismatch), NULL,
    count(*) FILTER (event_time IS NULL OR asset_id IS NULL OR shipment_status IS NULL OR traffic_status IS NULL)
FROM {silver}
"""


_FIRST_FILE = f"WITH {PARSED_LINES}, {cleaning_ctes('first_bronze')}"

LOGISTICS_FULL_REFRESH = f"""{_FIRST_FILE}, {iqr_outlier_ctes("events", METRICS)}
{_layer_audit_sql("parsed WHERE file_name = (SELECT min(file_name) FROM parsed)", "events", "0")}
"""

LOGISTICS_INCREMENTAL_REFRESH = f"""
WITH {MERGED_EVENTS}, {iqr_outlier_ctes("events", METRICS)} {_layer_audit_sql("parsed", "merged", "(SELECT count(*) FROM shipment_events)")}
"""

LOGISTICS_REFRESH_RESTART = f"{_FIRST_FILE}, {KEYED_EVENTS} SELECT row_id, {', '.join(KEYS + EVENT_COLUMNS)} FROM keyed"

_NATURAL_KEYS = {
    "time_id": "event_time",
    "asset_key": "asset_id",
    "shipment_status_key": "shipment_status",
    "traffic_status_key": "traffic_status",
    "delay_key": "concat(logistics_delay, '/' || logistics_delay_reason)",
}
# Each ``<key>s`` CTE numbers the existing dimension members first, then those found only in restored rows.
_EXTENDED_MEMBERS = ",\n".join(f"""{key}s AS (
    SELECT member, row_number() OVER (ORDER BY min(place)) AS {key}
    FROM (SELECT {member} AS member, place FROM ever_stored) WHERE member IS NOT NULL GROUP BY member
)""" for key, member in _NATURAL_KEYS.items())

LOGISTICS_DELIVERY_ROLLBACK = f"""
WITH {CLEAN_EVENTS},
other_files AS (
    FROM shipment_events
    WHERE source_file <> (SELECT source_file FROM shipment_events ORDER BY ingested_at, row_id LIMIT 1)
),
{cleaning_ctes("other_files", "other_")},
remaining AS (SELECT *, row_id NOT IN (SELECT row_id FROM events) AS is_restored FROM other_events),
ever_stored AS (
    SELECT *, row_number() OVER (ORDER BY is_restored, ingested_at, row_id) AS place
    FROM (SELECT *, false AS is_restored FROM events UNION ALL FROM remaining WHERE is_restored)
),
{_EXTENDED_MEMBERS}
SELECT row_id, is_restored, {", ".join(KEYS + METRICS)}
FROM remaining {" ".join(f"LEFT JOIN {key}s ON {key}s.member = {member}" for key, member in _NATURAL_KEYS.items())}
"""
