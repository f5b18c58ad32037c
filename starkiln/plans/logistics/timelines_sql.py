"""Per-truck event timelines in DuckDB SQL, using a single window partition per truck."""

from starkiln.plans.logistics.silver_sql import CLEAN_EVENTS

_TIMELINE = f"WITH {CLEAN_EVENTS}, timeline AS (FROM events WHERE asset_id IS NOT NULL AND event_time IS NOT NULL)"

ASSET_STATUS_HISTORY = f"""{_TIMELINE},
runs AS (
    SELECT asset_id, shipment_status, min(event_time) AS valid_from, count(*) AS events
    FROM (
        SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY event_time)
            - row_number() OVER (PARTITION BY asset_id, shipment_status ORDER BY event_time) AS run
        FROM timeline
    )
    GROUP BY asset_id, shipment_status, run
)
SELECT asset_id, row_number() OVER truck AS version_no, shipment_status, valid_from,
    lead(valid_from) OVER truck AS valid_to, lead(valid_from) OVER truck IS NULL AS is_current, events
FROM runs WINDOW truck AS (PARTITION BY asset_id ORDER BY valid_from)
"""

DELAY_REASON_EARLY_WARNING = f"""{_TIMELINE}
SELECT reason AS logistics_delay_reason, count(*) AS events, count(*) FILTER (next_delay) AS next_delayed,
    avg(next_delay::INT) AS next_delayed_share
FROM (
    SELECT nullif(logistics_delay_reason, '') AS reason, logistics_delay,
        lead(logistics_delay) OVER (PARTITION BY asset_id ORDER BY event_time) AS next_delay
    FROM timeline
)
WHERE NOT logistics_delay AND next_delay IS NOT NULL GROUP BY reason
"""
