"""DuckDB SQL queries for the event map."""

from starkiln.plans.logistics.silver_sql import CLEAN_EVENTS

_VALID_LOCATIONS = f"WITH {CLEAN_EVENTS}, located AS (FROM events WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"

EVENT_LOCATIONS = f"{_VALID_LOCATIONS} SELECT row_id, latitude, longitude, shipment_status FROM located"

EVENT_MAP_GRID = f"""{_VALID_LOCATIONS}
SELECT floor(latitude)::INT AS cell_latitude, floor(longitude)::INT AS cell_longitude, shipment_status,
    count(*) AS events, count(*) FILTER (logistics_delay) AS delayed_events,
    avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM located GROUP BY 1, 2, 3
"""
