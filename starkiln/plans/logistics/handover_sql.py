"""DuckDB SQL for the expected results of the star schema export audit."""

from starkiln.plans.logistics.silver_sql import CLEAN_EVENTS, cleaning_ctes

_DIMENSION_NATURAL_KEYS = {
    "dim_tiempo": "event_time",
    "dim_activo": "asset_id",
    "dim_estado_envio": "shipment_status",
    "dim_trafico": "traffic_status",
    "dim_demora": "row(logistics_delay, logistics_delay_reason)",
    "fact_envio_evento": "row_id",
}
_VISIBLE_EVENTS = {
    "first": "early_events",
    "stopped": "early_events",
    "second": "events",
}

GOLD_HANDOVER = f"""
WITH {CLEAN_EVENTS}, early AS (FROM shipment_events WHERE ingested_at < '2024-07-01'), {cleaning_ctes("early", "early_")}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{stage}' AS stage, '{table}' AS table_name,
    count(DISTINCT {natural_key}) AS row_count, count(DISTINCT {natural_key}) AS distinct_keys,
    {"NULL" if natural_key == "row_id" else f"count({natural_key})"} AS joined_rows
FROM {events_cte}"""
    for stage, events_cte in _VISIBLE_EVENTS.items()
    for table, natural_key in _DIMENSION_NATURAL_KEYS.items()
)
