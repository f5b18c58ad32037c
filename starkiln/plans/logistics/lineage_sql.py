"""DuckDB SQL for the lineage of each landing line."""

from starkiln.plans.logistics.bronze_sql import PARSED_LINES
from starkiln.plans.logistics.silver_sql import cleaning_ctes

LOGISTICS_LINEAGE_TRACE = f"""
WITH {PARSED_LINES},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_id) AS row_id, '' AS ingested_at
    FROM parsed WHERE outcome = 'accepted'
),
{cleaning_ctes("numbered")}
SELECT line_id, file_name, if(row_id = fact_row_id, 'kept', 'duplicate') AS outcome, row_id, fact_row_id
FROM (SELECT *, min(row_id) OVER (PARTITION BY asset_id, event_time) AS fact_row_id FROM typed)
UNION ALL
SELECT line_id, file_name, if(outcome = 'skipped', 'skipped', 'rejected'), NULL, NULL
FROM parsed WHERE outcome <> 'accepted'
UNION ALL
SELECT line_id, file_name, 'ignored', NULL, NULL FROM landing_lines WHERE NOT ends_with(file_name, '.csv')
"""
