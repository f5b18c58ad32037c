"""DuckDB SQL for the data quality reports."""

from itertools import combinations

from starkiln.operators.correlation_sql import pairwise_correlations_sql
from starkiln.operators.outliers_sql import iqr_outlier_ctes
from starkiln.plans.logistics.schema import EVENT_COLUMNS, METRICS
from starkiln.plans.logistics.silver_sql import CLEAN_EVENTS, METRIC_OUTLIER_CTES

SILVER_DUPLICATE_CONFLICTS = f"""
WITH {CLEAN_EVENTS}
SELECT asset_id, event_time, count(*) AS row_count, first(row_id ORDER BY ingested_at, row_id) AS kept_row_id,
    count(DISTINCT row({", ".join(EVENT_COLUMNS)})) AS variants, count(DISTINCT source_file) AS file_count
FROM typed GROUP BY asset_id, event_time HAVING count(*) > 1
"""

LOAD_AUDIT_BY_FILE = f"""
WITH {METRIC_OUTLIER_CTES}
SELECT typed.source_file, count(*) AS bronze_rows, count(*) - count(typed.event_time) AS unreadable_times,
    count(events.row_id) AS silver_rows, count(*) - count(events.row_id) AS duplicates_removed,
    count(*) FILTER (dq_delay_reason_mismatch) AS mismatch_rows, count(flagged.row_id) AS outlier_rows,
    min(events.event_time) AS first_event, max(events.event_time) AS last_event
FROM typed
LEFT JOIN events ON events.row_id = typed.row_id
LEFT JOIN (SELECT DISTINCT row_id FROM judged WHERE is_outlier) AS flagged ON flagged.row_id = typed.row_id
GROUP BY typed.source_file
"""

OUTLIER_FENCES = f"""
WITH {METRIC_OUTLIER_CTES}
SELECT name AS metric, count(value) AS value_count, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (value < lower_fence) AS low_outliers, count(*) FILTER (value > upper_fence) AS high_outliers
FROM judged GROUP BY ALL
"""

OUTLIER_IMPACT = f"""
WITH {METRIC_OUTLIER_CTES}
SELECT name AS metric, count(value) AS value_count, avg(value) AS mean_all, stddev_samp(value) AS std_all,
    count(inlier) AS inlier_count, avg(inlier) AS mean_inliers, stddev_samp(inlier) AS std_inliers
FROM (SELECT *, CASE WHEN NOT is_outlier THEN value END AS inlier FROM judged) GROUP BY name
"""

ASSET_OUTLIER_VALUES = f"""
WITH {CLEAN_EVENTS}, {iqr_outlier_ctes("events", METRICS, "asset_id")}
SELECT row_id, name AS metric, asset_id, value AS reading, lower_fence, upper_fence FROM judged WHERE is_outlier
"""

EVENT_METRIC_CORRELATIONS = f"""
WITH {CLEAN_EVENTS}
SELECT column_a AS metric_a, column_b AS metric_b, pair_count, correlation
FROM ({pairwise_correlations_sql("events", combinations(METRICS, 2))})
"""
