"""The silver layer in DuckDB SQL."""

from starkiln.operators.outliers_sql import iqr_outlier_ctes
from starkiln.plans.logistics.bronze_sql import PARSED_LINES
from starkiln.plans.logistics.schema import (
    CATEGORIES,
    EVENT_COLUMNS,
    HEADER_NAMES,
    METRICS,
)

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"
_CLEANED = ",\n        ".join(
    [
        f"regexp_replace({name}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS {name}"
        for name in CATEGORIES
    ]
    + [
        f"CASE WHEN isfinite({name}::DOUBLE) THEN {name} END AS {name}"
        for name in METRICS
    ]
)


def cleaning_ctes(bronze_table: str, prefix: str = "") -> str:
    """Build the ``typed`` (type-converted) and ``events`` (deduplicated) CTEs over a bronze table."""
    return f"""
{prefix}typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '[0-9]{{4}}(-[0-9]{{2}}){{2}} ([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}')
            AND event_time >= '0001' THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS event_time,
        logistics_delay IS DISTINCT FROM 0 AS logistics_delay,
        {_CLEANED}
    )
    FROM {bronze_table}
),
{prefix}events AS (
    SELECT *, NOT logistics_delay AND coalesce(logistics_delay_reason, '') <> '' AS dq_delay_reason_mismatch
    FROM {prefix}typed
    QUALIFY row_number() OVER (PARTITION BY asset_id, event_time ORDER BY ingested_at, row_id) = 1
)"""


CLEAN_EVENTS = cleaning_ctes("shipment_events")
METRIC_OUTLIER_CTES = f"{CLEAN_EVENTS}, {iqr_outlier_ctes('events', METRICS)}"

SILVER_CONVERT_TYPES = f"WITH {CLEAN_EVENTS} SELECT * FROM typed"

SILVER_DEDUPLICATE = (
    f"WITH {CLEAN_EVENTS} SELECT * EXCLUDE (dq_delay_reason_mismatch) FROM events"
)

SILVER_CLEAN = f"""
WITH {METRIC_OUTLIER_CTES},
flags AS (
    SELECT row_id, {", ".join(f"bool_or(is_outlier AND name = '{name}') AS dq_outlier_{name}" for name in METRICS)}
    FROM judged GROUP BY row_id
)
SELECT * FROM events JOIN flags USING (row_id)
"""


def _quality_checks() -> dict[str, str]:
    checks = {
        "duplicates_removed": "typed ANTI JOIN events USING (row_id)",
        "delay_reason_rule_mismatches": "events WHERE dq_delay_reason_mismatch",
        "timestamp_unparseable": "events WHERE event_time IS NULL",
    }
    for name in METRICS:
        checks[f"nulls_{HEADER_NAMES[name]}"] = f"events WHERE {name} IS NULL"
        checks[f"outliers_{HEADER_NAMES[name]}"] = (
            f"judged WHERE is_outlier AND name = '{name}'"
        )
    return checks | {
        f"nulls_{HEADER_NAMES[name]}": f"events WHERE {name} IS NULL"
        for name in CATEGORIES
    }


SILVER_QUALITY_REPORT = f"WITH {METRIC_OUTLIER_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT {check_no} AS check_no, '{check_name}' AS check_name, count(*) AS check_count FROM {from_clause}"
    for check_no, (check_name, from_clause) in enumerate(
        _quality_checks().items(), start=1
    )
)

# ``merged`` combines the stored ``events`` with incoming events whose keys are not yet stored.
MERGED_EVENTS = f"""{CLEAN_EVENTS}, {PARSED_LINES}, {cleaning_ctes("bronze", "new_")},
merged AS (
    FROM (SELECT *, false AS is_new FROM events UNION ALL BY NAME SELECT *, true AS is_new FROM new_events)
    QUALIFY row_number() OVER (PARTITION BY asset_id, event_time ORDER BY is_new) = 1
)"""

SILVER_INCREMENTAL_MERGE = f"""
WITH {MERGED_EVENTS} SELECT {", ".join(EVENT_COLUMNS)}, source_file, dq_delay_reason_mismatch, is_new FROM merged
"""
