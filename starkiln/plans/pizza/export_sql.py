"""DuckDB SQL for cleaning the POS export."""

# ``lines`` has finite prices and the full ``size_name``; ``checked`` adds the parsed ``day`` and rejection ``reason``.
VALIDATED_LINES_CTE = """
raw AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
        CASE WHEN isfinite(total_price) THEN total_price END AS total_price
    )
    FROM pizza_lines
),
lines AS (
    SELECT *, CASE pizza_size WHEN 'S' THEN 'Small' WHEN 'M' THEN 'Medium' WHEN 'L' THEN 'Large'
        WHEN 'XL' THEN 'Extra Large' WHEN 'XXL' THEN 'Extra Extra Large' ELSE pizza_size END AS size_name
    FROM raw
),
checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '([0-9]{1,2}[-/]){2}[0-9]{4}') AND NOT ends_with(order_date, '0000')
            THEN try_strptime(replace(order_date, '-', '/'), '%d/%m/%Y')::DATE END AS day,
        CASE
            WHEN order_date IS NULL THEN 'missing_date'
            WHEN day IS NULL THEN 'bad_date'
            WHEN order_time IS NULL THEN 'missing_time'
            WHEN NOT regexp_full_match(order_time, '([01]?[0-9]|2[0-3])(:[0-5][0-9]){2}') THEN 'bad_time'
        END AS reason
    FROM lines
),
repaired AS (
    SELECT * EXCLUDE (size_name, day, reason) REPLACE (day AS order_date, size_name AS pizza_size),
        day + TRY_CAST(order_time AS TIME) AS order_datetime
    FROM checked WHERE reason IS NULL
)"""

PIZZA_CLEAN = f"WITH {VALIDATED_LINES_CTE} SELECT * FROM repaired"

PIZZA_REJECTED_ROWS = f"""
WITH {VALIDATED_LINES_CTE} SELECT pizza_id, order_date, order_time, reason FROM checked WHERE reason IS NOT NULL
"""
