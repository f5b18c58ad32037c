"""DuckDB SQL for the shape reports."""

_FILLED_CTE = """
WITH filled AS (
    SELECT coalesce(figura, 'Sin figura') AS figura, coalesce(color, 'Sin color') AS color,
        CASE WHEN isfinite(tamano_cm) THEN tamano_cm END AS tamano_cm
    FROM shape_records
)"""

SHAPES_COLOR_REPORT = f"""{_FILLED_CTE}
SELECT color, count(*) AS shapes, count(*) FILTER (figura = 'Sin figura') AS unnamed_shapes,
    count(*) FILTER (tamano_cm > 90) AS large_shapes, avg(tamano_cm) AS mean_tamano_cm
FROM filled GROUP BY color
"""

SHAPES_LARGE_FIGURES = f"{_FILLED_CTE} SELECT * FROM filled WHERE tamano_cm > 90"

SHAPES_NULL_COUNTS = f"""{_FILLED_CTE}
SELECT 'figura' AS column_name, count(*) - count(figura) AS nulls_before, 0::BIGINT AS nulls_after FROM shape_records
UNION ALL SELECT 'color', count(*) - count(color), 0 FROM shape_records
UNION ALL SELECT 'tamano_cm', count(*), count(*) FROM filled WHERE tamano_cm IS NULL
"""
