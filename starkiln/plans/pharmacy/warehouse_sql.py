"""The pharmacy warehouse in DuckDB SQL."""

from starkiln.plans.pharmacy.sales_sql import SALES, TOTALS

PHARMACY_DIM_DATE = (
    f"WITH {SALES} SELECT DISTINCT id_fecha, fecha, mes, trimestre, anio FROM sales"
)

PHARMACY_STAR_LOAD = f"WITH {SALES} SELECT id_producto, id_fecha, fecha, id_sucursal, {TOTALS} FROM sales GROUP BY ALL"

PHARMACY_STAR_JOIN = f"""
WITH {SALES}
SELECT id_producto, fecha, id_sucursal, nombre_producto, tipo, laboratorio, nombre_sucursal, ciudad, provincia,
    mes, trimestre, anio, {TOTALS}
FROM sales GROUP BY ALL
"""

# Normalization neither drops nor duplicates rows, so the result matches the star schema join.
PHARMACY_SNOWFLAKE_LOAD = PHARMACY_STAR_JOIN

PHARMACY_FACT_UPSERT = f"""
WITH {SALES}
SELECT id_producto, fecha, id_sucursal, {TOTALS}, CASE
    WHEN max(recibido_en) < TIMESTAMP '2024-07-01' THEN 'unchanged'
    WHEN min(recibido_en) < TIMESTAMP '2024-07-01' THEN 'updated'
    ELSE 'inserted'
END AS merge_action
FROM sales GROUP BY id_producto, fecha, id_sucursal
"""
