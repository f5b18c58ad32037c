"""Product catalogue upserts and history in DuckDB SQL."""

from starkiln.plans.pharmacy.sales_sql import SALES, TOTALS

_STATES = """
changes AS (
    SELECT * EXCLUDE (id_cambio) FROM pharmacy_product_changes
    QUALIFY row_number() OVER (PARTITION BY id_producto, vigente_desde ORDER BY id_cambio DESC) = 1
),
states AS (
    SELECT *, [nombre_producto, laboratorio, tipo] AS texts FROM (FROM changes UNION ALL BY NAME FROM pharmacy_products)
)"""
_BY_PRODUCT = (
    "WINDOW product AS (PARTITION BY id_producto ORDER BY vigente_desde NULLS FIRST)"
)

PHARMACY_PRODUCT_UPSERT = f"""
WITH {_STATES}
SELECT id_producto, nombre_producto, laboratorio, tipo, vigente_desde, CASE
    WHEN first_value(vigente_desde) OVER product IS NOT NULL THEN 'inserted'
    WHEN first_value(texts) OVER product IS DISTINCT FROM texts THEN 'updated'
    ELSE 'unchanged'
END AS merge_action
FROM states {_BY_PRODUCT} QUALIFY lead(id_producto) OVER product IS NULL
"""

PHARMACY_PRODUCT_HISTORY = f"""
WITH {_STATES}
SELECT id_producto, row_number() OVER product AS version_no, nombre_producto, laboratorio, tipo,
    vigente_desde AS valid_from, lead(vigente_desde) OVER product AS valid_to, valid_to IS NULL AS is_current
FROM (FROM states {_BY_PRODUCT} QUALIFY lag(texts) OVER product IS DISTINCT FROM texts)
{_BY_PRODUCT}
"""

PHARMACY_SALES_BY_HISTORIC_CLASS = f"""
WITH {SALES}, {_STATES}
SELECT CASE WHEN changes.id_producto IS NULL THEN sales.laboratorio ELSE changes.laboratorio END AS laboratorio,
    CASE WHEN changes.id_producto IS NULL THEN sales.tipo ELSE changes.tipo END AS tipo,
    anio, trimestre, count(*) AS line_count, {TOTALS}
FROM sales ASOF LEFT JOIN changes ON sales.id_producto = changes.id_producto AND vendido_en >= vigente_desde
GROUP BY 1, 2, 3, 4
"""
