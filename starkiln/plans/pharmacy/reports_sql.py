"""Sales totals in DuckDB SQL, computed directly from the sales lines."""

from starkiln.plans.pharmacy.sales_sql import SALES, TOTALS

_LEVEL = "CASE grouping(trimestre, mes) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' ELSE 'year' END"
_BRANCH_LEVEL = f"CASE grouping(id_sucursal, anio) WHEN 3 THEN 'chain' WHEN 1 THEN 'branch' ELSE {_LEVEL} END"
_BY_BRANCH_LEVEL = (
    "FROM sales GROUP BY ROLLUP (id_sucursal, anio, trimestre, mes) HAVING count(*) > 0"
)

PHARMACY_BRANCH_PERIOD_TOTALS = f"""
WITH {SALES}
SELECT {_BRANCH_LEVEL} AS total_level, id_sucursal,
    CASE grouping(id_sucursal) WHEN 0 THEN max(nombre_sucursal) END AS nombre_sucursal, anio, trimestre, mes, {TOTALS}
{_BY_BRANCH_LEVEL}
"""

# Exact distinct counts used to validate the customer estimates.
EXACT_CUSTOMERS = f"""
WITH {SALES}
SELECT {_BRANCH_LEVEL} AS total_level, id_sucursal, anio, trimestre, mes,
    count(*) AS line_count, count(DISTINCT id_cliente) AS customers
{_BY_BRANCH_LEVEL}
"""

PHARMACY_CONSOLIDATED_PRODUCTS = f"""
WITH {SALES}
SELECT {_LEVEL} AS total_level, id_producto, anio, trimestre, mes, {TOTALS}, count(DISTINCT id_sucursal) AS branch_count
FROM sales GROUP BY id_producto, anio, ROLLUP (trimestre, mes)
"""

PHARMACY_PRODUCT_CLASS_TOTALS = f"""
WITH {SALES}
SELECT class_kind, class_name, id_sucursal, {_LEVEL} AS total_level, anio, trimestre, mes, {TOTALS}
FROM (SELECT *, unnest(['laboratorio', 'tipo']) AS class_kind, unnest([laboratorio, tipo]) AS class_name FROM sales)
GROUP BY class_kind, class_name, id_sucursal, anio, ROLLUP (trimestre, mes)
"""

PHARMACY_GEOGRAPHY_TOTALS = f"""
WITH {SALES}
SELECT CASE grouping(provincia, ciudad) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'chain' END AS total_level,
    provincia, ciudad, anio, mes, {TOTALS}
FROM sales GROUP BY anio, mes, ROLLUP (provincia, ciudad)
"""
