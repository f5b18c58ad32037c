"""Sales line validation in DuckDB SQL."""

from starkiln.plans.pharmacy.sales import BRANCH_TEXT_COLUMNS, PRODUCT_TEXT_COLUMNS

# ``sales`` contains the valid, deduplicated lines with their product, branch and period columns.
SALES = """
lines AS (SELECT DISTINCT * FROM pharmacy_sales),
sales AS (
    SELECT *, vendido_en::DATE AS fecha, strftime(vendido_en, '%Y%m%d')::INT AS id_fecha,
        month(vendido_en)::INT AS mes, quarter(vendido_en)::INT AS trimestre, year(vendido_en)::INT AS anio
    FROM lines JOIN pharmacy_products USING (id_producto) JOIN pharmacy_branches USING (id_sucursal)
    WHERE vendido_en IS NOT NULL
)"""
TOTALS = "sum(unidades)::BIGINT AS unidades, sum(monto_vendido)::DECIMAL(28, 2) AS monto_vendido"

_UNKNOWN_PRODUCT = "id_producto IS NOT NULL AND id_producto NOT IN (SELECT id_producto FROM pharmacy_products)"
_UNKNOWN_BRANCH = "id_sucursal IS NOT NULL AND id_sucursal NOT IN (SELECT id_sucursal FROM pharmacy_branches)"

PHARMACY_REJECTED_LINES = f"""
WITH {SALES}
SELECT *, CASE
    WHEN vendido_en IS NULL THEN 'missing_time'
    WHEN id_producto IS NULL THEN 'missing_product'
    WHEN {_UNKNOWN_PRODUCT} THEN 'unknown_product'
    WHEN id_sucursal IS NULL THEN 'missing_branch'
    ELSE 'unknown_branch'
END AS reason
FROM lines ANTI JOIN sales USING (id_venta)
"""

_TOO_LONG = "\nUNION ALL ".join(
    f"SELECT '{table}', '{column}', 'too_long', count(*) FROM {table} WHERE length({column}) > 50"
    for table, columns in (
        ("pharmacy_products", PRODUCT_TEXT_COLUMNS),
        ("pharmacy_branches", BRANCH_TEXT_COLUMNS),
    )
    for column in columns
)

PHARMACY_CONSTRAINT_AUDIT = f"""
WITH {SALES}
SELECT 'pharmacy_sales' AS table_name, 'id_venta' AS column_name, 'repeated' AS rule_name,
    count(*) - count(DISTINCT id_venta) AS violations
FROM pharmacy_sales
UNION ALL SELECT 'pharmacy_sales', 'id_producto', 'missing', count(*) FROM lines WHERE id_producto IS NULL
UNION ALL SELECT 'pharmacy_sales', 'id_sucursal', 'missing', count(*) FROM lines WHERE id_sucursal IS NULL
UNION ALL SELECT 'pharmacy_sales', 'vendido_en', 'missing', count(*) FROM lines WHERE vendido_en IS NULL
UNION ALL SELECT 'pharmacy_sales', 'id_producto', 'unknown', count(*) FROM lines WHERE {_UNKNOWN_PRODUCT}
UNION ALL SELECT 'pharmacy_sales', 'id_sucursal', 'unknown', count(*) FROM lines WHERE {_UNKNOWN_BRANCH}
UNION ALL {_TOO_LONG}
"""
