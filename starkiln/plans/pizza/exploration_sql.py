"""DuckDB SQL for the exploratory analysis of the POS export."""

from itertools import product

from starkiln.operators.correlation_sql import pairwise_correlations_sql
from starkiln.operators.outliers_sql import iqr_outlier_ctes
from starkiln.plans.pizza.export import PIZZA_LINES
from starkiln.plans.pizza.export_sql import VALIDATED_LINES_CTE

_COLUMN_TYPES = dict(column.split() for column in PIZZA_LINES.schema.split(","))
_COLUMNS = ", ".join(_COLUMN_TYPES)
_LINES_CTE = f"WITH {VALIDATED_LINES_CTE}"
_TOTAL_PRICE_OUTLIERS_CTE = f"{_LINES_CTE}, {iqr_outlier_ctes('raw', ['total_price'])}"
_PRICE_OUTLIERS_CTE = (
    f"{_LINES_CTE}, {iqr_outlier_ctes('raw', ['total_price', 'unit_price'])}"
)

_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT {position} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
    count({name}) AS non_null_count, count(*) FILTER ({name} IS NULL) AS null_count FROM raw"""
    for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), start=1)
)

PIZZA_COLUMN_PROFILE = f"{_LINES_CTE} {_PROFILE}"

PIZZA_PREVIEW = f"""{_LINES_CTE}
SELECT (row_number() OVER (ORDER BY pizza_id))::INT AS row_no, * FROM raw QUALIFY row_no <= 5
"""

PIZZA_DESCRIBE = f"""{_LINES_CTE}, {iqr_outlier_ctes("raw", [name for name, data_type in _COLUMN_TYPES.items() if data_type != "string"])}
SELECT name AS column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, q1, median, q3, max(value) AS max_value
FROM judged GROUP BY ALL
"""

PIZZA_DUPLICATE_ROWS = f"{_LINES_CTE} SELECT *, count(*) - 1 AS extra_copies FROM raw GROUP BY ALL HAVING count(*) > 1"

PIZZA_SIZE_COUNTS = f"""{_LINES_CTE}
SELECT stage, pizza_size, count(*) AS line_count,
    (row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, pizza_size))::INT AS size_rank
FROM (SELECT 'raw' AS stage, pizza_size FROM lines UNION ALL SELECT 'recoded', size_name FROM lines)
WHERE pizza_size IS NOT NULL GROUP BY stage, pizza_size
"""

PIZZA_PRICE_BY_SIZE = f"""{_LINES_CTE}
SELECT size_name AS pizza_size, count(unit_price) AS priced_lines, avg(unit_price) AS mean_unit_price
FROM lines WHERE size_name IS NOT NULL GROUP BY size_name
"""

PIZZA_DEMAND_BY_HOUR = f"""{_LINES_CTE}
SELECT dayname(order_datetime) AS weekday, hour(order_datetime)::INT AS hour, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS pizzas, sum(total_price) AS revenue
FROM repaired GROUP BY 1, 2
"""

PIZZA_PRICE_BOXPLOTS = f"""{_PRICE_OUTLIERS_CTE}
SELECT name AS column_name, q1, median, q3,
    least(q1, min(value) FILTER (value >= lower_fence)) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= upper_fence)) AS whisker_high,
    count(*) FILTER (is_outlier) AS outlier_count
FROM judged GROUP BY name, q1, median, q3
"""

PIZZA_PRICE_HISTOGRAM = f"""{_LINES_CTE},
extent AS (
    SELECT least_price - margin AS lo, greatest_price + margin AS hi
    FROM (
        SELECT min(total_price) AS least_price, max(total_price) AS greatest_price,
            CASE WHEN least_price = greatest_price THEN 0.5 ELSE 0 END AS margin
        FROM raw HAVING count(total_price) > 0
    )
),
bins AS (
    SELECT bin_no::INT AS bin_no, lo + (bin_no - 1) * ((hi - lo) / 30) AS lower_edge,
        CASE bin_no WHEN 30 THEN hi ELSE lo + bin_no * ((hi - lo) / 30) END AS upper_edge
    FROM (SELECT *, unnest(range(1, 31)) AS bin_no FROM extent)
)
SELECT bins.*, count(total_price) AS line_count
FROM bins LEFT JOIN raw ON total_price >= lower_edge AND (total_price < upper_edge OR bin_no = 30)
GROUP BY ALL
"""

PIZZA_PRICE_OUTLIERS = (
    f"{_TOTAL_PRICE_OUTLIERS_CTE} SELECT {_COLUMNS} FROM judged WHERE is_outlier"
)

PIZZA_TOP_OUTLIERS = f"""{_TOTAL_PRICE_OUTLIERS_CTE}
SELECT (row_number() OVER (ORDER BY total_price DESC, pizza_id))::INT AS price_rank, {_COLUMNS}
FROM judged WHERE is_outlier QUALIFY price_rank <= 5
"""

PIZZA_PRICIEST_LINE = f"{_LINES_CTE} SELECT * FROM raw ORDER BY unit_price DESC NULLS LAST, pizza_id LIMIT 1"

PIZZA_OUTLIERS_BY_QUANTITY = f"""{_TOTAL_PRICE_OUTLIERS_CTE}
SELECT quantity, count(*) AS line_count, count(*) FILTER (is_outlier) AS outlier_count,
    avg(is_outlier::INT) AS outlier_share, avg(total_price) AS mean_total_price
FROM judged WHERE total_price IS NOT NULL GROUP BY quantity
"""

PIZZA_PRICE_CORRELATIONS = f"{_LINES_CTE} {pairwise_correlations_sql('raw', product(['quantity', 'unit_price', 'total_price'], repeat=2))}"

PIZZA_PRICE_REGRESSION = f"""{_LINES_CTE},
points AS (SELECT quantity AS a, unit_price AS b, total_price AS y FROM raw WHERE a + b + y IS NOT NULL),
fit AS (
    SELECT var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2 AS determinant,
        (covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b)) / determinant AS slope_a,
        (covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b)) / determinant AS slope_b,
        avg(y) - slope_a * avg(a) - slope_b * avg(b) AS level
    FROM points HAVING determinant > 1e-12 * var_pop(a) * var_pop(b)
)
SELECT count(*) AS line_count, max(level) AS intercept, max(slope_a) AS quantity_coefficient,
    max(slope_b) AS unit_price_coefficient, sqrt(avg((y - level - slope_a * a - slope_b * b) ** 2)) AS rmse,
    CASE WHEN min(y) < max(y) THEN 1 - rmse ** 2 / var_pop(y) END AS r_squared
FROM points LEFT JOIN fit ON true
"""

PIZZA_EDA_REPORT = f"""{_PRICE_OUTLIERS_CTE}
SELECT 'overview' AS section, unnest(['rows', 'columns', 'duplicate_rows']) AS item,
    unnest([count(*), {len(_COLUMN_TYPES)}, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw))])::DOUBLE AS figure
FROM raw
UNION ALL
SELECT 'nulls', column_name, null_count FROM ({_PROFILE})
UNION ALL
SELECT name, unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max', 'outliers']), unnest([
    count(value), avg(value), stddev_samp(value), min(value), q1, median, q3, max(value), count(*) FILTER (is_outlier)
])
FROM judged GROUP BY name, q1, median, q3
UNION ALL
SELECT 'correlation', column_a, correlation
FROM ({pairwise_correlations_sql("raw", [("quantity", "total_price"), ("unit_price", "total_price")])})
UNION ALL
SELECT unnest(['size_rows', 'size_mean_price']), size_name, unnest([count(*), avg(unit_price)])
FROM lines WHERE size_name IS NOT NULL GROUP BY size_name
"""
