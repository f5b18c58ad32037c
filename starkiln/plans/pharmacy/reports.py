"""Units and amounts sold by branch, product, class and location, per month, quarter and year.

Each report first aggregates sales to its finest grain. Partial aggregation before the shuffle reduces skew from
high-volume branches and products, and all coarser levels are rolled up from the much smaller result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.columns import named
from starkiln.operators.joins import lookup_join
from starkiln.operators.rollups import GroupingSets, aggregate_grouping_sets
from starkiln.operators.sketches import distinct_estimate_sql, distinct_sketch_sql
from starkiln.plans.pharmacy.sales import (
    AMOUNTS,
    BRANCH_TEXT_COLUMNS,
    BRANCHES,
    PRODUCTS,
    SALES_LINES,
    read_sales,
    sales_totals,
)
from starkiln.plans.pharmacy.warehouse import (
    BRANCH_DIMENSION,
    FACT,
    PRODUCT_DIMENSION,
    read_denormalized,
)
from starkiln.sources.layers import Snapshot

BREAKDOWNS = ("branch", "product", "class", "place")

_MONTH_COLUMNS = ("anio", "trimestre", "mes")


def period_levels(*keys: str) -> GroupingSets:
    """Return the month, quarter and year grouping sets for the given keys."""
    return {
        "month": (*keys, *_MONTH_COLUMNS),
        "quarter": (*keys, "anio", "trimestre"),
        "year": (*keys, "anio"),
    }


_BRANCH_LEVELS = {
    **period_levels("id_sucursal"),
    "branch": ("id_sucursal",),
    "chain": (),
}
_PLACE_LEVELS = {
    "city": ("provincia", "ciudad", "anio", "mes"),
    "province": ("provincia", "anio", "mes"),
    "chain": ("anio", "mes"),
}


def monthly_totals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum units and amount by ``keys`` and month. ``sales`` may be sales lines or daily facts, with period columns."""
    return sales.groupBy(*keys, *_MONTH_COLUMNS).agg(*named(sales_totals()))


def branch_totals(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute monthly, quarterly, yearly and all-time totals per branch, plus a chain-wide grand total."""
    totals = aggregate_grouping_sets(
        monthly_totals(sales, ["id_sucursal"]), _BRANCH_LEVELS, sales_totals()
    )
    with_names = lookup_join(
        totals, branches.select("id_sucursal", "nombre_sucursal"), ["id_sucursal"]
    )
    return with_names.select(
        "total_level", "id_sucursal", "nombre_sucursal", *_MONTH_COLUMNS, *AMOUNTS
    )


def product_totals(sales: DataFrame) -> DataFrame:
    """Compute each product's chain-wide totals by period, with the exact number of branches that sold it."""
    # Skip monthly pre-aggregation: few sales share a product, branch and month, so it would only add a shuffle.
    by_branch = aggregate_grouping_sets(
        sales, period_levels("id_producto", "id_sucursal"), sales_totals()
    )
    aggregations = {**sales_totals(), "branch_count": F.count("*")}
    return by_branch.groupBy("total_level", "id_producto", *_MONTH_COLUMNS).agg(
        *named(aggregations)
    )


def class_totals(
    sales: DataFrame, products: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Compute totals by laboratory and by product type, per branch and period.

    If given, ``keys_from`` is used to detect hot product keys for the join.
    """
    with_class = lookup_join(
        sales,
        products.select("id_producto", "laboratorio", "tipo"),
        ["id_producto"],
        keys_from=keys_from,
    )
    by_class = monthly_totals(
        with_class, ["laboratorio", "tipo", "id_sucursal"]
    ).unpivot(
        ["id_sucursal", *_MONTH_COLUMNS, *AMOUNTS],
        ["laboratorio", "tipo"],
        "class_kind",
        "class_name",
    )
    keys = ("class_kind", "class_name", "id_sucursal")
    totals = aggregate_grouping_sets(by_class, period_levels(*keys), sales_totals())
    return totals.select(*keys, "total_level", *_MONTH_COLUMNS, *AMOUNTS)


def place_totals(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute monthly totals by city, by province and for the whole chain."""
    locations = branches.select("id_sucursal", "provincia", "ciudad")
    by_branch = lookup_join(
        monthly_totals(sales, ["id_sucursal"]), locations, ["id_sucursal"]
    )
    return aggregate_grouping_sets(by_branch, _PLACE_LEVELS, sales_totals())


def estimate_distinct_customers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers per branch and period.

    Distinct counts are not additive, so coarser levels are computed by merging monthly sketches.
    """
    monthly_sketches = sales.groupBy("id_sucursal", *_MONTH_COLUMNS).agg(
        F.count("*").alias("line_count"),
        F.expr(distinct_sketch_sql("id_cliente")).alias("customers"),
    )
    aggregations = {
        "line_count": F.sum("line_count"),
        "customer_estimate": F.expr(distinct_estimate_sql("customers")),
    }
    return aggregate_grouping_sets(monthly_sketches, _BRANCH_LEVELS, aggregations)


def warehouse_totals(warehouse: Snapshot, breakdown: str) -> DataFrame:
    """Build the report for one of :data:`BREAKDOWNS` from the daily fact table of a star or snowflake schema."""
    facts = read_denormalized(
        warehouse, FACT, ["id_producto", "id_sucursal", *_MONTH_COLUMNS, *AMOUNTS]
    )
    if breakdown == "product":
        return product_totals(facts)
    if breakdown == "class":
        products = read_denormalized(
            warehouse, PRODUCT_DIMENSION, ["id_producto", "laboratorio", "tipo"]
        )
        return class_totals(facts, products, warehouse[FACT])
    branches = read_denormalized(
        warehouse, BRANCH_DIMENSION, ["id_sucursal", *BRANCH_TEXT_COLUMNS]
    )
    return {"branch": branch_totals, "place": place_totals}[breakdown](facts, branches)


def pharmacy_branch_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and amount per branch by month, quarter and year, rolled up to the whole chain."""
    return branch_totals(read_sales(spark, data_dir), BRANCHES.read(spark, data_dir))


def pharmacy_consolidated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales across all branches by month, quarter and year."""
    return product_totals(read_sales(spark, data_dir))


def pharmacy_product_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, quarterly and yearly sales per branch, by laboratory and by product type."""
    return class_totals(
        read_sales(spark, data_dir),
        PRODUCTS.read(spark, data_dir),
        SALES_LINES.read(spark, data_dir),
    )


def pharmacy_geography_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales rolled up from city to province to the whole chain."""
    return place_totals(read_sales(spark, data_dir), BRANCHES.read(spark, data_dir))


def pharmacy_approx_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per branch by month, quarter and year, rolled up to the whole chain."""
    return estimate_distinct_customers(read_sales(spark, data_dir))
