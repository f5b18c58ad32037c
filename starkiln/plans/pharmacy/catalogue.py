"""Product catalogue upserts and history. Each change feed row contains a product's full new state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.columns import named
from starkiln.operators.cleaning import keep_first, require_columns
from starkiln.operators.sequences import as_of, in_even_stretches, build_scd2_versions
from starkiln.plans.pharmacy.sales import (
    AMOUNTS,
    PRODUCT_CHANGES,
    PRODUCT_TEXT_COLUMNS,
    PRODUCTS,
    period_columns,
    read_sales,
    sales_totals,
)
from starkiln.plans.pharmacy.warehouse import PRODUCT_DIMENSION, pharmacy_layer
from starkiln.sources.layers import Layer
from starkiln.sources.scratch import scratch_scope

PRODUCT_HISTORY = "dim_producto_historia"


def build_product_states(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one state per product and ``vigente_desde``, which is null for the initial catalogue rows.

    If several changes to a product share an effective time, only the last one received is kept.
    """
    deduped_changes = keep_first(
        changes, ["id_producto", "vigente_desde"], [F.desc("id_cambio")]
    ).drop("id_cambio")
    return deduped_changes.unionByName(products, allowMissingColumns=True)


def upsert_product_changes(changes: DataFrame, layer: Layer) -> None:
    """Upsert each product's latest state into the star schema's product dimension.

    Each row records its source change, so a stale or duplicate change never overwrites it. The upsert is therefore
    idempotent, and changes can be applied in any order.
    """
    with layer.update() as draft:
        existing = draft.read(PRODUCT_DIMENSION)
        require_columns(existing, PRODUCT_TEXT_COLUMNS, "The stored product dimension")
        latest_first = [F.desc_nulls_last("vigente_desde"), F.desc("id_cambio")]
        states = existing.unionByName(changes, allowMissingColumns=True)
        draft.replace(
            PRODUCT_DIMENSION, keep_first(states, ["id_producto"], latest_first)
        )


@scratch_scope()
def write_history(products: DataFrame, changes: DataFrame, layer: Layer) -> None:
    """Write one SCD Type 2 row per product version, with its validity period. No-op changes create no version."""
    states = in_even_stretches(
        build_product_states(products, changes), ["id_producto"], ["vigente_desde"]
    )
    history = build_scd2_versions(
        states, ["id_producto"], "vigente_desde", PRODUCT_TEXT_COLUMNS
    )
    with layer.update() as draft:
        draft.replace(PRODUCT_HISTORY, history.drop("state_count"))


def totals_by_historic_class(
    sales: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute quarterly totals by each product's laboratory and type as of the time of sale."""
    lines = sales.select("id_venta", "id_producto", "vendido_en", *AMOUNTS)
    class_history = build_product_states(products, changes).selectExpr(
        "id_producto", "vigente_desde AS vendido_en", "laboratorio", "tipo"
    )
    with_class = as_of(
        lines, class_history, ["id_producto"], "vendido_en", "id_venta", "class"
    )
    with_periods = with_class.withColumns(period_columns("vendido_en"))
    by_quarter = with_periods.groupBy(
        "class.laboratorio", "class.tipo", "anio", "trimestre"
    )
    return by_quarter.agg(F.count("*").alias("line_count"), *named(sales_totals()))


def pharmacy_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue, upsert the change feed, and return each product with its merge action."""
    products = PRODUCTS.read(spark, data_dir)
    layer = pharmacy_layer(spark)
    with layer.update() as initial_draft:
        initial_draft.replace(PRODUCT_DIMENSION, products)
    upsert_product_changes(PRODUCT_CHANGES.read(spark, data_dir), layer)
    attributes = F.struct(*PRODUCT_TEXT_COLUMNS)
    previous = initial_draft.read(PRODUCT_DIMENSION).select(
        "id_producto", attributes.alias("old")
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old") == attributes, "unchanged")
        .otherwise("updated")
    )
    merged = layer.read(PRODUCT_DIMENSION).join(previous, "id_producto", "left")
    return merged.select(
        "id_producto",
        *PRODUCT_TEXT_COLUMNS,
        "vigente_desde",
        action.alias("merge_action")
    )


def pharmacy_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 product dimension."""
    layer = pharmacy_layer(spark)
    write_history(
        PRODUCTS.read(spark, data_dir), PRODUCT_CHANGES.read(spark, data_dir), layer
    )
    return layer.read(PRODUCT_HISTORY)


def pharmacy_sales_by_historic_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly sales by product class as of the time of sale."""
    return totals_by_historic_class(
        read_sales(spark, data_dir),
        PRODUCTS.read(spark, data_dir),
        PRODUCT_CHANGES.read(spark, data_dir),
    )
