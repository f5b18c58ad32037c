"""The pharmacy warehouse: daily sales per product and branch, in a star or snowflake schema.

Both schemas share the fact table and date dimension, so incremental batches are merged into either in the same way.
The fact table is partitioned by sale month. A merge re-aggregates only the keys in the batch and rewrites only the
partitions in which an existing row changes.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.columns import named
from starkiln.functions.dates import date_key, year_month
from starkiln.operators.dimensions import extract_parent_table
from starkiln.operators.merging import merge_by_key, merge_table
from starkiln.operators.relationships import (
    Relationship,
    require_one_parent,
    require_unique_keys,
    join_dimensions,
)
from starkiln.plans.pharmacy.intake import SALE_MONTH, take_in
from starkiln.plans.pharmacy.sales import (
    AMOUNTS,
    BRANCHES,
    PRODUCTS,
    SALES_LINES,
    MasterData,
    accepted,
    period_columns,
    read_validated_lines,
    sales_totals,
)
from starkiln.session import run_concurrently
from starkiln.sources.layers import Draft, Layer, Snapshot
from starkiln.sources.scratch import create_scratch_dir

FACT = "hecho_venta"
DATE_DIMENSION = "dim_fecha"
PRODUCT_DIMENSION = "dim_producto"
BRANCH_DIMENSION = "dim_sucursal"

STAR = (
    Relationship(FACT, "id_producto", PRODUCT_DIMENSION),
    Relationship(FACT, "id_fecha", DATE_DIMENSION),
    Relationship(FACT, "id_sucursal", BRANCH_DIMENSION),
)
PRODUCT_HIERARCHY = (
    Relationship(PRODUCT_DIMENSION, "id_tipo", "dim_tipo"),
    Relationship(PRODUCT_DIMENSION, "id_laboratorio", "dim_laboratorio"),
)
BRANCH_HIERARCHY = (
    Relationship(BRANCH_DIMENSION, "id_ciudad", "dim_ciudad"),
    Relationship("dim_ciudad", "id_provincia", "dim_provincia"),
)
SNOWFLAKE = (*STAR, *PRODUCT_HIERARCHY, *BRANCH_HIERARCHY)

_GRAIN = tuple(rel.key for rel in STAR)
_TEXT_COLUMNS = (
    "nombre_producto",
    "tipo",
    "laboratorio",
    "nombre_sucursal",
    "ciudad",
    "provincia",
)
_WIDE_COLUMNS = (
    "id_producto",
    "fecha",
    "id_sucursal",
    *_TEXT_COLUMNS,
    "mes",
    "trimestre",
    "anio",
    *AMOUNTS,
)


def pharmacy_layer(spark: SparkSession, folder: str | None = None) -> Layer:
    """Return the warehouse layer at ``folder``, defaulting to a temporary directory."""
    return Layer(
        spark, folder or create_scratch_dir(spark, "pharmacy"), "pharmacy-load"
    )


def date_dimension(sales: DataFrame) -> DataFrame:
    """Build the date dimension from distinct sale dates. Facts can derive its yyyyMMdd key without a join."""
    dates = sales.select(F.col("vendido_en").cast("date").alias("fecha")).distinct()
    return dates.select(
        date_key("fecha").alias("id_fecha"), "fecha", *named(period_columns("fecha"))
    )


def normalize_products(products: DataFrame) -> dict[str, DataFrame]:
    """Normalize products into product, type and laboratory tables linked by surrogate keys."""
    products, types = extract_parent_table(products, "id_tipo", ["tipo"])
    products, laboratories = extract_parent_table(
        products, "id_laboratorio", ["laboratorio"]
    )
    return {
        PRODUCT_DIMENSION: products,
        "dim_tipo": types,
        "dim_laboratorio": laboratories,
    }


def normalize_branches(branches: DataFrame) -> dict[str, DataFrame]:
    """Normalize branches into branch, city and province tables. A city's natural key is its name and province."""
    branches, cities = extract_parent_table(
        branches, "id_ciudad", ["ciudad", "provincia"]
    )
    cities, provinces = extract_parent_table(cities, "id_provincia", ["provincia"])
    return {
        BRANCH_DIMENSION: branches,
        "dim_ciudad": cities,
        "dim_provincia": provinces,
    }


def load_star(lines: DataFrame, master: MasterData, layer: Layer) -> None:
    """Overwrite the warehouse with a star schema. Commit only if all dimension keys are unique and non-null."""
    with layer.update() as draft:
        _run_full_load(
            draft,
            lines,
            master,
            {PRODUCT_DIMENSION: master.products, BRANCH_DIMENSION: master.branches},
        )
        require_unique_keys(draft, STAR)


def load_snowflake(lines: DataFrame, master: MasterData, layer: Layer) -> None:
    """Overwrite the warehouse with a snowflake schema. Commit only if every foreign key has exactly one parent row."""
    with layer.update() as draft:
        _run_full_load(
            draft,
            lines,
            master,
            normalize_products(master.products) | normalize_branches(master.branches),
        )
        checks = (
            partial(check, draft, SNOWFLAKE)
            for check in (require_unique_keys, require_one_parent)
        )
        run_concurrently(layer.spark, *checks)


def merge_sales_batch(lines: DataFrame, layer: Layer) -> int:
    """Merge a batch of sales lines into an existing warehouse, skipping lines that were already loaded.

    Late-arriving lines are accepted regardless of age. Returns the load number, as recorded in the fact table's
    ``first_load`` and ``last_load`` columns.
    """
    with layer.update() as draft:
        _ingest_lines(
            draft,
            lines,
            MasterData(draft.read(PRODUCT_DIMENSION), draft.read(BRANCH_DIMENSION)),
        )
    return draft.notes["loads"]


def read_denormalized(
    warehouse: Snapshot, table: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from a table joined to its parent dimensions, in either a star or snowflake schema."""
    return join_dimensions(
        warehouse, table, [rel for rel in SNOWFLAKE if rel.parent in warehouse], columns
    )


def _run_full_load(
    draft: Draft,
    lines: DataFrame,
    master: MasterData,
    dimensions: Mapping[str, DataFrame],
) -> None:
    draft.start_over()
    run_concurrently(
        lines.sparkSession,
        partial(_ingest_lines, draft, lines, master),
        partial(draft.replace_all, dimensions),
    )


def _ingest_lines(draft: Draft, lines: DataFrame, master: MasterData) -> None:
    load_id = draft.notes["loads"] = draft.notes.get("loads", 0) + 1

    def merge_facts(sales: DataFrame) -> None:
        with_date_keys = sales.withColumns(
            {"id_fecha": date_key("vendido_en"), SALE_MONTH: year_month("vendido_en")}
        )
        facts = with_date_keys.selectExpr(
            *_GRAIN,
            SALE_MONTH,
            *AMOUNTS,
            f"{load_id} AS first_load",
            f"{load_id} AS last_load",
        )
        merge_by_key(draft, FACT, facts, _GRAIN, SALE_MONTH, _daily_totals)

    def merge_dates(sales: DataFrame) -> None:
        merge_table(
            draft, DATE_DIMENSION, date_dimension(sales), lambda dates: dates.distinct()
        )

    take_in(draft, lines, master, merge_facts, merge_dates)


def _daily_totals(facts: DataFrame) -> DataFrame:
    audit_columns = {"first_load": F.min("first_load"), "last_load": F.max("last_load")}
    return facts.groupBy(*_GRAIN, SALE_MONTH).agg(
        *named(sales_totals() | audit_columns)
    )


def _round_trip_dimension(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    chain: Sequence[Relationship],
    columns: Sequence[str],
) -> DataFrame:
    """Write a normalized dimension and read it back joined to its parent tables."""
    with pharmacy_layer(spark).update() as draft:
        draft.replace_all(tables)
        require_unique_keys(draft, chain)
    return read_denormalized(draft, chain[0].child, columns)


def _load_warehouse_snapshot(
    spark: SparkSession,
    data_dir: str,
    load: Callable[[DataFrame, MasterData, Layer], None],
) -> Snapshot:
    layer = pharmacy_layer(spark)
    load(SALES_LINES.read(spark, data_dir), MasterData.read(spark, data_dir), layer)
    return layer.current()


def pharmacy_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return its fact table with both the date key and the date."""
    columns = ("id_producto", "id_fecha", "fecha", "id_sucursal", *AMOUNTS)
    return read_denormalized(
        _load_warehouse_snapshot(spark, data_dir, load_star), FACT, columns
    )


def pharmacy_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return the fact table joined to its three denormalized dimensions."""
    return read_denormalized(
        _load_warehouse_snapshot(spark, data_dir, load_star), FACT, _WIDE_COLUMNS
    )


def pharmacy_snowflake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snowflake schema and return the fact table joined to its normalized dimensions."""
    return read_denormalized(
        _load_warehouse_snapshot(spark, data_dir, load_snowflake), FACT, _WIDE_COLUMNS
    )


def pharmacy_fact_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Load lines received before ``cutoff``, upsert the rest, and return each fact row with its merge action."""
    lines = SALES_LINES.read(spark, data_dir)
    layer = pharmacy_layer(spark)
    is_before_cutoff = F.col("recibido_en") < F.lit(cutoff).cast("timestamp_ntz")
    load_star(lines.filter(is_before_cutoff), MasterData.read(spark, data_dir), layer)
    load_id = merge_sales_batch(lines.filter(~is_before_cutoff), layer)
    columns = ("id_producto", "fecha", "id_sucursal", *AMOUNTS)
    action = f"CASE {load_id} WHEN first_load THEN 'inserted' WHEN last_load THEN 'updated' ELSE 'unchanged' END"
    facts = read_denormalized(
        layer.current(), FACT, (*columns, "first_load", "last_load")
    )
    return facts.selectExpr(*columns, f"{action} AS merge_action")


def pharmacy_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sale dates with their month, quarter and year."""
    return date_dimension(accepted(read_validated_lines(spark, data_dir)))


def pharmacy_normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized product hierarchy and return each product joined to its type and laboratory."""
    columns = (
        "id_producto",
        "nombre_producto",
        "id_tipo",
        "tipo",
        "id_laboratorio",
        "laboratorio",
    )
    return _round_trip_dimension(
        spark,
        normalize_products(PRODUCTS.read(spark, data_dir)),
        PRODUCT_HIERARCHY,
        columns,
    )


def pharmacy_normalize_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized branch hierarchy and return each branch joined to its city and province."""
    columns = (
        "id_sucursal",
        "nombre_sucursal",
        "id_ciudad",
        "ciudad",
        "id_provincia",
        "provincia",
    )
    return _round_trip_dimension(
        spark,
        normalize_branches(BRANCHES.read(spark, data_dir)),
        BRANCH_HIERARCHY,
        columns,
    )
