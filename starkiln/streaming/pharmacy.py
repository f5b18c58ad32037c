"""Streaming aggregation of pharmacy point-of-sale line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkiln.functions.columns import named
from starkiln.operators.joins import fits_broadcast, lookup_join
from starkiln.operators.merging import merge_table
from starkiln.plans.pharmacy.intake import take_in
from starkiln.plans.pharmacy.sales import (
    AMOUNTS,
    MasterData,
    period_columns,
    sales_totals,
)
from starkiln.sources.layers import Draft, Layer
from starkiln.sources.tables import StreamSource
from starkiln.streaming.updates import start_incremental_updates

MONTHLY_TOTALS = "monthly_totals"

_GRAIN = ("id_sucursal", "tipo", "anio", "mes")


def stream_monthly_totals(
    source: StreamSource,
    master_data: MasterData,
    layer: Layer,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain unit and amount totals by branch, product type and month. Each line is counted once, however late."""
    product_types_df = master_data.products.select("id_producto", "tipo")
    can_broadcast = fits_broadcast(product_types_df)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        def merge_sales(sales_df: DataFrame) -> None:
            enriched_df = lookup_join(
                sales_df, product_types_df, ["id_producto"], small=can_broadcast
            ).withColumns(period_columns("vendido_en"))
            merge_table(
                draft,
                MONTHLY_TOTALS,
                enriched_df.selectExpr(*_GRAIN, "1L AS line_count", *AMOUNTS),
                _aggregate_totals,
            )

        take_in(draft, batch_df, master_data, merge_sales)

    return start_incremental_updates(source, layer, process_batch, every)


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_GRAIN).agg(
        F.sum("line_count").alias("line_count"), *named(sales_totals())
    )
