"""Exactly-once ingestion of sales lines into a layer, deduplicating within and across batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starkiln.functions.dates import year_month
from starkiln.operators.joins import filter_new_keys
from starkiln.operators.merging import filter_partitions, count_rows_by_partition
from starkiln.plans.pharmacy.sales import (
    MasterData,
    accepted,
    rejected,
    deduplicate_lines,
)
from starkiln.session import run_concurrently
from starkiln.sources.layers import Draft
from starkiln.sources.scratch import materialize, scratch_scope

QUARANTINE = "rejected_lines"
LEDGER = "loaded_lines"
# The ledger and the fact table are partitioned by sale month, as a yyyyMM integer such as 202403.
SALE_MONTH = "anio_mes"

# The key includes the rejection reason so that a rejected line can be accepted if resent after its product is added.
_LEDGER_KEY = ("id_venta", "reason")


@scratch_scope()
def take_in(
    draft: Draft,
    lines: DataFrame,
    master: MasterData,
    *consumers: Callable[[DataFrame], None]
) -> None:
    """Pass valid lines that have not been ingested yet to each consumer, and quarantine new rejected lines.

    Duplicates cannot be detected after aggregation, so the layer keeps a ledger of line IDs and commits it together
    with the consumers' output. Duplicates share a sale timestamp, so ledger reads are pruned to the batch's months.
    """
    sale_month = year_month("vendido_en").alias(SALE_MONTH)
    # Validate first so that each lookup join samples the raw lines instead of recomputing the deduplication.
    validated_lines = materialize(deduplicate_lines(master.check(lines)))
    if LEDGER in draft:
        ingested_keys = filter_partitions(
            draft.read(LEDGER),
            SALE_MONTH,
            count_rows_by_partition(validated_lines, sale_month),
        )
        validated_lines = materialize(
            filter_new_keys(validated_lines, ingested_keys, _LEDGER_KEY)
        )
    run_concurrently(
        lines.sparkSession,
        partial(
            draft.append,
            LEDGER,
            validated_lines.select(*_LEDGER_KEY, sale_month),
            [SALE_MONTH],
        ),
        partial(draft.append, QUARANTINE, rejected(validated_lines)),
        *(partial(consumer, accepted(validated_lines)) for consumer in consumers),
    )
