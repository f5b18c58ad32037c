"""Export the star schema for external tools as six plain Parquet tables at stable paths."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.plans.logistics.gold import DIMENSIONS, FACT, load_gold
from starkiln.plans.logistics.refresh import stopping_after
from starkiln.plans.logistics.schema import SHIPMENT_EVENTS, Warehouse
from starkiln.plans.logistics.silver import write_unflagged_silver
from starkiln.sources.exports import export_layer, exported_path
from starkiln.sources.layers import Snapshot
from starkiln.sources.scratch import materialize, create_small_df


def audit_star_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported tables by path and report their row counts, distinct keys and matching fact rows.

    Rows and fact table references are aggregated per key before the shuffle, so hot keys do not cause skew.
    """
    foreign_keys = {dimension.table: dimension.key for dimension in DIMENSIONS}
    primary_keys = foreign_keys | {FACT: "row_id"}
    tables = {
        table: spark.read.parquet(exported_path(export_dir, table))
        for table in primary_keys
    }
    placeholder_rows = [(table, None, 0, 0) for table in primary_keys]
    stack_args = ", ".join(f"'{table}', {key}" for table, key in foreign_keys.items())
    count_dfs = [
        create_small_df(
            spark, placeholder_rows, "table_name string, key bigint, own int, uses int"
        ),
        *(
            tables[table].selectExpr(f"'{table}'", key, "1", "0")
            for table, key in primary_keys.items()
        ),
        tables[FACT].selectExpr(f"stack({len(foreign_keys)}, {stack_args})", "0", "1"),
    ]
    grouped = reduce(DataFrame.union, count_dfs).groupBy("table_name", "key")
    key_counts = grouped.agg(F.sum("own").alias("own"), F.sum("uses").alias("uses"))
    return key_counts.groupBy("table_name").agg(
        F.sum("own").alias("row_count"),
        F.expr("count_if(own > 0 AND key IS NOT NULL)").alias("distinct_keys"),
        F.when(
            F.col("table_name") != FACT, F.expr("sum(nvl2(key, own * uses, 0))")
        ).alias("joined_rows"),
    )


def gold_handover(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Export the star schema to one directory three times and audit what external readers see after each ``stage``.

    The ``first`` export contains events ingested before ``cutoff``. The ``stopped`` export covers all events but is
    interrupted between table writes. The ``second`` export retries it to completion.
    """
    warehouse = Warehouse.temporary(spark)
    events = SHIPMENT_EVENTS.read(spark, data_dir)
    export_dir = export_dir or f"{warehouse.folder}/star"

    def build_star(raw_events: DataFrame) -> Snapshot:
        write_unflagged_silver(raw_events, warehouse)
        load_gold(warehouse)
        return warehouse.gold.current()

    def audit(stage: str) -> DataFrame:
        return materialize(
            audit_star_export(spark, export_dir).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    export_layer(build_star(events.filter(F.col("ingested_at") < cutoff)), export_dir)
    first_audit = audit("first")
    full_snapshot = build_star(events)
    with stopping_after(DIMENSIONS[0].table) as stop_callback:
        export_layer(full_snapshot, export_dir, stop_callback)
    stopped_audit = audit("stopped")
    export_layer(full_snapshot, export_dir)
    return first_audit.union(stopped_audit).union(audit("second"))
