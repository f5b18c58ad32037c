"""Pharmacy source tables and sales line validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.columns import first_matching_label
from starkiln.operators.joins import fits_broadcast, lookup_join
from starkiln.operators.profiling import aggregate_to_rows
from starkiln.session import run_concurrently
from starkiln.sources.tables import SourceTable

SALES_LINES = SourceTable(
    "pharmacy_sales",
    "id_venta bigint, id_producto bigint, id_sucursal bigint, id_cliente bigint, vendido_en timestamp_ntz,"
    " unidades int, monto_vendido decimal(18,2), recibido_en timestamp_ntz",
)
PRODUCTS = SourceTable(
    "pharmacy_products",
    "id_producto bigint, nombre_producto string, laboratorio string, tipo string",
)
PRODUCT_CHANGES = SourceTable(
    "pharmacy_product_changes",
    "id_cambio bigint, id_producto bigint, vigente_desde timestamp_ntz, nombre_producto string, laboratorio string,"
    " tipo string",
)
BRANCHES = SourceTable(
    "pharmacy_branches",
    "id_sucursal bigint, nombre_sucursal string, provincia string, ciudad string",
)

AMOUNTS = ("unidades", "monto_vendido")
PRODUCT_TEXT_COLUMNS = ("nombre_producto", "laboratorio", "tipo")
BRANCH_TEXT_COLUMNS = ("nombre_sucursal", "provincia", "ciudad")
# The warehouse model declares text columns as VARCHAR(50). Longer values are reported but never truncated.
MAX_TEXT_LENGTH = 50


@dataclass(frozen=True)
class MasterData:
    """Product and branch master data used to validate sales lines."""

    products: DataFrame
    branches: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "MasterData":
        return cls(PRODUCTS.read(spark, data_dir), BRANCHES.read(spark, data_dir))

    def mark_known(self, lines: DataFrame) -> DataFrame:
        """Add ``known_product`` and ``known_branch`` flags: true if the key is in the master data, otherwise null."""
        flagged = lines
        for lookup, can_broadcast in self._known_keys:
            flagged = lookup_join(
                flagged,
                lookup,
                lookup.columns[:1],
                small=can_broadcast,
                keys_from=lines,
            )
        return flagged

    def check(self, lines: DataFrame) -> DataFrame:
        """Add a ``reason`` column with each line's first rejection reason, or null if the line is valid."""
        reason = first_matching_label(
            {
                "missing_time": F.isnull("vendido_en"),
                "missing_product": F.isnull("id_producto"),
                "unknown_product": F.isnull("known_product"),
                "missing_branch": F.isnull("id_sucursal"),
                "unknown_branch": F.isnull("known_branch"),
            }
        )
        return self.mark_known(lines).select(*lines.columns, reason.alias("reason"))

    @cached_property
    def _known_keys(self) -> list[tuple[DataFrame, bool]]:
        """The product and branch lookup tables, each paired with whether it can be broadcast.

        Cached so that a stream checks their sizes once rather than for every micro-batch.
        """
        tables = (
            self.products.selectExpr("id_producto", "true AS known_product"),
            self.branches.selectExpr("id_sucursal", "true AS known_branch"),
        )
        broadcast_flags = run_concurrently(
            self.products.sparkSession,
            *(partial(fits_broadcast, table) for table in tables),
        )
        return list(zip(tables, broadcast_flags, strict=True))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate sales lines by ``id_venta``.

    Duplicates are identical in every column, so any one can be kept, and most are dropped before the shuffle.
    """
    return lines.dropDuplicates(["id_venta"])


def accepted(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_lines.filter("reason IS NULL").drop("reason")


def rejected(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their rejection reason."""
    return validated_lines.filter("reason IS NOT NULL")


def period_columns(time: str) -> dict[str, Column]:
    """Return month, quarter and year expressions for a date or timestamp column."""
    return {"mes": F.month(time), "trimestre": F.quarter(time), "anio": F.year(time)}


def sales_totals() -> dict[str, Column]:
    """Return exact sum expressions for units and amount, usable on sales lines or pre-aggregated totals."""
    return {
        "unidades": F.sum("unidades"),
        "monto_vendido": F.sum("monto_vendido").cast("decimal(28,2)"),
    }


def read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales lines, including duplicates, and validate them against the product and branch master data."""
    return MasterData.read(spark, data_dir).check(SALES_LINES.read(spark, data_dir))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated sales lines with month, quarter and year columns."""
    return deduplicate_lines(
        accepted(read_validated_lines(spark, data_dir))
    ).withColumns(period_columns("vendido_en"))


def audit_constraints(lines: DataFrame, master: MasterData) -> DataFrame:
    """Count uniqueness, not-null, foreign key and length violations. A row counts under each rule it violates."""
    required_columns = ("id_producto", "id_sucursal", "vendido_en")
    # Duplicates are identical, so adding the validated columns to the grouping key still gives one row per line.
    line_counts = (
        master.mark_known(lines)
        .groupBy("id_venta", *required_columns, "known_product", "known_branch")
        .count()
    )
    line_rules = {
        ("id_venta", "repeated"): "coalesce(sum(count - 1), 0)",
        **{(name, "missing"): f"count_if({name} IS NULL)" for name in required_columns},
        ("id_producto", "unknown"): "count(id_producto) - count(known_product)",
        ("id_sucursal", "unknown"): "count(id_sucursal) - count(known_branch)",
    }
    return (
        _count_violations(SALES_LINES, line_counts, line_rules)
        .union(
            _count_violations(
                PRODUCTS, master.products, _length_rules(PRODUCT_TEXT_COLUMNS)
            )
        )
        .union(
            _count_violations(
                BRANCHES, master.branches, _length_rules(BRANCH_TEXT_COLUMNS)
            )
        )
    )


def _length_rules(columns: Sequence[str]) -> dict[tuple[str, str], str]:
    return {
        (name, "too_long"): f"count_if(length({name}) > {MAX_TEXT_LENGTH})"
        for name in columns
    }


def _count_violations(
    source: SourceTable, df: DataFrame, rules: Mapping[tuple[str, str], str]
) -> DataFrame:
    row_exprs = (
        {
            "table_name": f"'{source.name}'",
            "column_name": f"'{column}'",
            "rule_name": f"'{rule}'",
            "violations": count_sql,
        }
        for (column, rule), count_sql in rules.items()
    )
    return aggregate_to_rows(df, row_exprs)


def pharmacy_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the source tables against the constraints of the warehouse model."""
    return audit_constraints(
        SALES_LINES.read(spark, data_dir), MasterData.read(spark, data_dir)
    )


def pharmacy_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated lines excluded from all totals, each with its first rejection reason."""
    return deduplicate_lines(rejected(read_validated_lines(spark, data_dir)))
