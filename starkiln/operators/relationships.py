"""Joins and referential integrity checks for many-to-one relationships in a star or snowflake schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.errors import BadDataError, SchemaError
from starkiln.functions.columns import all_of
from starkiln.operators.joins import fits_broadcast, lookup_join
from starkiln.session import run_concurrently
from starkiln.sources.scratch import create_small_df

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Relationship:
    """A foreign key from ``child`` to ``parent``. ``key`` names the integer join column in both tables."""

    child: str
    key: str
    parent: str


def join_dimensions(
    tables: Tables,
    fact_table: str,
    relationships: Sequence[Relationship],
    columns: Iterable[str],
    filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join a fact table to its dimensions and select ``columns``, one row per fact row. Null keys yield nulls.

    Spark does not prune unused left joins, so only the tables needed to reach a requested column are joined.
    In a snowflake schema, each dimension is denormalized first, so the fact table is joined once per dimension.
    Each of ``filters`` is a null-rejecting predicate on one requested column, applied before the broadcast size check.
    """
    output_columns, filters = list(dict.fromkeys(columns)), filters or {}

    def denormalize(table: str, required_columns: Sequence[str]) -> DataFrame:
        base_df = tables[table]
        missing_columns = [
            name for name in required_columns if name not in base_df.columns
        ]
        table_filters = [
            filters[name]
            for name in required_columns
            if name in filters and name not in missing_columns
        ]
        df = base_df = (
            base_df.filter(all_of(table_filters)) if table_filters else base_df
        )
        parents = {}
        for rel in (rel for rel in relationships if rel.child == table):
            parent_df = denormalize(rel.parent, missing_columns)
            if parent_columns := [
                name for name in missing_columns if name in parent_df.columns
            ]:
                parents[rel.key] = parent_df.select(rel.key, *parent_columns)
        broadcast_flags = run_concurrently(
            df.sparkSession,
            *(partial(fits_broadcast, parent_df) for parent_df in parents.values()),
        )
        # Run filtering broadcast joins first, then shuffle joins while the rows are still narrow.
        filter_flags = [
            not filters.keys().isdisjoint(parent_df.columns[1:])
            for parent_df in parents.values()
        ]
        joins = sorted(
            zip(broadcast_flags, filter_flags, parents, strict=True),
            key=lambda join: (not all(join[:2]), join),
        )
        for can_broadcast, has_filter, key in joins:
            df = lookup_join(
                df,
                parents[key],
                [key],
                "inner" if has_filter else "left",
                small=can_broadcast,
                keys_from=base_df,
            )
        return df

    joined_df = denormalize(fact_table, output_columns)
    unknown_columns = [name for name in output_columns if name not in joined_df.columns]
    if unknown_columns:
        raise SchemaError(
            f"Neither {fact_table} nor its dimensions have the column(s) {', '.join(unknown_columns)}."
        )
    return joined_df.select(*output_columns)


def audit_relationships(
    tables: Tables, relationships: Sequence[Relationship]
) -> DataFrame:
    """Count null, orphaned, duplicate and unused keys per relationship, plus the rows of its most frequent key.

    Both sides are counted by key in a single aggregation, with no join and one scan of each child table.
    """
    spark = tables[relationships[0].child].sparkSession
    key_dfs = []
    for child in dict.fromkeys(rel.child for rel in relationships):
        key_exprs = [
            f"struct({index}, bigint({rel.key}))"
            for index, rel in enumerate(relationships)
            if rel.child == child
        ]
        key_dfs.append(
            tables[child].selectExpr(
                f"inline(array({', '.join(key_exprs)}))", "1L", "0L"
            )
        )
    for index, rel in enumerate(relationships):
        key_dfs.append(
            tables[rel.parent].selectExpr(str(index), f"bigint({rel.key})", "0L", "1L")
        )
    # Seed with zero counts so that relationships between empty tables still appear in the output.
    seed_rows = [(index, None, 0, 0) for index in range(len(relationships))]
    all_keys_df = reduce(
        DataFrame.union,
        key_dfs,
        create_small_df(
            spark, seed_rows, "link int, key long, uses long, members long"
        ),
    )
    counts_df = all_keys_df.groupBy("link", "key").agg(
        F.sum("uses").alias("uses"), F.sum("members").alias("members")
    )
    agg_exprs = (
        "sum(members) AS dimension_rows",
        "sum(uses) AS fact_rows",
        "sum(if(key IS NULL, uses, 0)) AS null_keys",
        "sum(if(key IS NOT NULL AND members = 0, uses, 0)) AS orphan_keys",
        "sum(greatest(members - 1, 0)) AS repeated_keys",
        "sum(if(key IS NULL OR uses = 0, members, 0)) AS unused_members",
        "max(if(key IS NULL, 0, uses)) AS largest_member_rows",
    )
    foreign_key = F.get(F.lit([rel.key for rel in relationships]), F.col("link")).alias(
        "foreign_key"
    )
    return (
        counts_df.groupBy("link")
        .agg(*map(F.expr, agg_exprs))
        .select(foreign_key, "*")
        .drop("link")
    )


def require_one_parent(tables: Tables, relationships: Sequence[Relationship]) -> None:
    """Raise ``BadDataError`` unless every foreign key is non-null and matches exactly one parent row."""
    violations = (
        audit_relationships(tables, relationships)
        .filter("null_keys + orphan_keys + repeated_keys > 0")
        .collect()
    )
    if violations:
        messages = (
            f"{row.foreign_key} has {row.null_keys} null, {row.orphan_keys} orphaned and {row.repeated_keys} repeated"
            for row in violations
        )
        raise BadDataError(
            f"Foreign keys without exactly one parent: {'; '.join(sorted(messages))}."
        )


def require_unique_keys(tables: Tables, relationships: Sequence[Relationship]) -> None:
    """Raise ``BadDataError`` unless every parent key is unique and non-null. Child tables are not read."""
    key_dfs = [
        tables[rel.parent].selectExpr(f"{index} AS link", f"bigint({rel.key}) AS key")
        for index, rel in enumerate(relationships)
    ]
    invalid_keys_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("link", "key")
        .count()
        .filter("count > 1 OR key IS NULL")
    )
    for index, key, count in invalid_keys_df.orderBy("link", "key").take(1):
        rel = relationships[index]
        raise BadDataError(
            f"{rel.parent}.{rel.key} must be unique and not null, but {count} row(s) have {key}."
        )
