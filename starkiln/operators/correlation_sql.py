"""Pairwise correlation in DuckDB SQL, with one query per pair."""

from collections.abc import Iterable


def pairwise_correlations_sql(table: str, pairs: Iterable[tuple[str, str]]) -> str:
    """Build a query that returns ``column_a``, ``column_b``, ``pair_count`` and ``correlation`` per column pair."""
    return "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
    CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL""" for a, b in pairs
    )
