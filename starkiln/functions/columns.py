"""Helpers for referencing columns and combining conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a SQL identifier so that it can contain dots, spaces and accented characters."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: ColumnOrName) -> Column:
    """Convert to a Column, treating a string as the exact name of a top-level column."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias every expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the key of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
