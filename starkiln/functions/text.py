"""Expressions for cleaning categorical string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkiln.functions.columns import (
    ColumnOrName,
    as_column,
    quoted,
    sql_string_literal,
)

# Unicode White_Space characters and the separators U+001C to U+001F. Spark's built-in trim removes only U+0020.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The lookbehind ensures each inner whitespace run is tried only once, keeping matching linear on long strings.
_TRIM_PATTERN = rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"


def strip(name: str) -> Column:
    """Cast a column to string and trim surrounding whitespace. Blank values become empty and nulls are preserved."""
    text_sql = f"string({quoted(name)})"
    # The regex is slow, so skip it for strings that start and end with visible ASCII characters.
    is_trimmed = f"{text_sql} BETWEEN '!' AND '~' AND substring({text_sql}, -1) BETWEEN '!' AND '~'"
    return F.expr(
        f"if({is_trimmed}, {text_sql}, regexp_replace({text_sql}, {sql_string_literal(_TRIM_PATTERN)}, ''))"
    )


def has_text(name: str) -> Column:
    """Check whether a value is neither null nor empty. Never returns null."""
    return F.expr(f"coalesce({quoted(name)} != '', false)")


def recode(column: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving all others unchanged."""
    text = as_column(column)
    return F.coalesce(
        *(F.when(text == old, new) for old, new in replacements.items()), text
    )
