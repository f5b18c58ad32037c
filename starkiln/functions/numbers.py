"""Expressions for parsing numbers and handling null or non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName, as_column, quoted

# Spark's casts also accept forms such as "1d", "0x1p3" and "Infinity", so validate the format before casting.
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null. Spark would otherwise treat NaN as the largest number."""
    return F.expr(
        f"if(abs(double({quoted(name)})) < double('Infinity'), {quoted(name)}, NULL)"
    )


def is_nonzero(name: str, if_missing: bool = True) -> Column:
    """Cast a numeric flag to a non-null boolean: zero is false, nonzero is true and null becomes ``if_missing``."""
    return F.expr(f"coalesce(boolean({quoted(name)}), {if_missing})")


def double_sql(number: float | None) -> str:
    """Return a SQL expression for the exact double value, including null and non-finite values."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def parse_whole_number(column: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer, allowing a sign and surrounding spaces. Return null on invalid input or overflow."""
    text = as_column(column)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal_literal(column: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a decimal literal, allowing an exponent and surrounding spaces. Return null on invalid input."""
    text = as_column(column)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
