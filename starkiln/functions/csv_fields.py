"""Column expressions for parsing CSV fields.

Spark's CSV reader silently repairs malformed quoting and supports only one null marker. These expressions parse
strictly, so that a malformed line can be rejected with a reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, FractionalType, IntegralType

from starkiln.functions.columns import ColumnOrName, as_column, first_matching_label
from starkiln.functions.numbers import parse_decimal_literal, parse_whole_number

# Missing-value markers written by spreadsheets, databases and pandas.
NULL_MARKERS = (
    "",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Quoted and unquoted RFC 4180 fields. Possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CONTENT = r'[^",]*+'
_FIELD = f'(?>"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_COMMA_AND_CONTENT = f',"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?'

_FITS_BIGINT = 1
_FITS_DOUBLE = 2
_FITS_BOOLEAN = 4


def is_well_quoted(line: ColumnOrName) -> Column:
    """Check whether every quote either encloses a whole field or is escaped by doubling inside a quoted field."""
    text = as_column(line)
    return ~text.contains('"') | text.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_fields(line: ColumnOrName) -> Column:
    """Split a validly quoted line into fields without enclosing quotes. :func:`undouble` unescapes inner quotes."""
    text = as_column(line)
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_COMMA_AND_CONTENT))
    return F.when(text.contains('"'), fields).otherwise(F.split(text, ","))


def undouble(field: ColumnOrName) -> Column:
    """Unescape doubled quotes in a field."""
    return F.replace(as_column(field), F.lit('""'), F.lit('"'))


def null_if_missing(field: ColumnOrName) -> Column:
    """Replace a field with null if it exactly matches one of ``NULL_MARKERS``."""
    text = as_column(field)
    # One literal instead of nineteen keeps the query plan small for wide tables; Spark constant-folds it to an array.
    null_markers = F.split(F.lit(",".join(NULL_MARKERS)), ",")
    return F.when(~F.array_contains(null_markers, text), text)


def parse_field(field: ColumnOrName, data_type: DataType) -> Column:
    """Parse a field as the given type, returning null if it is invalid."""
    text = as_column(field)
    if isinstance(data_type, IntegralType):
        return parse_whole_number(text, data_type.simpleString())
    if isinstance(data_type, FractionalType):
        return parse_decimal_literal(text, data_type.simpleString())
    if isinstance(data_type, BooleanType):
        return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.cast("boolean"))
    return text.try_cast(data_type)


def narrowest_type(field: ColumnOrName) -> Column:
    """Build an aggregate that infers the first of bigint, double, boolean and string to fit all non-null values.

    An all-null column is inferred as double, the type most tools use for numeric data with missing values.
    """
    text = as_column(field)
    type_mask = F.bit_and(
        F.when(parse_whole_number(text).isNotNull(), _FITS_BIGINT | _FITS_DOUBLE)
        .when(parse_decimal_literal(text).isNotNull(), _FITS_DOUBLE)
        .when(parse_field(text, BooleanType()).isNotNull(), _FITS_BOOLEAN)
        .when(text.isNotNull(), 0)
    )
    type_mask = F.coalesce(type_mask, F.lit(_FITS_DOUBLE))
    type_bits = {
        "bigint": _FITS_BIGINT,
        "double": _FITS_DOUBLE,
        "boolean": _FITS_BOOLEAN,
    }
    return F.coalesce(
        first_matching_label(
            {name: type_mask.bitwiseAND(bit) != 0 for name, bit in type_bits.items()}
        ),
        F.lit("string"),
    )
