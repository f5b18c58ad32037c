"""Read CSV exports and write small CSV reports, both with a header row.

Spark's built-in reader silently drops extra fields and repairs malformed quoting. This module either parses each
record exactly or rejects it with a reason.
"""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType

from starkiln.errors import BadDataError, SchemaError, naming_missing_input
from starkiln.functions.columns import first_matching_label, quoted
from starkiln.functions.csv_fields import (
    is_well_quoted,
    narrowest_type,
    null_if_missing,
    parse_field,
    split_fields,
    undouble,
)
from starkiln.operators.cleaning import require_columns
from starkiln.operators.numbering import add_running_total
from starkiln.sources.files import SharedPath
from starkiln.sources.landing import text_to_lines
from starkiln.sources.scratch import materialize

_INFINITY_PATTERN = r"(?i)\A *+[+-]?+inf(?:inity)?+ *+\z"


class CsvRecords(NamedTuple):
    """CSV parse result: valid ``rows``, and ``rejected`` records with their file name, raw text and ``reason``."""

    rows: DataFrame
    rejected: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the parsed rows, or raise ``BadDataError`` for the first rejected record."""
        for row in self.rejected.orderBy("file_name", "line_id").take(1):
            raise BadDataError(
                f"{row.file_name} has a line with {row.reason}: {row.line_text!r}. {row.detail or ''}"
            )
        return self.rows


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    renames: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with :func:`parse_csv`, raising an error if any record is malformed."""
    return parse_csv(spark, path, schema, renames, multi_line).all_rows()


def parse_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    renames: Mapping[str, str] | None = None,
    multi_line: bool = False,
    id_column: str | None = None,
) -> CsvRecords:
    """Parse UTF-8 CSV files that share a header, materializing the result to avoid reparsing. Skips blank lines.

    Null markers, infinite values and missing trailing fields become null. Columns in ``schema`` are matched by header
    name after applying ``renames``. Without a schema, an extra pass infers the narrowest type for each column, and
    dates and times remain strings. ``multi_line`` allows line breaks inside quoted fields. A rejected record keeps
    its ``id_column`` value only if misaligned fields cannot have affected it, for example when it is the first field.
    """
    with naming_missing_input(f"There is no CSV file at {path}."):
        lines = text_to_lines(spark.read.text(path))
    lines = (_join_quoted_lines(lines) if multi_line else lines).filter(
        "trim(line_text) <> ''"
    )
    header = _get_common_header(lines, path)
    names = [(renames or {}).get(name, name) for name in next(csv.reader([header]))]
    records = lines.filter(F.col("line_text") != header).withColumn(
        "fields", split_fields("line_text")
    )
    reject_rules = {
        "broken_quoting": ~is_well_quoted("line_text"),
        "surplus_fields": F.size("fields") > len(names),
    }
    raw_cols = (
        null_if_missing(undouble(F.get("fields", names.index(name)))).alias(name)
        for name in dict.fromkeys(names)
    )
    records = records.withColumns(
        {"reason": first_matching_label(reject_rules), "texts": F.struct(*raw_cols)}
    )

    raw_df = records.filter("reason IS NULL").select("texts.*")
    fields = StructType.fromDDL(schema or _infer_schema(raw_df))
    require_columns(raw_df, fields.names, path)
    typed_cols = (
        parse_field(_raw_value(field), field.dataType).alias(field.name)
        for field in fields
    )
    typed_df = records.withColumn("row", F.struct(*typed_cols))
    validated_df = typed_df.withColumn(
        "detail", F.when(F.isnull("reason"), F.coalesce(*map(_parse_error, fields)))
    )
    validated_df = validated_df.withColumn(
        "reason", F.expr("nvl2(detail, 'bad_value', reason)")
    )
    reject_cols = ["file_name", "line_id", "line_text", "reason", "detail"]
    if id_column:
        has_leading_id = F.lit(names[0] == id_column) & is_well_quoted(
            F.substring_index("line_text", ",", 1)
        )
        reject_cols.append(
            F.when(
                has_leading_id | F.isnotnull("detail"), F.col("row")[id_column]
            ).alias(id_column)
        )
    result_df = materialize(
        validated_df.select(
            "row",
            F.when(F.isnotnull("reason"), F.struct(*reject_cols)).alias("rejected"),
        )
    )
    is_valid = F.isnull("rejected")
    return CsvRecords(
        result_df.filter(is_valid).select("row.*"),
        result_df.filter(~is_valid).select("rejected.*"),
    )


def _get_common_header(lines: DataFrame, path: str) -> str:
    first_lines = lines.groupBy("file_name").agg(
        F.min_by("line_text", "line_id").alias("header")
    )
    headers = first_lines.groupBy("header").agg(F.min("file_name")).take(2)
    if not headers:
        raise SchemaError(f"{path} has no header line.")
    if len(headers) > 1:
        raise SchemaError(
            f"{headers[0][1]} and {headers[1][1]} in {path} have different headers."
        )
    return headers[0].header


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble multi-line records. A line starts a record if an even number of quotes precede it in its file."""
    quote_count = F.regexp_count("line_text", F.lit('"'))
    quote_totals_df = add_running_total(
        materialize(lines), ["line_id"], quote_count, "quotes_before", by=["file_name"]
    )
    ends_record = ((F.col("quotes_before") + quote_count) % 2 == 0).cast("int")
    numbered_df = add_running_total(
        quote_totals_df, ["line_id"], ends_record, "record", by=["file_name"]
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", "line_text")))["line_text"],
        "\n",
    )
    return numbered_df.groupBy("file_name", "record").agg(
        F.min("line_id").alias("line_id"), text.alias("line_text")
    )


def _infer_schema(raw_df: DataFrame) -> str:
    normalized_cols = (
        F.regexp_replace(quoted(name), _INFINITY_PATTERN, "0.0")
        for name in raw_df.columns
    )
    types = raw_df.agg(*map(narrowest_type, normalized_cols)).first()
    return ", ".join(
        f"{quoted(name)} {data_type}"
        for name, data_type in zip(raw_df.columns, types, strict=True)
    )


def _raw_value(field: StructField) -> Column:
    return F.col("texts")[field.name]


def _parse_error(field: StructField) -> Column:
    """Return an error message where a non-null value failed to parse. Infinity is allowed for fractional types."""
    parse_failed = F.col("row")[field.name].isNull()
    if isinstance(field.dataType, FractionalType):
        parse_failed &= ~_raw_value(field).rlike(_INFINITY_PATTERN)
    message_prefix = f"Column {field.name} holds a value that is no {field.dataType.simpleString()}: "
    return F.when(parse_failed, F.concat(F.lit(message_prefix), _raw_value(field)))


def write_report(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Write a header and a few rows, in order, to a single CSV file, atomically replacing any existing report."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    SharedPath(spark, path).replace_text(buffer.getvalue())
