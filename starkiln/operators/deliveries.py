"""Parse CSV deliveries with per-file headers and possibly malformed lines.

The input is a DataFrame of lines: ``line_id``, ``file_name`` and ``line_text``. A file's first line is its header, and
multiline records are not supported. Each header is parsed once and joined to its lines, so no file has to be read in
a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from starkiln.functions.columns import first_matching_label, named
from starkiln.functions.csv_fields import (
    is_well_quoted,
    narrowest_type,
    null_if_missing,
    parse_field,
    split_fields,
    undouble,
)
from starkiln.operators.cleaning import present_columns
from starkiln.operators.joins import fits_broadcast, lookup_join
from starkiln.operators.numbering import (
    add_row_numbers_presorted,
    add_row_numbers_by_run,
)
from starkiln.sources.landing import CSV_SUFFIX, FILE_STAMP, SPLIT_START
from starkiln.sources.scratch import materialize

# Parse outcomes of a line. All but the first two are rejection reasons.
ACCEPTED = "accepted"
SKIPPED = "skipped"
MALFORMED_QUOTING = "broken_quoting"
TOO_MANY_FIELDS = "surplus_fields"
INVALID_NUMBER = "bad_number"

EXTRA_COLUMNS = "extra_columns"
_LINE_ORDER = ("file_name", "line_id")
_FILE_KEY = ("file_name", "fingerprint")

# The expected columns, keyed by exact header name.
Layout = Mapping[str, StructField]


def is_csv() -> Column:
    return F.col("file_name").endswith(CSV_SUFFIX)


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def is_rejected() -> Column:
    return ~F.col("outcome").isin(ACCEPTED, SKIPPED)


def first_csv_name(files_df: DataFrame) -> str | None:
    """Return the first CSV file name in code point order from any DataFrame with a ``file_name`` column."""
    return files_df.filter(is_csv()).agg(F.min("file_name")).first()[0]


def rejected_lines(records_df: DataFrame) -> DataFrame:
    """Return the rejected lines from the parsed records, each with its rejection ``reason``."""
    return records_df.filter(is_rejected()).selectExpr(
        "line_id", "file_name", "line_text", "outcome AS reason"
    )


@dataclass(frozen=True)
class Deliveries:
    """The lines of a batch of files, together with the header of each CSV file."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame) -> "Deliveries":
        return cls(lines_df, materialize(_find_headers(lines_df)))

    def fingerprints(self) -> DataFrame:
        """Return each CSV file's ``file_name``, content ``fingerprint`` and, if known, ``file_stamp``."""
        return self.headers.select(*_FILE_KEY, FILE_STAMP)

    def without(self, loaded_df: DataFrame) -> "Deliveries":
        """Exclude already loaded files, given their :meth:`fingerprints`. A modified file is treated as new."""
        return Deliveries(
            self.lines,
            materialize(self.headers.join(loaded_df, list(_FILE_KEY), "left_anti")),
        )

    def records(self, layout: Layout) -> DataFrame:
        """Parse every CSV line into its ``outcome``, the layout's columns and ``extra_columns``.

        Fields map to columns by header name, using the first occurrence of a duplicate name. Missing columns, omitted
        trailing fields and missing-value markers become null. Unknown columns are kept as strings in the
        ``extra_columns`` map, so the schema is stable when sources add columns. Only rejected lines keep ``line_text``.
        """
        return _parse_typed_rows(
            _split(self._with_header(**_header_positions(layout))), layout
        )

    def numbered_records(self, layout: Layout, name: str, start: int = 1) -> DataFrame:
        """Return materialized :meth:`records`, with the accepted lines numbered by file name and then line order."""
        if SPLIT_START in self.lines.columns and fits_broadcast(
            self._header_columns(**_header_positions(layout))
        ):
            split_key = ("file_name", SPLIT_START)
            return add_row_numbers_by_run(
                self.records(layout),
                split_key,
                ["line_id"],
                name,
                start,
                only=is_accepted(),
            )
        # Range partitioning reads its input twice, once for sampling, so do the expensive parsing after the shuffle.
        lines_df = self._with_header(**_header_positions(layout)).repartitionByRange(
            *_LINE_ORDER
        )
        records_df = _parse_typed_rows(_split(lines_df), layout).sortWithinPartitions(
            ~is_accepted(), *_LINE_ORDER
        )
        return add_row_numbers_presorted(records_df, name, start, only=is_accepted())

    def audit(self, layout: Layout) -> DataFrame:
        """Return one row per file with its load status, missing and unknown columns, and line counts by outcome."""
        non_csv_df = self.lines.filter(~is_csv()).selectExpr(
            "file_name", "line_id", "cast(NULL AS string)"
        )
        outcomes_df = (
            self.records(layout)
            .select("file_name", "line_id", "outcome")
            .union(non_csv_df)
        )
        count_conditions = {
            "accepted_lines": is_accepted(),
            "rejected_lines": is_rejected(),
            "skipped_lines": (F.col("outcome") == SKIPPED) & F.isnotnull("line_id"),
        }
        counts_df = outcomes_df.groupBy("file_name").agg(
            F.count("line_id").alias("line_count"),
            *(
                F.when(is_csv(), F.count_if(condition)).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        expected = F.lit(list(layout))
        return counts_df.join(self.headers, "file_name", "left").select(
            "file_name",
            "line_count",
            is_csv().alias("is_csv"),
            F.col("file_name")
            .eqNullSafe(first_csv_name(self.headers.dropna(subset="header")))
            .alias("is_selected"),
            F.array_join(F.sort_array(F.array_except(expected, "header")), ",").alias(
                "missing_columns"
            ),
            F.array_join(F.sort_array(F.array_except("header", expected)), ",").alias(
                "unknown_columns"
            ),
            *count_conditions,
        )

    def column_types(self) -> DataFrame:
        """Infer the narrowest type that fits all values of each column, with one row per CSV file and header field."""
        cells_df = _split(self._with_header(header=F.col("header"))).select(
            "file_name",
            "fields",
            F.isnull("unusable").alias("usable"),
            F.posexplode("header").alias("place", "name"),
        )
        cells_df = cells_df.withColumn("text", _get_field(F.col("place")))
        return cells_df.groupBy(
            "file_name", F.expr("place + 1 AS column_no"), F.expr("name AS column_name")
        ).agg(
            narrowest_type("text").alias("inferred_type"),
            F.count("text").alias("present_values"),
            (F.count_if("usable") - F.count("text")).alias("missing_values"),
        )

    def _with_header(self, **derived_cols: Column) -> DataFrame:
        """Join the CSV lines to their headers, adding ``is_skipped``, the header ``width`` and ``derived_cols``."""
        lines_df = lookup_join(
            self.lines.filter(is_csv()),
            self._header_columns(**derived_cols),
            ["file_name"],
            "inner",
        )
        is_skipped = F.expr("line_text = header_text OR trim(line_text) = ''")
        return lines_df.withColumn("is_skipped", is_skipped).drop("header_text")

    def _header_columns(self, **derived_cols: Column) -> DataFrame:
        return self.headers.select(
            "file_name",
            "header_text",
            F.size("header").alias("width"),
            *named(derived_cols),
        )


def _find_headers(lines_df: DataFrame) -> DataFrame:
    """Return each CSV file's ``fingerprint``, ``header_text`` and parsed ``header`` names.

    A header with malformed quoting is split on every comma.
    """
    first_lines = lines_df.filter(is_csv()).groupBy("file_name")
    first_lines = first_lines.agg(
        F.min_by("line_text", "line_id").alias("header_text"),
        F.expr(
            "xxhash64(count(*), sum(hash(line_text)), bit_xor(xxhash64(line_text))) AS fingerprint"
        ),
        (
            F.max(FILE_STAMP)
            if FILE_STAMP in lines_df.columns
            else F.lit(None).cast("bigint")
        ).alias(FILE_STAMP),
    )
    names = F.when(
        is_well_quoted("header_text"),
        F.transform(split_fields("header_text"), undouble),
    )
    return first_lines.withColumn(
        "header", names.otherwise(F.split("header_text", ","))
    )


def _split(lines_df: DataFrame) -> DataFrame:
    """Split each line into ``fields``, or record in ``unusable`` why it is skipped or rejected."""
    unusable_reason = first_matching_label(
        {
            SKIPPED: F.col("is_skipped"),
            MALFORMED_QUOTING: ~is_well_quoted("line_text"),
            TOO_MANY_FIELDS: F.expr("size(split) > width"),
        }
    )
    classified_df = lines_df.withColumn("split", split_fields("line_text")).withColumn(
        "unusable", unusable_reason
    )
    return classified_df.withColumn("fields", F.expr("nvl2(unusable, NULL, split)"))


def _parse_typed_rows(lines_df: DataFrame, layout: Layout) -> DataFrame:
    types = {field.name: field.dataType for field in layout.values()}
    numeric = [
        name for name, data_type in types.items() if isinstance(data_type, NumericType)
    ]
    raw_fields = {
        f"_{name}": _get_field(F.expr(f"places[{index}]"))
        for index, name in enumerate(types)
    }
    parsed = {
        name: parse_field(
            f"_{name}" if name in numeric else undouble(f"_{name}"), types[name]
        )
        for name in types
    }
    extra = F.transform_values(
        "extra_places", lambda name, index: undouble(_get_field(index))
    ).alias(EXTRA_COLUMNS)
    position_cols = present_columns(lines_df, ("line_id", "file_name", SPLIT_START))
    typed_df = lines_df.select(
        *position_cols, "line_text", "unusable", extra, *named(raw_fields)
    ).withColumns(parsed)

    parse_failed = F.expr(
        " OR ".join(
            ["false", *(f"{name} IS NULL AND _{name} IS NOT NULL" for name in numeric)]
        )
    )
    outcome = F.coalesce(
        "unusable", F.when(parse_failed, INVALID_NUMBER).otherwise(ACCEPTED)
    )
    # Exploding a single-element array blocks predicate pushdown, so filters on the outcome do not repeat the parsing.
    classified_df = typed_df.withColumn("outcome", F.explode(F.array(outcome)))
    line_text = F.when(is_rejected(), F.col("line_text")).alias("line_text")
    return classified_df.select(
        *position_cols, line_text, "outcome", *parsed, EXTRA_COLUMNS
    )


def _header_positions(layout: Layout) -> dict[str, Column]:
    """Return expressions for the header indexes of the layout's columns and of any unknown columns."""
    expected = F.lit(list(layout))
    unknown = F.array_except("header", expected)
    return {
        "places": F.transform(expected, _place),
        "extra_places": F.map_from_arrays(unknown, F.transform(unknown, _place)),
    }


def _place(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if it is missing."""
    return (F.array_position("header", name) - 1).cast("int")


def _get_field(index: Column) -> Column:
    return null_if_missing(F.get("fields", index))
