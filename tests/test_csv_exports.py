"""Tests for reading CSV exports with a header row. The malformed values are synthetic."""

import csv

import pytest

from starkiln.errors import BadDataError, MissingInputError, SchemaError
from starkiln.plans.pizza import export, export_sql
from starkiln.plans.shapes.report import build_color_report, read_shapes_csv
from starkiln.sources.csv_files import read_csv
from starkiln.sources.layers import Layer
from tests.support import assert_same_rows, rows_of, run_sql


@pytest.fixture
def write(tmp_path):
    def write_csv(*rows) -> str:
        with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(rows)
        return str(tmp_path / "export.csv")

    return write_csv


def test_pizza_export_round_trips_through_csv(spark, small_dir, write):
    lines_df = export.read_lines(spark, small_dir).replace("", None)
    reversed_columns_path = write(
        lines_df.columns[::-1], *(row[::-1] for row in lines_df.collect())
    )
    assert_same_rows(export.read_export_csv(spark, reversed_columns_path), lines_df)


def test_schema_inference_uses_all_values_and_keeps_times_as_strings(spark, write):
    path = write(
        ["whole", "real", "flag", "time", "late.text", "empty"],
        ["1", "1", "True", "11:38:36", "1", ""],
        ["NA", "2.5", "false", "None", 'say "2"', "n/a"],
    )
    df = read_csv(spark, path)
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "double",
    ]
    assert df.collect() == [
        (1, 1.0, True, "11:38:36", "1", None),
        (None, 2.5, False, None, 'say "2"', None),
    ]


def test_line_breaks_inside_quotes(spark, write):
    assert read_csv(
        spark, write(["a", "b"], ["two\nlines", 1]), multi_line=True
    ).collect() == [("two\nlines", 1)]


def test_read_errors_identify_the_file_or_column(spark, write):
    path = write(["a"], ["15 min"])
    with pytest.raises(MissingInputError, match="absent"):
        read_csv(spark, f"{path}.absent")
    with pytest.raises(SchemaError, match="b"):
        read_csv(spark, path, "a string, b int")
    with pytest.raises(
        Exception, match="Column a holds a value that is no int: 15 min"
    ):
        read_csv(spark, path, "a int").collect()


def test_shapes_report_from_csv_logs_null_counts(spark, write, caplog):
    path = write(
        ["figura", "color", "tamaño_cm"],
        ["", "ámbar", 91],
        ["rombo", "ámbar", 90],
        ["rombo", "NA", ""],
    )
    with caplog.at_level("INFO", "starkiln"):
        report_df = build_color_report(read_shapes_csv(spark, path))
    assert rows_of(report_df) == [
        ("Sin color", 1, 0, 0, None),
        ("ámbar", 2, 1, 1, 90.5),
    ]
    assert "color has 1 nulls before the fill and 0 after it" in caplog.text


def test_invalid_dates_are_quarantined_or_raise_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    lines_df = export.read_lines(spark, awkward_dir)
    layer = Layer(spark, str(tmp_path), "pizza-clean")
    with pytest.raises(BadDataError, match="_date|_time"):
        export.clean_export(lines_df, layer, strict=True)
    assert not layer.current()

    export.clean_export(lines_df, layer)
    rejected_df = layer.read(export.QUARANTINE)
    expected = run_sql(awkward_dir, export_sql.PIZZA_REJECTED_ROWS)
    assert_same_rows(rejected_df.select(*expected.column_names), expected)
    export.clean_export(
        lines_df.join(rejected_df, "pizza_id", "left_anti"), layer, strict=True
    )
    assert (
        layer.read(export.CLEAN_LINES).count() == lines_df.count() - expected.num_rows
    )


HEADER = ",".join(field.split()[0] for field in export.PIZZA_LINES.schema.split(","))
VALID_LINE = "1,1,m,1,5/3/2024,9:05:00,inf,-Infinity,M,Classic,Cheese,Plain"
MALFORMED_LINES = {
    "surplus_fields": "2,1,m,1,5/3/2024,9:05:00,12,50,12,50,M,Classic,Cheese,Plain",
    "broken_quoting": '3,1,m,1,5/3/2024,9:05:00,12.5,12.5,M,Classic,"Cheese,Plain',
    "bad_value": "4,1,m,inf,5/3/2024,9:05:00,12.5,12.5,M,Classic,Cheese,Plain",
}


def test_malformed_lines_are_quarantined_and_infinite_prices_are_null(spark, tmp_path):
    (tmp_path / "till.csv").write_text(
        "\n".join(
            [HEADER, VALID_LINE, "", *MALFORMED_LINES.values(), "5,1,m,1,31/2/2024"]
        )
    )
    layer = Layer(spark, f"{tmp_path}/clean", "pizza-clean")
    with pytest.raises(
        BadDataError, match="till.csv has a line with surplus_fields: '2,1,m"
    ):
        export.clean_csv(spark, f"{tmp_path}/till.csv", layer, strict=True)
    export.clean_csv(spark, f"{tmp_path}/till.csv", layer)
    assert layer.read(export.CLEAN_LINES).select(
        "pizza_id", "unit_price", "total_price"
    ).collect() == [(1, None, None)]
    quarantined_df = layer.read(export.QUARANTINE).select("reason", "line_text")
    assert rows_of(quarantined_df) == sorted(
        [*MALFORMED_LINES.items(), ("bad_date", None)]
    )


@pytest.mark.parametrize(
    ("line", "reason"),
    [("a,rojo,1,5", "surplus_fields"), ('"b,azul,7', "broken_quoting")],
)
def test_read_shapes_csv_rejects_malformed_line(spark, tmp_path, line, reason):
    (tmp_path / "shapes.csv").write_text(
        f"figura,color,tamaño_cm\nrombo,rojo,Inf\n{line}\n", encoding="utf-8-sig"
    )
    with pytest.raises(BadDataError, match=f"shapes.csv has a line with {reason}"):
        read_shapes_csv(spark, f"{tmp_path}/shapes.csv")


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,inf")
    (tmp_path / "b.csv").write_text("x,y\n2,2")
    assert rows_of(read_csv(spark, str(tmp_path))) == [(1, None), (2, 2.0)]
    (tmp_path / "c.csv").write_text("y,x\n3,3")
    with pytest.raises(SchemaError, match="different headers"):
        read_csv(spark, str(tmp_path))
