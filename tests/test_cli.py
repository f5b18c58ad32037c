"""End-to-end CLI tests, from input files to printed output."""

import csv

import pyarrow.parquet as pq
import pytest

from starkiln.cli import main
from starkiln.plans.logistics import gold, refresh_sql
from starkiln.plans.pharmacy import reports_sql
from tests.support import assert_same_rows, rows_of, run_sql, write_landing_files


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments, status=0) -> str:
        assert main([str(argument) for argument in arguments]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_layers_run_individually_and_refresh_completes_pipeline(
    spark, small_dir, tmp_path, run
):
    landing_dir = write_landing_files(small_dir, tmp_path / "landing")
    warehouse_dir = tmp_path / "warehouse"
    assert "Run the bronze job first" in run("silver", warehouse_dir, status=1)
    assert "accepted_lines" in run("landing-audit", landing_dir)
    run("bronze", landing_dir, warehouse_dir)
    run("silver", warehouse_dir)
    run("refresh", landing_dir, warehouse_dir, "--output", tmp_path / "audit")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/audit"),
        run_sql(small_dir, refresh_sql.LOGISTICS_FULL_REFRESH),
    )
    assert run("tables", warehouse_dir / "silver", "--unused").strip() == ""
    assert "fact_envio_evento\t" in run("tables", warehouse_dir / "gold")
    assert "|2025|" in run(
        "kpi",
        warehouse_dir,
        "--measures",
        "events",
        "--by",
        "year",
        "--slicer",
        "month",
        "1",
        "2",
    )


def test_parquet_export_contains_only_current_star_schema(tmp_path, run, monkeypatch):
    def refresh(*asset_ids):
        (tmp_path / "landing" / "a.csv").write_text("\n".join(["Asset_ID", *asset_ids]))
        run(
            "refresh",
            tmp_path / "landing",
            tmp_path / "warehouse",
            "--export",
            tmp_path / "star",
        )

    (tmp_path / "landing").mkdir()
    refresh("A", "B", "C")
    refresh("D")
    monkeypatch.setattr(gold, "assign_keys", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh("E", "F")
    assert len([path for path in (tmp_path / "star").iterdir() if path.is_dir()]) == 6
    assert rows_of(pq.read_table(tmp_path / "star" / "dim_activo.parquet")) == [
        (1, "D")
    ]
    assert pq.read_table(tmp_path / "star" / "fact_envio_evento.parquet")[
        "asset_key"
    ].to_pylist() == [1]


def test_reports_on_csv_exports(small_dir, tmp_path, run):
    pizza_lines = run_sql(small_dir, "FROM pizza_lines")
    with open(tmp_path / "pizza.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([pizza_lines.column_names, *rows_of(pizza_lines)])
    (tmp_path / "shapes.csv").write_text(
        "figura,color,tamaño_cm\nrombo,,91\n", encoding="utf-8"
    )
    assert "size_mean_price" in run("pizza-report", tmp_path / "pizza.csv")
    assert "total_price" in run("profile", tmp_path / "pizza.csv", "--numbers")
    assert "Sin color" in run("shapes-report", tmp_path / "shapes.csv")
    run("pizza-clean", tmp_path / "pizza.csv", tmp_path / "clean")
    assert "rejected_rows\t" in run("tables", tmp_path / "clean")


def test_pharmacy_commands(spark, small_dir, tmp_path, run):
    warehouse_dir = tmp_path / "warehouse"
    run("pharmacy-load", small_dir, warehouse_dir)
    run("pharmacy-merge", f"{small_dir}/pharmacy_sales.parquet", warehouse_dir)
    run(
        "pharmacy-changes",
        f"{small_dir}/pharmacy_product_changes.parquet",
        warehouse_dir,
    )
    run("pharmacy-report", warehouse_dir, "--output", tmp_path / "report")
    expected = run_sql(small_dir, reports_sql.PHARMACY_BRANCH_PERIOD_TOTALS)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), expected)


def test_streams_process_available_data_and_can_be_chained(small_dir, tmp_path, run):
    run(
        "stream",
        "bronze",
        write_landing_files(small_dir, tmp_path / "landing"),
        tmp_path / "bronze",
    )
    assert "bronze_events\t" in run("tables", tmp_path / "bronze")
    run("stream", "latest-state", tmp_path / "bronze", tmp_path / "map")
    assert "asset_latest_state\t" in run("tables", tmp_path / "map")
    assert "--master-data" in run(
        "stream", "pharmacy-totals", tmp_path, tmp_path / "totals", status=1
    )


def test_queries_are_resolved_by_name(small_dir, tmp_path, run):
    assert "row_no" in run("query", "pizza.exploration.pizza_preview", small_dir)
    assert "no query" in run(
        "query", "pizza.exploration.eda_report", small_dir, status=1
    )
    assert "no pizza_lines" in run(
        "query", "pizza.exploration.pizza_preview", tmp_path, status=1
    )
