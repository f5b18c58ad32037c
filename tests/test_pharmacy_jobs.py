"""Tests for pharmacy job outputs, idempotency and recovery from interrupted runs."""

import pytest
from pyspark.sql import functions as F

from starkiln.errors import BadDataError, SchemaError
from starkiln.plans.pharmacy import (
    catalogue,
    catalogue_sql,
    intake,
    reports,
    reports_sql,
    sales_sql,
    warehouse_sql,
)
from starkiln.plans.pharmacy import warehouse as jobs
from starkiln.plans.pharmacy.sales import (
    BRANCHES,
    PRODUCT_CHANGES,
    PRODUCTS,
    SALES_LINES,
    MasterData,
)
from tests.support import assert_same_rows, rows_of, run_sql, make_source_df


@pytest.fixture
def layer(spark, tmp_path):
    return jobs.pharmacy_layer(spark, str(tmp_path))


@pytest.fixture
def lines(spark, awkward_dir):
    return SALES_LINES.read(spark, awkward_dir)


@pytest.fixture
def master(spark, awkward_dir):
    return MasterData.read(spark, awkward_dir)


def assert_all_lines_loaded(layer, data_dir):
    expected_facts = run_sql(data_dir, warehouse_sql.PHARMACY_STAR_LOAD)
    assert_same_rows(
        jobs.read_denormalized(layer.current(), jobs.FACT, expected_facts.column_names),
        expected_facts,
    )
    assert_same_rows(
        layer.read(jobs.DATE_DIMENSION),
        run_sql(data_dir, warehouse_sql.PHARMACY_DIM_DATE),
    )
    assert_same_rows(
        layer.read(intake.QUARANTINE),
        run_sql(data_dir, sales_sql.PHARMACY_REJECTED_LINES),
    )


def test_full_load_replaces_all_existing_tables(awkward_dir, lines, master, layer):
    jobs.load_snowflake(lines, master, layer)
    assert layer.read("dim_ciudad").columns == ["id_ciudad", "ciudad", "id_provincia"]
    assert layer.read(jobs.PRODUCT_DIMENSION).columns == [
        "id_producto",
        "nombre_producto",
        "id_tipo",
        "id_laboratorio",
    ]
    jobs.load_star(lines, master, layer)
    assert "dim_ciudad" not in layer.current()
    assert_same_rows(layer.read(jobs.BRANCH_DIMENSION), master.branches)
    assert_all_lines_loaded(layer, awkward_dir)


@pytest.mark.parametrize("load", [jobs.load_star, jobs.load_snowflake])
@pytest.mark.parametrize("bad_key", [1, None])
def test_duplicate_or_null_dimension_key_aborts_load(
    lines, master, layer, load, bad_key
):
    invalid_product = master.products.limit(1).withColumn(
        "id_producto", F.lit(bad_key).cast("bigint")
    )
    with pytest.raises(BadDataError, match="id_producto"):
        load(
            lines,
            MasterData(master.products.union(invalid_product), master.branches),
            layer,
        )
    assert not layer.current()


def test_overlapping_batch_merge_is_atomic_and_idempotent(
    awkward_dir, lines, master, layer, monkeypatch
):
    jobs.load_snowflake(lines.filter("id_venta < 2500"), master, layer)
    batch = lines.filter("id_venta > 1500")
    facts_before = rows_of(layer.read(jobs.FACT))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "date_dimension", lambda sales: 1 / 0)
        jobs.merge_sales_batch(batch, layer)
    assert rows_of(layer.read(jobs.FACT)) == facts_before
    for _ in range(2):
        jobs.merge_sales_batch(batch, layer)
        assert_all_lines_loaded(layer, awkward_dir)


def test_rejected_line_loads_after_its_product_is_added(spark, lines, master, layer):
    new_product_lines = lines.filter(
        "id_producto = 99 AND id_sucursal = 1 AND vendido_en IS NOT NULL"
    )
    jobs.load_star(new_product_lines, master, layer)
    assert layer.read(jobs.FACT).isEmpty()
    catalogue.upsert_product_changes(
        make_source_df(spark, PRODUCT_CHANGES, [{"id_cambio": 1, "id_producto": 99}]),
        layer,
    )
    jobs.merge_sales_batch(new_product_lines, layer)
    assert_same_rows(
        layer.read(jobs.FACT).agg(F.sum("unidades")),
        new_product_lines.distinct().agg(F.sum("unidades")),
    )
    assert not layer.read(jobs.FACT).isEmpty()


def test_snowflake_schema_reports_match_reports_from_source_lines(
    awkward_dir, lines, master, layer
):
    jobs.load_snowflake(lines, master, layer)
    reference_sql = {
        "branch": reports_sql.PHARMACY_BRANCH_PERIOD_TOTALS,
        "product": reports_sql.PHARMACY_CONSOLIDATED_PRODUCTS,
        "class": reports_sql.PHARMACY_PRODUCT_CLASS_TOTALS,
        "place": reports_sql.PHARMACY_GEOGRAPHY_TOTALS,
    }
    for breakdown in reports.BREAKDOWNS:
        assert_same_rows(
            reports.warehouse_totals(layer.current(), breakdown),
            run_sql(awkward_dir, reference_sql[breakdown]),
        )


@pytest.mark.parametrize(
    ("query", "source", "keys"),
    [
        (
            jobs.pharmacy_normalize_products,
            PRODUCTS,
            {"id_tipo": ["tipo"], "id_laboratorio": ["laboratorio"]},
        ),
        (
            jobs.pharmacy_normalize_branches,
            BRANCHES,
            {"id_ciudad": ["ciudad", "provincia"], "id_provincia": ["provincia"]},
        ),
    ],
)
def test_normalization_is_lossless_with_unique_stable_surrogate_keys(
    spark, awkward_dir, query, source, keys
):
    original = source.read(spark, awkward_dir)
    result = query(spark, awkward_dir)
    assert_same_rows(result.select(*original.columns), original)
    assert_same_rows(query(spark, awkward_dir), result)
    for surrogate_key, natural_key in keys.items():
        pairs = set(rows_of(result.select(surrogate_key, *natural_key)))
        assert (
            len({pair[0] for pair in pairs} - {None})
            == len({pair[1:] for pair in pairs})
            == len(pairs)
        )


def test_product_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, master, layer
):
    changes = PRODUCT_CHANGES.read(spark, awkward_dir)
    with layer.update() as txn:
        txn.replace(jobs.PRODUCT_DIMENSION, master.products)
    for batch_filter in ("id_cambio >= 30", "id_cambio < 40", "id_cambio < 40"):
        catalogue.upsert_product_changes(changes.filter(batch_filter), layer)
    expected = run_sql(awkward_dir, catalogue_sql.PHARMACY_PRODUCT_UPSERT).drop_columns(
        "merge_action"
    )
    assert_same_rows(
        layer.read(jobs.PRODUCT_DIMENSION).select(*expected.column_names), expected
    )


def test_product_upsert_rejects_normalized_dimension(spark, awkward_dir, master, layer):
    with layer.update() as txn:
        txn.replace_all(jobs.normalize_products(master.products))
    with pytest.raises(SchemaError, match="laboratorio"):
        catalogue.upsert_product_changes(
            PRODUCT_CHANGES.read(spark, awkward_dir), layer
        )
