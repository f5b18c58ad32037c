"""Tests for source tables, layers and scratch space."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starkiln.errors import (
    ConcurrentWriteError,
    JobError,
    MissingInputError,
    SchemaError,
)
from starkiln.operators.merging import merge_by_key, merge_first_rows
from starkiln.session import run_concurrently
from starkiln.sources.exports import export_layer
from starkiln.sources.files import SharedPath
from starkiln.sources.layers import Layer
from starkiln.sources.scratch import (
    release_materialized,
    materialize,
    scratch_scope,
    create_small_df,
)
from starkiln.sources.tables import SourceTable
from tests.support import rows_of, settings


@pytest.fixture
def layer(spark, tmp_path):
    layer = Layer(spark, f"{tmp_path}/new folder", "numbers")
    with layer.update() as txn:
        txn.replace_all({"a": spark.range(1), "b": spark.range(2)})
    return layer


def get_row_counts(snapshot) -> dict[str, int]:
    return {name: df.count() for name, df in snapshot.items()}


def test_source_read_enforces_declared_schema(spark, tmp_path):
    spark.sql("SELECT 'x' AS other, 'a' AS name, 1 AS id").write.parquet(
        f"{tmp_path}/things.parquet"
    )
    df = SourceTable("things", "id bigint, name string").read(spark, str(tmp_path))
    assert (df.dtypes, df.collect()) == (
        [("id", "bigint"), ("name", "string")],
        [(1, "a")],
    )
    with pytest.raises(SchemaError, match="price"):
        SourceTable("things", "id bigint, price double").read(spark, str(tmp_path))


def test_missing_table_error_names_the_job_to_run(layer):
    with pytest.raises(
        MissingInputError, match="no table c. Run the numbers job first"
    ):
        layer.read("c")


def test_layer_update_is_atomic(spark, layer):
    before = layer.current()
    with pytest.raises(ZeroDivisionError), layer.update() as txn:
        txn.replace("a", spark.range(10))
        raise ZeroDivisionError
    assert get_row_counts(layer.current()) == {"a": 1, "b": 2}

    with layer.update() as txn:
        txn.replace("a", spark.range(10))
        assert get_row_counts(layer.current()) == {"a": 1, "b": 2}
        txn.append("b", spark.range(10))
    assert get_row_counts(layer.current()) == {"a": 10, "b": 12}
    assert get_row_counts(before) == {"a": 1, "b": 2}
    assert (
        len(layer.unlisted_folders()) == 2
        and before.folders("a")[0] in layer.unlisted_folders()
    )


def test_second_concurrent_commit_fails(spark, layer):
    with pytest.raises(ConcurrentWriteError), layer.update() as slow_txn:
        slow_txn.replace("a", spark.range(5))
        with layer.update() as fast_txn:
            fast_txn.replace("a", spark.range(7))
    assert layer.read("a").count() == 7


@pytest.mark.parametrize(
    ("row", "named"),
    [("'text' AS id", "id:bigint"), ("1L AS id, 'new' AS note", "note:string")],
)
def test_append_rejects_schema_mismatch(spark, layer, row, named):
    with pytest.raises(SchemaError, match=named), layer.update() as txn:
        txn.append("a", spark.sql(f"SELECT {row}"))


def partition(snapshot, table, value) -> list[str]:
    return [
        folder
        for folder in snapshot.folders(table)
        if folder.endswith(f"/part={value}")
    ]


def test_merge_aggregates_only_batch_keys_and_rewrites_only_changed_partitions(
    spark, layer
):
    input_row_counts = []

    def sum_by_key(df):
        input_row_counts.append(df.count())
        return df.groupBy("id", "part").agg(F.sum("n").alias("n"))

    def merge_batch(ids):
        with layer.update() as txn:
            batch = create_small_df(
                spark,
                [(key, key // 100, 1) for key in ids],
                "id int, part int, n bigint",
            )
            merge_by_key(txn, "sums", batch, ["id"], "part", sum_by_key)
        return layer.current()

    before = merge_batch(range(0, 300, 2))
    after = merge_batch([101, 202, 202, 301])
    assert dict(after.read("sums").select("id", "n").collect()) == Counter(
        [*range(0, 300, 2), 101, 202, 202, 301]
    )
    assert after.read("sums").count() == 152 and input_row_counts == [150, 4, 4]
    assert layer.unlisted_folders() == partition(before, "sums", 2)


def test_dropped_table_folders_are_reported_as_unreferenced(layer):
    before = layer.current()
    with layer.update() as txn:
        txn.start_over()
    assert layer.unlisted_folders() == before.folders("a") + before.folders("b")


def test_small_batch_is_appended_unless_it_replaces_an_existing_row(spark, layer):
    def merge_batch(rows):
        with layer.update() as txn:
            batch = create_small_df(spark, rows, "key int, place int").selectExpr(
                "*", "coalesce(key DIV 100, 0) AS part"
            )
            merge_first_rows(txn, "firsts", batch, ["key"], ["place"], "part")
        return txn

    existing_rows = [(key, 5) for key in (None, *range(0, 300, 2))]
    before = merge_batch(existing_rows)
    after = merge_batch([(1, 9), (1, 8), (2, 6), (None, 7), (100, 4), (101, 9)])
    assert set(rows_of(after.read("firsts").drop("part"))) == {
        *existing_rows,
        (1, 8),
        (100, 4),
        (101, 9),
    } - {(100, 5)}
    assert after.read("firsts").count() == len(existing_rows) + 2
    partitions_retained = [
        partition(before, "firsts", value)[0] in after.folders("firsts")
        for value in (0, 1, 2)
    ]
    assert partitions_retained == [True, False, True]


def test_export_uses_stable_path_and_never_overwrites_unrelated_files(
    spark, layer, tmp_path
):
    assert export_layer(layer.current(), f"{tmp_path}/out") and not export_layer(
        layer.current(), f"{tmp_path}/out"
    )
    with layer.update() as txn:
        txn.start_over()
        txn.replace("a", spark.range(3).selectExpr("id", "id % 2 AS part"), ["part"])
    assert export_layer(layer.current(), f"{tmp_path}/out/")
    assert rows_of(pq.read_table(tmp_path / "out" / "a.parquet")) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
    assert not (tmp_path / "out" / "b.parquet").exists()
    assert len(list(tmp_path.glob("out.history/*/replaced/b.parquet"))) == 1
    with pytest.raises(JobError, match="no export"):
        export_layer(layer.current(), layer.folder)


def test_tables_can_be_queried_by_name(spark, layer):
    layer.current().register_views()
    assert spark.sql("SELECT count(*) FROM a JOIN b USING (id)").first() == (1,)


def test_materialized_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with scratch_scope():
                (df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
                assert df.count() == 3 and len(list(tmp_path.iterdir())) == 1
            assert not list(tmp_path.iterdir())
            with scratch_scope():
                with scratch_scope() as retain:
                    result = retain(materialize(spark.range(3)))
                assert result.count() == 3 and len(list(tmp_path.iterdir())) == 1
            assert not list(tmp_path.iterdir())
            assert all(
                str(tmp_path) in path
                for path in materialize(spark.range(3)).inputFiles()
            )


def test_release_materialized_deletes_files_immediately(spark):
    df = materialize(spark.range(3))
    data_file = SharedPath(spark, df.inputFiles()[0])
    assert data_file.exists()
    release_materialized(df)
    assert not data_file.exists()


def test_preexisting_folder_is_never_removed(spark, tmp_path):
    folder = SharedPath(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.create_temporary_folder()
    folder.remove_temporary_folder()
    assert Path(tmp_path).exists()
