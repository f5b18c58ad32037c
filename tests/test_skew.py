"""Tests for data skew: a hot key with a third of the rows is spread across tasks or reduced before the shuffle."""

from datetime import datetime, timedelta
from functools import partial
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starkiln.operators import cleaning, sequences
from starkiln.operators.joins import (
    BROADCAST_BYTES_SETTING,
    lookup_join,
    range_partitioned_lookup,
    estimate_table_size,
    filter_new_keys,
)
from starkiln.operators.numbering import add_row_numbers
from starkiln.plans.logistics.dashboard import monthly_wait_and_demand
from starkiln.plans.logistics.timelines import delay_reason_early_warning
from starkiln.plans.shapes.report import shapes_large_figures
from starkiln.sources.scratch import create_small_df
from tests.support import assert_same_rows, physical_plan, rows_of, settings

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 6 WHEN 0 THEN 7 WHEN 1 THEN 7 WHEN 2 THEN NULL ELSE int(id % 5000) END AS key"
    return spark.range(ROW_COUNT, numPartitions=32).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    return spark.range(-1, 4000).selectExpr(
        "nullif(id, -1) AS key", "string(id) AS name"
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_broadcast_and_shuffle_lookups_match_plain_join(skewed, names, how, null_safe):
    lookup_df = names.withColumnRenamed("key", "other")
    expected = (
        skewed.join(
            lookup_df, F.expr("key <=> other" if null_safe else "key = other"), how
        )
        .drop("other")
        .toArrow()
    )
    for use_broadcast in (True, False):
        assert_same_rows(
            lookup_join(skewed, names, ["key"], how, null_safe, use_broadcast), expected
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_non_broadcast_lookup_spreads_hot_key(spark, skewed, names):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(skewed.join(names, "key", "left")) > 0.33
        joined = lookup_join(skewed, names, ["key"])
        assert "SortMergeJoin" in physical_plan(joined)
        assert largest_task_share(joined) < 0.12


@pytest.mark.usefixtures("like_a_cluster")
def test_range_partitioned_lookup_matches_left_join_and_spreads_hot_key(
    spark, skewed, names
):
    lookup_df = names.withColumnRenamed("key", "other")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = range_partitioned_lookup(skewed, names, ["key"])
        assert_same_rows(
            joined,
            skewed.join(lookup_df, F.expr("key <=> other"), "left").drop("other"),
        )
        assert largest_task_share(joined) < 0.12


@pytest.mark.usefixtures("like_a_cluster")
def test_range_partitioned_deduplication_reduces_hot_keys_before_shuffle(
    spark, skewed, monkeypatch
):
    captured_dfs = []
    keep_first = cleaning.keep_first
    dedup_args = (["key"], [F.desc("id")])
    monkeypatch.setattr(
        cleaning,
        "keep_first",
        lambda df, *args: captured_dfs.append(df) or keep_first(df, *args),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert_same_rows(
            cleaning.keep_first_in_ranges(skewed, *dedup_args),
            keep_first(skewed, *dedup_args),
        )
        assert captured_dfs[-1].filter("key = 7 OR key IS NULL").count() == 2


def test_table_size_is_estimated_in_uncompressed_bytes(spark):
    with settings(spark, {BROADCAST_BYTES_SETTING: "100000"}):
        assert estimate_table_size(
            spark.range(100).selectExpr("repeat('a', 10) AS text")
        ) == (100, True)
        assert estimate_table_size(
            spark.range(100).selectExpr("repeat('a', 1000) AS text")
        ) == (100, False)
        assert estimate_table_size(
            spark.range(100).selectExpr("array_repeat(0D, 1000) AS numbers")
        ) == (100, False)


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_filter_new_keys_is_null_safe(spark, limit):
    incoming_df = create_small_df(
        spark, [(None, 1), ("", 1), ("a", None), ("a", 2)], "text string, number int"
    )
    existing_df = create_small_df(
        spark, [(None, 1), ("a", None), ("b", 2)], "text string, number int"
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: limit}):
        assert rows_of(
            filter_new_keys(incoming_df, existing_df, incoming_df.columns)
        ) == [("", 1), ("a", 2)]


@pytest.mark.usefixtures("like_a_cluster")
def test_distributed_row_numbers_match_global_window(skewed):
    numbered = add_row_numbers(skewed, ["key", F.desc("id")], "number", start=2**40)
    global_row_number = F.row_number().over(Window.orderBy("key", F.desc("id"))) + (
        2**40 - 1
    )
    assert_same_rows(numbered, skewed.select(global_row_number.alias("number"), "*"))
    assert len(numbered.inputFiles()) == 3


def test_deduplication_applies_group_limit_before_shuffle_and_prunes_columns(
    spark, small_dir
):
    plan = physical_plan(monthly_wait_and_demand(spark, small_dir)).splitlines()
    partial_limit_index = next(
        index
        for index, node in enumerate(plan)
        if "WindowGroupLimit" in node and "Partial" in node
    )
    assert "Exchange" in plan[partial_limit_index - 1]
    assert not any("latitude" in node for node in plan)


def test_threshold_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "GreaterThan(tamano_cm,90.0)" in physical_plan(
        shapes_large_figures(spark, small_dir)
    )


def test_timeline_query_scans_its_input_once(spark, small_dir):
    result = delay_reason_early_warning(spark, small_dir)
    result.collect()
    assert physical_plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.usefixtures("like_a_cluster")
def test_bucket_size_is_bounded_for_hot_key(skewed):
    buckets = sequences.in_even_stretches(skewed, ["key"], ["id"], length=500).groupBy(
        "key", sequences.PERIOD
    )
    assert buckets.count().agg(F.max("count")).first()[0] == 500


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "cut",
    [
        partial(sequences.in_months, time="time"),
        partial(sequences.in_even_stretches, order=["time"], length=7),
    ],
    ids=["months", "even_stretches"],
)
def test_bucketed_windows_match_per_key_windows(spark, cut):
    rng = Random(1)
    times = [
        datetime(2020, 1, 1) + timedelta(days=day)
        for day in rng.sample(range(3000), 400)
    ]
    rows = [
        (rng.choice("aaabcdef"), time, rng.choice([None, None, None, 1, 2]))
        for time in [None, *times]
    ]
    timeline = create_small_df(spark, rows, "key string, time timestamp_ntz, value int")
    actual = sequences.add_window_columns(
        cut(timeline, ["key"]),
        ["key"],
        ["time"],
        before=sequences.previous_non_null(F.col("value")),
        after=sequences.next_row_struct("value"),
        earlier=sequences.count_preceding_rows(),
        later=sequences.count_following_rows(),
    )
    window = Window.partitionBy("key").orderBy("time")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_columns = {
        "before": F.last("value", ignorenulls=True).over(preceding),
        "after": F.lead(F.struct("value")).over(window),
        "earlier": F.count("*").over(preceding),
        "later": F.count("*").over(following),
    }
    assert_same_rows(
        actual.drop(sequences.PERIOD), timeline.withColumns(expected_columns)
    )
