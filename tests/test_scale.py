"""Test the query plans used for large and skewed tables by lowering Spark's thresholds on small inputs."""

import re

import pytest
from pyspark.sql import functions as F

from loadstead.functions.clock import time_literal
from loadstead.operators import balance, delta, joins
from loadstead.operators.frames import create_small_df
from loadstead.operators.versions import get_latest_rows, deduplicate_by_key
from loadstead.plans.ace_report import configuration_report, read_configurations
from loadstead.plans.delta_loads import MEMBER_LOAD, member_list_delta_load
from loadstead.queries import QUERIES
from loadstead.reports.hours import missing_timesheet_weeks
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    assert_same_rows,
    get_executed_plan,
    settings,
)

ROWS = 90_000


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    df = spark.range(ROWS, numPartitions=16)
    return df.select(
        "id",
        key.alias("key"),
        F.expr("timestamp_ntz '2024-01-01'").alias("insert_date"),
    )


def max_partition_rows(df):
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("id")
    )
    return partition_sizes_df.agg(F.max("rows")).first()[0]


@pytest.fixture
def adaptive_execution_alone(monkeypatch):
    monkeypatch.setattr(balance, "LEAST_ROWS_PER_TASK", ROWS)


@pytest.fixture
def salting_alone(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        yield


def test_delta_load_splits_skewed_partition_with_aqe(
    spark, skewed, adaptive_execution_alone
):
    new_df = delta.new_rows(
        skewed, spark.range(1, 3).selectExpr("string(id) as key"), "key"
    )
    assert "skew=true" in get_executed_plan(new_df)
    assert new_df.count() == ROWS - 2


@pytest.mark.parametrize(("stored_key", "skipped"), [("1", 1), ("hot", ROWS // 3)])
def test_delta_load_balances_duplicate_keys_without_aqe(
    spark, skewed, salting_alone, stored_key, skipped
):
    new_df = delta.new_rows(
        skewed, spark.range(2).select(F.lit(stored_key).alias("key")), "key"
    )
    assert new_df.columns == skewed.columns
    assert new_df.count() == ROWS - skipped
    assert max_partition_rows(new_df) < ROWS / 8


def make_fingerprinted_df(spark, start, end, insert_date):
    key = F.sha2(F.col("id").cast("string"), 256).alias("key")
    return spark.range(start, end).select(
        "id", key, time_literal(insert_date).alias("insert_date")
    )


def test_runs_with_many_new_keys_are_not_shuffled(spark, as_if_large):
    runs_df = make_fingerprinted_df(spark, 0, ROWS, JAN).union(
        make_fingerprinted_df(spark, 0, 2 * ROWS, FEB)
    )
    new_df = delta.new_rows(
        runs_df, make_fingerprinted_df(spark, 0, 9000, JAN), "key"
    ).drop("key")
    assert "Exchange hashpartitioning" not in get_executed_plan(new_df)
    assert_same_rows(
        new_df,
        [(row_id, JAN if row_id < ROWS else FEB) for row_id in range(9000, 2 * ROWS)],
    )


def test_key_stats_store_fingerprints_as_binary(spark):
    run_df = make_fingerprinted_df(spark, 0, 3, JAN)
    assert_same_rows(
        delta.compute_key_stats(run_df, run_df.limit(0), "key").select(
            F.octet_length("key")
        ),
        [(33,)] * 3,
    )


@pytest.mark.parametrize("listed_alarms", [0, ROWS])
def test_saturated_bloom_filter_does_not_change_results(
    spark, as_if_large, monkeypatch, listed_alarms
):
    for threshold, value in {
        "LARGE_CENSUS_BYTES": 0,
        "BROADCAST_BLOCKS": 1,
        "BROADCAST_KEYS": listed_alarms,
    }.items():
        monkeypatch.setattr(delta, threshold, value)
    keys = [
        None,
        "",
        "ab",
        "AB",
        "0a",
        "a",
        "61",
        "\x01a",
        "é",
        *map(str, range(100, 1100)),
    ]
    rows = [
        (key, index, insert_date)
        for index, key in enumerate(keys)
        for bit, insert_date in enumerate([JAN, FEB, MAR, APR])
        if (index % 15 + 1) >> bit & 1
    ] * 2
    existing_keys = keys[2::7]
    first_seen = {key: insert_date for key, _, insert_date in reversed(rows)}
    runs_df = create_small_df(
        spark, rows, "key string, block int, insert_date timestamp_ntz"
    )
    new_df = delta.new_rows(
        runs_df, create_small_df(spark, zip(existing_keys), "key string"), "key"
    )
    assert new_df.columns == runs_df.columns
    assert_same_rows(
        new_df,
        [
            row
            for row in rows
            if row[0] not in existing_keys and row[2] == first_seen[row[0]]
        ],
    )
    assert delta.new_rows(runs_df, runs_df, "key").isEmpty()


def test_left_join_balances_skewed_child_rows_without_aqe(spark, skewed, salting_alone):
    parents_df = spark.range(5).selectExpr("if(id < 2, 'hot', string(id)) as key")
    joined_df = joins.left_join(parents_df, skewed, ["key"])
    assert_same_rows(joined_df, parents_df.join(skewed, "key", "left"))
    assert max_partition_rows(joined_df) < joined_df.count() / 4


def test_inner_join_salts_hot_keys_on_both_sides(spark, skewed, salting_alone):
    right_df = spark.range(ROWS, numPartitions=16).selectExpr(
        "case when id = 0 then 'hot' when id % 3 = 1 then '1' else string(id) end as key",
        "id as other_id",
    )
    joined_df = joins.inner_join(skewed, right_df, ["key"])
    assert_same_rows(joined_df, skewed.join(right_df, "key"))
    assert max_partition_rows(joined_df) < ROWS / 6


def test_salt_count_scales_with_key_frequency(spark):
    counts_df = create_small_df(
        spark,
        [(1, 100_000), (2, 10_001), (3, 9_999), (4, 199_880_000)],
        "key int, count bigint",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 20_000}):
        hot_keys = balance.HotKeys.of_counts(counts_df, ["key"])
    assert_same_rows(
        counts_df.select("key", hot_keys.salts()),
        [(1, 16), (2, 2), (3, 1), (4, 32_768)],
    )


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert not balance.HotKeys.of_rows(spark.range(ROWS), ["id"])
    assert not balance.HotKeys.of_rows(
        spark.range(ROWS).selectExpr("id % 20 as key"), ["key"]
    )


def test_salting_limits_replication_when_key_is_hot_on_both_sides(spark, as_if_large):
    df = spark.range(ROWS).selectExpr("if(id < 5000, 0, id) as key")
    _, replicated_df = balance.HotKeys.of_rows(df, ["key"]).salted(df, df)
    assert replicated_df.count() == ROWS + 5000


def test_preaggregated_lookup_allows_skew_join_optimization(skewed):
    assert "skew=true" in get_executed_plan(
        joins.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_left_join_uses_single_join_and_keeps_unmatched_hot_keys(spark, skewed):
    parents_df = spark.range(9000).selectExpr(
        "case when id = 0 then 'hot' when id % 2 = 0 then 'childless' end as key"
    )
    joined_df = joins.left_join(
        parents_df, skewed.coalesce(3).replace("1", None), ["key"]
    )
    assert get_executed_plan(joined_df).count("Join") == 1
    assert_same_rows(joined_df, parents_df.join(skewed, "key", "left"))


def test_prefilter_avoids_shuffling_history_for_small_batch(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "LONG_HISTORY_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 5)
    filtered_df = joins.prefilter_history(spark.range(5), skewed, ["id"])
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    assert_same_rows(filtered_df, skewed.filter("id < 5"))


def test_prefilter_avoids_shuffling_history_for_large_batch(spark, skewed, monkeypatch):
    for threshold, value in {
        "LONG_HISTORY_BYTES": 0,
        "BROADCAST_KEYS": 5,
        "BROADCAST_BLOCKS": 40,
    }.items():
        monkeypatch.setattr(joins, threshold, value)
    filtered_df = joins.prefilter_history(spark.range(1000), skewed, ["id"])
    (shuffle_input,) = re.findall(
        r"Exchange hashpartitioning.*\n(.*)", get_executed_plan(filtered_df)
    )
    assert "partial_bit_or" in shuffle_input
    assert_same_rows(filtered_df.filter("id < 1000"), skewed.filter("id < 1000"))
    assert filtered_df.count() < ROWS / 20


def test_versions_are_partially_deduplicated_before_shuffle(skewed):
    for deduped_df in (
        get_latest_rows(skewed, ["key"], ["id"]),
        deduplicate_by_key(skewed, ["key"]),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial",
            get_executed_plan(deduped_df),
        )


def test_delta_load_reads_only_fingerprint_column_from_target(spark, sample):
    run_df = spark.range(3).selectExpr(
        f"string(id) as {MEMBER_LOAD.key}", "localtimestamp() as insert_date"
    )
    plan = get_executed_plan(
        delta.compute_key_stats(
            run_df, member_list_delta_load(spark, sample), MEMBER_LOAD.key
        )
    )
    assert "ReadSchema: struct<memberlist_sha:string>" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        report_plan = get_executed_plan(
            configuration_report(*read_configurations(spark, sample))
        )
        weeks_plan = get_executed_plan(missing_timesheet_weeks(spark, sample))
    assert report_plan.count("EqualTo(config_type,ACE)") == report_plan.count(
        "FileScan"
    )
    assert (
        "struct<date:date,time_entry_id:bigint,member_id:bigint,landed_at:timestamp_ntz>"
        in weeks_plan
    )
