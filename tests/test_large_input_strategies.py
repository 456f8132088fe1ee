"""Tests for the skew-aware joins and running totals that distribute hot keys and large groups across tasks."""

import itertools
import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.pairs import count_pairs, drop_rare_pairs
from pricegrove.operators.ranking import with_row_numbers, with_running_totals
from pricegrove.operators.staging import (
    repartition_for_parallelism,
    repartition_by_size,
    checkpoint_with_stats,
)
from pricegrove.session import (
    BROADCAST_BYTES,
    PARTITION_BYTES,
    SLICE_ROWS,
    new_work_folder,
    get_shared_folder,
    get_task_slots,
)
from tests.support import assert_same_rows, limits, shuffled_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows have join key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 500)
    return spark.range(4000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )


def test_checkpoint_with_stats_reports_row_count_and_size(spark):
    staged = checkpoint_with_stats(
        spark.range(10).withColumn("text", F.repeat(F.lit("é"), 1000))
    )
    assert staged.rows == 10 and 20_000 <= staged.size < 21_000
    empty = checkpoint_with_stats(spark.range(10).where("id < 0"))
    assert (empty.rows, empty.size) == (0, 0)


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second and first.startswith(get_shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared"
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    df = spark.range(100, numPartitions=get_task_slots(spark))
    assert repartition_for_parallelism(df, "id") is df
    assert repartition_for_parallelism(
        df.coalesce(1), "id"
    ).rdd.getNumPartitions() == get_task_slots(spark)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 20])
def test_skew_aware_join_matches_plain_join_for_both_strategies(
    spark, facts, table, how, broadcast_bytes
):
    with limits(spark, {BROADCAST_BYTES: broadcast_bytes}):
        joined_df = skew_aware_join(facts, table, ["key"], how)
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (
        broadcast_bytes < 1 << 20
    )
    assert_same_rows(joined_df, facts.join(table, "key", how))


def test_small_subset_of_large_table_is_broadcast(spark, facts, table):
    lookup_df = checkpoint_with_stats(table)
    with limits(spark, {BROADCAST_BYTES: lookup_df.size // 2}):
        assert "SortMergeJoin" in get_executed_plan(
            skew_aware_join(facts, lookup_df, ["key"])
        )
        assert "SortMergeJoin" not in get_executed_plan(
            skew_aware_join(facts, lookup_df.where(F.col("key") < 5), ["key"])
        )


def test_common_pair_listings_are_not_shuffled_when_pair_table_exceeds_broadcast_limit(
    spark,
):
    model_expr = "if(id < 18000, id % 3, id div 5 + 10)"
    listings = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "'alba' AS brand", f"string({model_expr}) AS model"
    )
    with limits(spark, {BROADCAST_BYTES: 4000}):
        filtered_df = drop_rare_pairs(listings, count_pairs(listings))
    with shuffled_rows(spark) as shuffle_counts:
        assert filtered_df.toArrow().num_rows == 20_000
    assert max(shuffle_counts) == 2000


def test_hot_key_is_distributed_across_partitions(spark, facts, table):
    with limits(spark, {BROADCAST_BYTES: 0}):
        joined_df = skew_aware_join(facts, table, ["key"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        hot_key_counts = (
            joined_df.groupBy(F.spark_partition_id(), "key")
            .count()
            .where("key = 0")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row["count"] for row in hot_key_counts) <= 1000


@pytest.mark.parametrize("slice_rows", [17, 10_000])
def test_running_totals_match_python_reference(spark, slice_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), position, rng.randint(-5, 5))
        for position in rng.sample(range(1000), 300)
    ]
    expected = []
    for _, group_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        group_rows = list(group_rows)
        prefix_sums = list(
            itertools.accumulate((row[2] for row in group_rows), initial=0)
        )
        expected += [
            (*row, preceding_sum, prefix_sums[-1])
            for row, preceding_sum in zip(group_rows, prefix_sums)
        ]

    df = spark.createDataFrame(rows, "group string, place int, amount int")
    with limits(spark, {SLICE_ROWS: slice_rows}):
        assert_same_rows(
            with_running_totals(df, ["group"], ["place"], {"sum": F.col("amount")}),
            expected,
        )


def test_row_numbers_follow_code_point_order(spark):
    texts = ["", " ", "B", "a", "É", "\N{FULLWIDTH DIGIT ONE}", "\N{AUTOMOBILE}"]
    df = spark.createDataFrame([(text,) for text in reversed(texts)], "text string")
    with limits(spark, {SLICE_ROWS: 2}):
        assert_same_rows(
            with_row_numbers(df, [], ["text"], "number"), zip(texts, itertools.count(1))
        )
    assert with_row_numbers(df.limit(0), [], ["text"], "number").count() == 0


def test_numeric_table_is_repartitioned_by_size(spark):
    df = spark.range(1000 * get_task_slots(spark), numPartitions=get_task_slots(spark))
    assert repartition_by_size(df, "id") is df
    with limits(spark, {PARTITION_BYTES: 16 * 250}):
        partition_sizes = repartition_by_size(df, "id").rdd.glom().map(len).collect()
    assert sum(partition_sizes) == df.count() and max(partition_sizes) < 350
