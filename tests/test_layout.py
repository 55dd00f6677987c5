"""Tests for partitioning, skew handling and physical query plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tallymill import limits
from tallymill.operators.ranking import rank_all, running_totals, top_k_per_group
from tallymill.operators.skew import repartition_with_salt, lookup_join, salted_join
from tallymill.plans import classifiers, clustering, connections, ratings, text
from tests.support import physical_plan, rows, settings


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows where a third have key 0 and some have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 100 != 1, row_id % 500)
    return spark.range(9000, numPartitions=16).withColumns(
        {"key": key, "n": row_id % 7}
    )


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def count_operators(df, name):
    return len(re.findall(rf"^\(\d+\) {name}", physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_function(skewed, either_layout, by):
    window = Window.partitionBy(*by)
    running = F.sum("n").over(window.orderBy(desc("id")))
    total = F.sum("n").over(window)
    expected = skewed.withColumns({"running_n": running, "total_n": total})
    assert rows(running_totals(skewed, ["n"], [desc("id")], by)) == rows(expected)


def test_global_ranking_is_distributed_across_partitions(spark, skewed, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(rank_all(skewed, ["id"]).filter("rank > 0")) < 0.2


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    plan = physical_plan(top_k_per_group(skewed, 3, ["key"], ["id"]))
    assert re.search(r"row_number\(\), 3, Partial", plan)


def test_top_k_per_group_handles_k_too_large_for_limit_pushdown(skewed, as_if_large):
    top_df = top_k_per_group(skewed, 2000, ["key"], ["id"]).filter("key = 0")
    ids = [row_id for (row_id,) in rows(skewed.filter("key = 0"), "id")]
    assert rows(top_df, "rank", "id") == list(enumerate(ids[:2000], 1))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup = spark.range(300).selectExpr("id AS key", "-id AS value")
    assert rows(salted_join(skewed, lookup, "key", how)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup = spark.range(500).selectExpr("id AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(skewed.join(lookup, "key")) > 1 / 3
        assert largest_task_share(salted_join(skewed, lookup, "key")) < 0.12


def test_salted_repartition_colocates_rare_keys_and_splits_hot_key(
    spark, skewed, as_if_large
):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        repartitioned = repartition_with_salt(skewed, "key")
        assert rows(repartitioned) == rows(skewed)
        assert largest_task_share(repartitioned) < 0.12
        key_partitions = repartitioned.select("key", spark_partition_id()).distinct()
        assert key_partitions.groupBy("key").count().filter("count > 1").count() <= 32


def test_lookup_join_broadcasts_only_within_size_threshold(spark, skewed, as_if_large):
    with settings(spark, {limits.BROADCAST_BYTES_KEY: str(64 * 100)}):
        for size, expected_broadcasts in [(100, 1), (101, 0)]:
            joined = lookup_join(
                skewed, spark.range(size).selectExpr("id AS key"), "key"
            )
            assert count_operators(joined, "BroadcastExchange") == expected_broadcasts


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (text.word_tokens, 0),
        (clustering.kmeans_assign_points, 0),
        (ratings.ratings_train_test_split, 0),
        (connections.connections_preview, 0),
        (text.top_words, 1),
        (ratings.mean_ratings_by_key, 1),
        (connections.connection_feature_statistics, 1),
        (connections.approx_traffic_quantiles, 1),
        (text.file_text_statistics, 2),
        (text.approx_vocabulary_size, 2),
        (ratings.rating_baseline_mae, 2),
        (connections.attack_share_by_service, 2),
        (classifiers.majority_baseline_accuracy, 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_udfs_or_joins(
    spark, tables, query, shuffles
):
    result = query(spark, tables)
    assert (count_operators(result, "Scan"), count_operators(result, "Exchange")) == (
        1,
        shuffles,
    )
    assert not re.search("Python|Arrow|Join|Cartesian", physical_plan(result))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables):
    plan = physical_plan(ratings.top_items_by_mean(spark, tables))
    assert "GreaterThanOrEqual(rating,1)" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:int,user_id:bigint>" in plan


def test_keywords_are_filtered_before_shuffle(spark, tables):
    plan = physical_plan(text.keyword_counts(spark, tables))
    assert plan.index("Shakespeare") < plan.index("partial_count")
