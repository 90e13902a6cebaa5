"""Tests that the shared query plan helpers return correct results and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatewright.plans.graph import connected_components, find_nearest_sources
from gatewright.plans.ids import NUM_STRIPES, assign_surrogate_ids
from gatewright.plans.joins import lookup, lookup_catalog
from gatewright.plans.ordered import (
    RunningLast,
    RunningSum,
    top_n_per_key,
    find_nth_smallest,
    with_running_aggregates,
)
from tests.support import (
    collect_by_key,
    losing_executors,
    get_physical_plan,
    rows,
    settings,
    values,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 50% of rows have key 0 and 10% have a null key."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 97 END")
    return spark.range(6000, numPartitions=3).withColumn("key", key)


def largest_share(df) -> float:
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return partition_sizes[-1] / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, large_plans, how):
    lookup_df = spark.range(100).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("value")
    )
    assert rows(lookup(skewed, lookup_df, "key", "id", how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_handles_mismatched_join_key_types_at_any_size(
    spark, skewed, either_plans
):
    lookup_df = spark.range(97).select(
        F.col("id").cast("int").alias("key"), F.col("id").alias("value")
    )
    assert rows(lookup(skewed, lookup_df, "key", "id")) == rows(
        skewed.join(lookup_df, "key", "left")
    )


def test_salted_lookup_distributes_hot_key(spark, skewed, large_plans):
    lookup_df = spark.range(97).select(F.col("id").alias("key"))
    assert largest_share(lookup(skewed, lookup_df, "key", "id")) < 0.4
    assert largest_share(skewed.join(lookup_df, "key", "left")) > 0.5


def test_lookup_broadcasts_only_within_size_threshold(spark):
    large_df = spark.range(10**7)
    small_df = spark.range(100)
    for join_fn in (lookup, lookup_catalog):
        assert "SortMergeJoin" not in get_physical_plan(
            join_fn(large_df, small_df, "id", "id")
        )
        assert "SortMergeJoin" in get_physical_plan(
            join_fn(large_df, large_df, "id", "id")
        )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_prefilters_large_table_with_broadcast_semi_join(spark, how):
    small_df = spark.range(-2, 3)
    large_df = spark.range(5_000_000).withColumn("twice", F.col("id") * 2)
    joined_df = lookup(small_df, large_df, "id", "id", how)
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(small_df.join(large_df.filter("id < 9"), "id", how))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, either_plans, keys):
    sparse_col = F.when(F.col("id") % 2500 == 2, F.col("id"))
    window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        F.coalesce(F.sum(sparse_col).over(window), F.lit(0)),
        F.last(sparse_col, True).over(window),
    )
    assert rows(
        with_running_aggregates(
            skewed,
            keys,
            ["id"],
            total=RunningSum(sparse_col),
            latest=RunningLast(sparse_col),
        )
    ) == rows(expected_df)


def test_running_aggregates_distribute_hot_key(spark, skewed, large_plans):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = with_running_aggregates(
            skewed, ["key"], ["id"], number=RunningSum(F.lit(1))
        )
    # Each task that aggregated a block wrote one file, so rows per file equals rows per task.
    rows_per_task = values(
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count(),
        "count",
    )
    assert max(rows_per_task) < 0.1 * sum(rows_per_task)


def test_salting_ids_and_running_aggregates_are_deterministic_under_executor_loss(
    spark, skewed, large_plans
):
    def run_pipeline() -> Counter:
        joined_df = lookup(
            skewed, spark.range(97).selectExpr("id AS key", "id AS value"), "key", "id"
        )
        totals_df = with_running_aggregates(
            joined_df, ["key"], ["id"], total=RunningSum(F.col("value"))
        ).withColumnRenamed("id", "row")
        return rows(assign_surrogate_ids(totals_df, F.lit(0), "row"))

    with losing_executors(spark):
        result_with_failures = run_pipeline()
    assert result_with_failures == run_pipeline()


def test_find_nth_smallest_handles_skewed_distribution(spark):
    sorted_values = [-(2**63), -7, *range(0, 90_000, 9), 2**40, 2**40, 2**63 - 1]
    df = spark.createDataFrame(
        [(value,) for value in reversed(sorted_values)], "id long"
    )
    positions = [0, 1, 5000, *range(len(sorted_values) - 3, len(sorted_values) + 1)]
    assert [find_nth_smallest(df, "id", pos) for pos in positions] == [
        [*sorted_values, None][pos] for pos in positions
    ]


@pytest.mark.parametrize("count", [3, 2000])
def test_top_n_per_key_below_and_above_window_group_limit_threshold(skewed, count):
    ranked_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    assert rows(top_n_per_key(skewed, ["key"], [F.desc("id")], count)) == rows(
        ranked_df.filter(F.col("position") <= count)
    )


def test_surrogate_ids_are_unique_compact_and_deterministic(spark):
    keys_df = spark.range(100_000).select(F.xxhash64("id").alias("key"))
    ids = collect_by_key(
        assign_surrogate_ids(keys_df, F.lit(77), "key", F.col("key") > 0), "key", "id"
    )
    new_ids = [new_id for key, new_id in ids.items() if key > 0]
    assert (
        len(set(new_ids)) == len(new_ids)
        and 77 < min(new_ids)
        and max(new_ids) < 3 * len(new_ids) + NUM_STRIPES
    )
    assert all(new_id is None for key, new_id in ids.items() if key <= 0)
    assert (
        collect_by_key(
            assign_surrogate_ids(
                keys_df.repartition(7), F.lit(77), "key", F.col("key") > 0
            ),
            "key",
            "id",
        )
        == ids
    )


def test_connected_components_of_chain_star_and_ring(spark, either_plans):
    nodes = random.Random(0).sample(range(-500, 500), 700)
    chain = nodes[:300]
    star = nodes[300:650]
    ring = nodes[650:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "node long, neighbour long")
    )
    assert collect_by_key(result_df, "node", "component") == {
        node: min(component) for component in (chain, star, ring) for node in component
    }


def test_find_nearest_sources_breaks_ties_by_lowest_source(spark, large_plans):
    path = [(node + step, node) for node in range(6) for step in (0, 1)]
    edges_df = spark.createDataFrame([*path, (50, 50), (51, 50)], "node long, via long")
    result_df = find_nearest_sources(
        edges_df,
        spark.createDataFrame(
            [(0, "b"), (6, "a"), (6, "c")], "node long, source string"
        ),
    )
    expected = [
        (0, 1, "b"),
        (1, 2, "b"),
        (2, 3, "b"),
        (3, 4, "a"),
        (4, 3, "a"),
        (5, 2, "a"),
        (6, 1, "a"),
    ]
    assert rows(result_df, "node", "hops", "source") == Counter(expected)
