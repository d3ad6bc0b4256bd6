"""Compare the generic operators with brute-force implementations on skewed inputs."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when, xxhash64

from ledgersync.operators.components import connected_components
from ledgersync.operators.itemsets import Baskets
from ledgersync.operators.lookup import as_of_join, skew_aware_join
from ledgersync.operators.ranges import build_range_predicate
from ledgersync.operators.running import (
    add_running_totals,
    add_grouped_running_totals,
    add_row_number,
    running_max,
    running_min,
    running_sum,
)
from ledgersync.session import session_settings
from ledgersync.storage.frames import create_literal_df
from tests.compare import to_multiset, get_physical_plan


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs span several tasks, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def create_bigint_df(spark, rows, *columns):
    return create_literal_df(spark, rows, dict.fromkeys(columns, "bigint"))


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals_match_window_functions(spark, by, include_current):
    choice = Random(1).choice
    rows = [
        (choice([7, 7, 7, None, n % 40]), n, choice([None, None, -5, 3, n]))
        for n in range(400)
    ]
    df = create_bigint_df(spark, rows, "key", "at", "value")
    aggs = {
        "sum": running_sum("value"),
        "max": running_max("value"),
        "min": running_min("value"),
    }
    window = Window.partitionBy(*by).orderBy(desc("at"))
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    expected = df.withColumns(
        {name: getattr(F, name)("value").over(window) for name in aggs}
    )
    assert to_multiset(
        add_running_totals(df, by, [desc("at")], include_current, **aggs)
    ) == to_multiset(expected)


def test_grouped_running_totals_split_only_large_groups_across_partitions(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) AS key", "id AS value"
    )
    window_sum = F.sum("value").over(Window.partitionBy("key").orderBy("value"))
    result = add_grouped_running_totals(
        df, ["key"], ["value"], sum=running_sum("value")
    )
    assert to_multiset(result) == to_multiset(df.withColumn("sum", window_sum))
    rows = result.withColumn("task", spark_partition_id()).collect()
    partitions_per_key = Counter(
        key for key, _ in {(row.key, row.task) for row in rows}
    )
    assert partitions_per_key.pop(None) > 1 and set(partitions_per_key.values()) == {1}


def test_add_row_number_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=16).select(
        (col("id") * 0).alias("same")
    )
    numbered_df = add_row_number(duplicates_df, ["same"], "place")
    assert [row.place for row in numbered_df.collect()] == list(range(1, 4001))
    assert max(to_multiset(numbered_df.select(spark_partition_id())).values()) <= 1000


def test_skew_aware_join_lets_aqe_split_skewed_partitions(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(90_000).select(key, xxhash64("id").alias("payload"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_settings(spark, skew_join_conf):
        joined = skew_aware_join(df, df.groupBy("key").count(), ["key"])
        summary = joined.agg(F.sum("count"), F.max("payload"))
        assert summary.collect()[0][0] == 30_000**2 + 60_000
        assert "skew=true" in get_physical_plan(summary)


def test_as_of_join_matches_linear_search(spark):
    choice = Random(2).choice
    left_rows, history_rows = (
        [
            (choice([1, 1, 1, 2, 3, None]), choice([None, *range(25)]), n)
            for n in range(size)
        ]
        for size in (150, 100)
    )

    def find_latest_id(key, at):
        candidates = (
            r
            for r in history_rows
            if None not in (key, at, r[1]) and r[0] == key and r[1] <= at
        )
        return max(candidates, default=(None,) * 3)[2]

    left_df = create_bigint_df(spark, left_rows, "key", "at", "n")
    history_df = create_bigint_df(spark, history_rows, "key", "at", "id")
    joined = as_of_join(left_df, history_df, ["key"], ["at"], "match", prefer="id")
    assert to_multiset(joined, "n", "match.id") == Counter(
        (n, find_latest_id(key, at)) for key, at, n in left_rows
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = Random(3).sample(range(1000, 1200), 200)
    edges = [*zip(path_nodes, path_nodes[1:]), *((500, n) for n in range(100, 400))]
    edges += [(1, 2), (2, 3), (3, 1), (3, 1), (9, 9)]
    expected = {(n, 1000) for n in range(1001, 1200)} | {
        (n, 100) for n in (*range(101, 400), 500)
    }
    components = connected_components(create_bigint_df(spark, edges, "a", "b"))
    assert to_multiset(components) == Counter(expected | {(2, 1), (3, 1)})


@pytest.mark.parametrize("wide", [256, 4])
def test_itemsets_match_brute_force_regardless_of_wide_basket_threshold(spark, wide):
    rng, items_by_basket = Random(4), defaultdict(set)
    lines = [(rng.randrange(70), int(rng.expovariate(0.25)) % 12) for _ in range(330)]
    lines += [(basket, item) for basket in (100, 101) for item in range(13)]
    for basket, item in lines:
        items_by_basket[basket].add(item)
    support_counts = Counter(
        subset
        for items in items_by_basket.values()
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    baskets = Baskets(
        create_bigint_df(spark, lines, "txn", "sku"),
        ["txn"],
        "sku",
        min_count=3,
        wide=wide,
    )
    assert baskets.count == len(items_by_basket)
    assert to_multiset(baskets.pairs()) == Counter(
        (*pair, n, support_counts[pair[:1]], support_counts[pair[1:]])
        for pair, n in support_counts.items()
        if len(pair) == 2 and n >= 3
    )
    for min_count, largest_size in ((4, 4), (12, 2)):
        expected = sorted(
            (list(s), n)
            for s, n in support_counts.items()
            if len(s) > 1 and n >= min_count
        )
        assert max(len(items) for items, _ in expected) >= largest_size
        assert (
            sorted(map(tuple, baskets.frequent_sets(min_count).collect())) == expected
        )


def test_range_predicate_stays_selective_with_outlier_keys(spark):
    included = [-(2**63), 0, *range(10**12, 10**12 + 50), 2**63 - 1]
    excluded = [-(2**62), 2**62]
    keys_df = create_bigint_df(spark, [[key] for key in [*included, None]], "key")
    candidates_df = create_bigint_df(
        spark, [[key] for key in included + excluded], "key"
    )
    assert to_multiset(
        candidates_df.filter(build_range_predicate(keys_df, "key"))
    ) == Counter((key,) for key in included)
    assert candidates_df.filter(
        build_range_predicate(keys_df.filter("key IS NULL"), "key")
    ).isEmpty()
