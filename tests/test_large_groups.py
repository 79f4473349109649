"""Test that skew-aware operators, which split large groups, match a single pass over each group."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id

from ordersieve.operators.components import connected_components
from ordersieve.operators.ordered import forward_fill, number_rows
from ordersieve.operators.redeliveries import find_overlapping_files
from ordersieve.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    SkewAwareGroups,
    skew_aware_join,
)
from ordersieve.operators.validation import valid_rows
from ordersieve.session import settings
from tests.support import (
    assert_same_rows,
    make_order,
    orders,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: about half hot-key rows, some null keys, mostly null values."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, "a", f"k{rng.randrange(40)}"]),
            position,
            position if rng.random() < 0.02 else None,
        )
        for position in range(1200)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, place int, value int")


def in_order(df) -> list[tuple]:
    return sorted(collect_sorted_rows(df), key=lambda row: row[1])


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(spark, both_paths, lopsided, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k1", 2), ("k1", 3), ("z", 4)], "key string, n int"
    )
    actual_df = skew_aware_join(
        lopsided, lookup_df, ["key"], how, spread_by=F.hash("place")
    )
    assert_same_rows(actual_df, lopsided.join(lookup_df, "key", how))


def test_aggregates_are_broadcast_only_within_size_limit(spark, lopsided):
    groups = SkewAwareGroups(lopsided, ["key"], spread_by=F.hash("place"))
    agg_df = groups.agg(repeat(lit("x"), 1000).alias("text"))
    for limit, is_broadcast in (("100000", True), ("10000", False)):
        with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            assert (
                "Broadcast" in get_physical_plan(groups.join(agg_df))
            ) == is_broadcast


def test_single_hot_key_is_distributed_across_partitions(spark, large_data_paths):
    df = spark.range(20_000).select(lit("hot").alias("key"), "id")
    groups = SkewAwareGroups(df, ["key"], spread_by=F.hash("id"))
    assert max_partition_fraction(groups.join(groups.agg(count("*").alias("n")))) < 0.3
    assert max_partition_fraction(number_rows(df, ["key"], ["id"])) < 0.3


def test_row_numbers_are_contiguous_across_partitions(both_paths, lopsided):
    rows = in_order(lopsided)
    group_sizes = Counter(key for key, _, _ in rows)
    running_counts = Counter()
    expected = []
    for key, position, value in rows:
        running_counts[key] += 1
        expected.append((key, position, value, running_counts[key], group_sizes[key]))
    assert in_order(number_rows(lopsided, ["key"], ["place"])) == expected


def test_number_rows_supports_weighted_rows(lopsided):
    weighted_df = lopsided.select(
        "key", "place", (col("place") % 5 + 1).alias("copies")
    )
    group_sizes, last_positions = Counter(), []
    for key, _, copies in in_order(weighted_df):
        group_sizes[key] += copies
        last_positions.append((key, group_sizes[key]))
    numbered_rows = in_order(
        number_rows(weighted_df, ["key"], ["place"], copies="copies")
    )
    assert [row[3:] for row in numbered_rows] == [
        (last, group_sizes[key]) for key, last in last_positions
    ]


def test_forward_fill_propagates_across_partitions(both_paths, lopsided):
    last_non_null, expected = {}, []
    for key, position, value in in_order(lopsided):
        if value is not None:
            last_non_null[key] = value
        expected.append((key, position, last_non_null.get(key)))
    assert in_order(forward_fill(lopsided, ["key"], ["place"], ["value"])) == expected


def test_connected_components_on_chain_star_and_ring_graphs(spark, both_paths):
    graphs = {
        "chain": [(n, n + 1) for n in range(150)],
        "star": [(99, n) for n in range(60)],
        "ring": [(n, (n + 1) % 9) for n in range(9)] * 2,
    }
    edges = [
        (f"{graph}{a}", f"{graph}{b}")
        for graph, pairs in graphs.items()
        for a, b in pairs
    ]
    nodes_by_graph = defaultdict(set)
    for graph, pairs in graphs.items():
        nodes_by_graph[graph].update(
            f"{graph}{node}" for pair in pairs for node in pair
        )
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in nodes_by_graph.values()
        for node in nodes
    ]
    actual_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert collect_sorted_rows(actual_df, "node", "component", "size") == sorted(
        expected
    )


def test_finds_overlapping_files_across_tiles(spark):
    keys_by_file = {
        f"{n:02}.csv": {"all", f"third {n % 3}", f"own {n}"} for n in range(12)
    }
    rows = [
        make_order(source_file=name, order_id=key)
        for name in keys_by_file
        for key in keys_by_file[name]
    ]
    actual_df = find_overlapping_files(
        valid_rows(orders(spark, *rows)), files_per_tile=3
    )
    expected = [
        (a, b, len(keys_by_file[a] & keys_by_file[b]))
        for a, b in combinations(keys_by_file, 2)
    ]
    assert collect_sorted_rows(actual_df, "file_a", "file_b", "shared_keys") == expected
