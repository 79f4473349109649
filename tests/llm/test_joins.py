"""Test that joins spread a hot key (a third of all rows) across tasks without losing rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, spark_partition_id, when

from ordersieve.llm.joins import (
    join_wide_rows,
    join_skewed_groups,
    build_star_partitions,
)
from ordersieve.operators.skew import BROADCAST_LIMIT_SETTING
from ordersieve.session import settings
from tests.support import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    return spark.range(1000, 31_000).withColumn("group", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [-1, 1 << 26], ids=["full-filter", "sharp-filter"])
def test_bloom_filter_join_matches_plain_join(spark, how, limit):
    left = spark.range(5000).selectExpr("nullif(id % 4000, 7) as key", "id")
    right = spark.range(0, 6000, 7).selectExpr(
        "id as key", "explode(array(1, 2)) as fact"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        assert collect_sorted_rows(
            join_wide_rows(left, right, "key", how)
        ) == collect_sorted_rows(left.join(right, "key", how))


def test_hot_key_is_balanced_across_partitions(skewed, large_data_paths):
    group_counts = (
        skewed.where("group != 7").groupBy("group").agg(F.count("*").alias("holders"))
    )
    joined = join_skewed_groups(
        skewed, group_counts, "group", spread_by="id", how="left"
    )
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(group_counts, "group", "left")
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joined.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 8


def test_star_partitions_are_bounded_and_each_contain_the_hub(skewed):
    partitioned = build_star_partitions(
        skewed.selectExpr("group as hub", "id as member")
    )
    stats = partitioned.groupBy("hub", "slice").agg(
        F.count("*"), count_if(expr("hub = member"))
    )
    assert all(
        size < 110 and hub_count == 1
        for _, _, size, hub_count in collect_sorted_rows(stats)
    )
    assert collect_sorted_rows(
        partitioned.where("hub != member"), "member", "hub"
    ) == collect_sorted_rows(skewed)
