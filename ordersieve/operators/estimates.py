"""Single-pass approximations using mergeable sketches, for when exact results aren't worth a shuffle.

Each scan task produces its own sketches, and a large scan can have a million tasks. Sketches are
therefore merged in two stages: first within a fixed number of groups, then across groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    trim,
    trunc,
    xxhash64,
)

from ordersieve.functions.times import format_month, utc_date
from ordersieve.functions.values import non_empty_or_default, finite_or_null, total
from ordersieve.schema import BUSINESS_KEY

AMOUNT_FIELDS = ("sales", "quantity", "discount", "profit")
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# At this size, the normalized rank error is below 0.1% with 99% confidence.
_KLL_SIZE = 4096

# With this many counters, the frequency error is below 0.1% of the total row count.
_FREQUENT_ITEM_COUNTERS = 4096

_NUM_MERGE_GROUPS = 256


def distinct_counts_by_month(valid_df: DataFrame) -> DataFrame:
    """Estimate distinct keys, orders, customers and products per arrival month and overall."""
    key_hashes = {
        "business_keys": xxhash64(*BUSINESS_KEY),
        "orders": xxhash64("order_id"),
        "customers": xxhash64("customer_id"),
        "products": xxhash64("product_id"),
    }
    month = trunc(utc_date("arrived_at"), "month").alias("month")
    partial_df = valid_df.groupBy(month, _merge_group()).agg(
        count("*").alias("valid_rows"),
        *[
            hll_sketch_agg(key_hash, _HLL_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ],
    )
    final_aggs = [
        total("valid_rows").alias("valid_rows"),
        *[
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in key_hashes
        ],
    ]
    monthly_df = partial_df.groupBy(format_month("month").alias("period")).agg(
        *final_aggs
    )
    return monthly_df.unionByName(
        partial_df.agg(lit("all").alias("period"), *final_aggs)
    )


def amount_quantiles(valid_df: DataFrame) -> DataFrame:
    """Estimate quantiles of each amount field per category, ignoring non-finite values."""
    amount_cols = [
        finite_or_null(field).cast("double").alias(field) for field in AMOUNT_FIELDS
    ]
    sketch_aggs = [
        struct(
            lit(field).alias("field"),
            count(field).alias("value_count"),
            kll_sketch_agg_double(field, _KLL_SIZE).alias("sketch"),
        )
        for field in AMOUNT_FIELDS
    ]
    quantile_cols = [
        kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        valid_df.select(
            non_empty_or_default("category", "unknown").alias("category"), *amount_cols
        )
        .groupBy("category", _merge_group())
        .agg(array(*sketch_aggs).alias("summaries"))
        .select("category", inline("summaries"))
        .where(col("value_count") > 0)
        .groupBy("category", "field")
        .agg(
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .select("category", "field", "value_count", *quantile_cols)
    )


def find_hot_keys(raw_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the files, orders, customers and products with at least ``min_share`` of all rows.

    There are no false negatives, but values with a share as low as ``min_share - 0.002`` may also
    be reported.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.005 and 1")
    id_cols = {
        field: trim(field) for field in ("order_id", "customer_id", "product_id")
    }
    key_cols = {"source_file": col("source_file"), **id_cols}
    n_counters = lit(_FREQUENT_ITEM_COUNTERS)
    k = lit(int(2 / min_share))

    def call_top_k(phase: str, *args: Column) -> Column:
        return call_function(f"approx_top_k_{phase}", *args)

    partial_df = raw_df.groupBy(_merge_group()).agg(
        count("*").alias("rows"),
        *[
            call_top_k("accumulate", column, n_counters).alias(field)
            for field, column in key_cols.items()
        ],
    )
    # Group by field to merge: a global aggregation fails in any task that has no input sketch.
    top_items = call_top_k(
        "estimate", call_top_k("combine", col("sketch"), n_counters), k
    )
    return (
        partial_df.unpivot("rows", list(key_cols), "field", "sketch")
        .groupBy("field")
        .agg(top_items.alias("items"), F.sum("rows").alias("total_rows"))
        .select("field", inline("items").alias("value", "estimated_rows"), "total_rows")
        .where(col("value") != "")
        .where(col("estimated_rows") >= (min_share - 0.001) * col("total_rows"))
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")
