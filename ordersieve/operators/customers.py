"""Customer attributes, address history and entity resolution derived from valid order rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    lag,
    lead,
    least,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    substr,
    xxhash64,
)

from ordersieve.functions.values import non_empty_or_default
from ordersieve.operators.components import cluster_members
from ordersieve.operators.dedup import get_current_rows, keep_last
from ordersieve.operators.ordered import forward_fill
from ordersieve.schema import ARRIVAL_SORT_KEY, LINE_ID
from ordersieve.workspace import checkpoint

CUSTOMER_FIELDS = (
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
)
ADDRESS_FIELDS = ("city", "state", "postal_code")


def fill_customer_fields(valid_df: DataFrame) -> DataFrame:
    """Forward-fill blank customer fields from the customer's last non-blank value."""
    sort_keys = ["order_date", *LINE_ID]
    null_count = sum(col(field).isNull().cast("int") for field in CUSTOMER_FIELDS)
    customer_cols = [
        non_empty_or_default(field).alias(field) for field in CUSTOMER_FIELDS
    ]
    customers_df = valid_df.select(
        *LINE_ID, "customer_id", "order_date", *customer_cols
    )
    counted_df = customers_df.withColumn("blanks", null_count)
    filled_df = forward_fill(counted_df, ["customer_id"], sort_keys, CUSTOMER_FIELDS)
    return filled_df.withColumn("filled_fields", col("blanks") - null_count).drop(
        "blanks"
    )


def address_history(valid_df: DataFrame, are_current: bool = False) -> DataFrame:
    """Build each customer's address history as contiguous validity periods (SCD Type 2).

    ``valid_to`` is null for the latest address. Set ``are_current`` if the input has already been
    deduplicated with ``get_current_rows``.
    """
    address_cols = [
        non_empty_or_default(field).alias(field) for field in ADDRESS_FIELDS
    ]
    addresses_df = (
        (valid_df if are_current else get_current_rows(valid_df, ADDRESS_FIELDS))
        .select("customer_id", "order_date", *ARRIVAL_SORT_KEY, *address_cols)
        .dropna(subset=ADDRESS_FIELDS)
    )
    # Keep at most one row per customer per day, which bounds the size of the window partitions.
    daily_df = keep_last(addresses_df, ["customer_id", "order_date"], ARRIVAL_SORT_KEY)
    window = Window.partitionBy("customer_id").orderBy("order_date")
    is_unchanged = struct(*ADDRESS_FIELDS).eqNullSafe(
        lag(struct(*ADDRESS_FIELDS)).over(window)
    )
    changes_df = daily_df.withColumn("stayed", is_unchanged).where(~col("stayed"))
    return changes_df.select(
        "customer_id",
        row_number().over(window).alias("version"),
        *ADDRESS_FIELDS,
        col("order_date").alias("valid_from"),
        lead("order_date").over(window).alias("valid_to"),
    )


def cluster_customer_ids(valid_df: DataFrame) -> DataFrame:
    """Cluster customer ids that are transitively linked by a shared name and postal code."""
    match_keys_df = checkpoint(
        valid_df.select("customer_id", *_name_and_postal_code()).distinct()
    )
    clusters_df = cluster_members(
        match_keys_df, "customer_id", ["name", "postal_code"], F.hash("customer_id")
    )
    return clusters_df.withColumnRenamed("cluster", "master_id")


def find_similar_names(valid_df: DataFrame) -> DataFrame:
    """Find pairs of lowercased names with the same postal code and an edit distance of exactly 1.

    Avoids an all-pairs comparison by indexing each name by its single-character deletion variants.
    Two names are one edit apart if and only if one is a deletion variant of the other, or both
    yield the same variant at the same position. Barring hash collisions, the join therefore
    produces only true matches.
    """
    counts_df = (
        valid_df.select(*_name_and_postal_code())
        .dropna()
        .groupBy("postal_code", "name")
        .count()
    )
    names_df = checkpoint(counts_df.withColumn("id", monotonically_increasing_id()))

    position = col("gap")
    variant = concat(left("name", position - 1), substr("name", position + 1))
    positions_df = names_df.withColumn("gap", explode(sequence(lit(1), length("name"))))
    substitution_index = positions_df.select(
        "id", xxhash64("postal_code", variant, position).alias("slot")
    )
    deletion_index = positions_df.select(
        "id", xxhash64("postal_code", variant).alias("slot")
    )
    name_index = names_df.select("id", xxhash64("postal_code", "name").alias("slot"))

    def join_on_hash(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark's size estimates ignore explode, so it might otherwise
        # broadcast a large index.
        hinted_df = right_df.toDF("b", "slot").hint("merge")
        return left_df.toDF("a", "slot").join(hinted_df, "slot").drop("slot")

    pairs_df = (
        join_on_hash(substitution_index, substitution_index)
        .where("a < b")
        .union(join_on_hash(deletion_index, name_index))
        .distinct()
    )
    record = struct("name", "postal_code", "count")
    candidates_df = pairs_df.join(
        names_df.select(col("id").alias("a"), record.alias("x")), "a"
    ).join(names_df.select(col("id").alias("b"), record.alias("y")), "b")
    # Verify each candidate pair against the actual values to rule out hash collisions.
    matches_df = candidates_df.where(
        "x.postal_code = y.postal_code AND levenshtein(x.name, y.name, 1) = 1"
    )
    first = least("x", "y")
    second = greatest("x", "y")
    return matches_df.select(
        first["postal_code"].alias("postal_code"),
        first["name"].alias("name_a"),
        second["name"].alias("name_b"),
        first["count"].alias("rows_a"),
        second["count"].alias("rows_b"),
    )


def _name_and_postal_code() -> list[Column]:
    name = lower(non_empty_or_default("customer_name"))
    return [
        name.alias("name"),
        non_empty_or_default("postal_code").alias("postal_code"),
    ]
