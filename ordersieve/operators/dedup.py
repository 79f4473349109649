"""Duplicate detection and deduplication by key.

The retained row is always chosen by an explicit ordering, so results are deterministic across
reruns and storage layouts. Groups are reduced with map-side partial aggregation instead of window
functions, so a hot key with millions of duplicates does not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from ordersieve.functions.values import (
    finite_or_null,
    is_finite,
    matching_condition_names,
    total,
)
from ordersieve.operators.frames import hash_prefixed_keys
from ordersieve.operators.sifting import split_by_bloom_filter
from ordersieve.operators.skew import (
    SkewAwareGroups,
    fits_broadcast,
    estimate_table_bytes,
)
from ordersieve.schema import (
    BUSINESS_KEY,
    ARRIVAL_SORT_KEY,
    NON_KEY_FIELDS,
    FILE_BUSINESS_KEY,
)
from ordersieve.workspace import checkpoint, checkpoint_with_metrics


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, sorting by ``order`` and breaking ties on the other columns.

    If ``count_as`` is given, add a column of that name with the number of input rows per key.
    """
    return _keep_one_per_key(rows, keys, order, F.min, count_as)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the last row per key, using the same ordering and arguments as ``keep_first``."""
    return _keep_one_per_key(rows, keys, order, F.max, count_as)


def _keep_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    deduped_df = rows.groupBy(*hash_prefixed_keys(*keys)).agg(
        agg_func(struct(*order, *other_cols)).alias("_row"), count("*").alias("_copies")
    )
    columns = [
        name if name in keys else col("_row")[name].alias(name) for name in rows.columns
    ]
    return deduped_df.select(
        *columns, *([col("_copies").alias(count_as)] if count_as else [])
    )


def clean_rows(valid_df: DataFrame) -> DataFrame:
    """Deduplicate within each file, keeping the first line for each business key."""
    return keep_first(valid_df, FILE_BUSINESS_KEY, ["line_no"])


def get_current_rows(
    valid_df: DataFrame,
    value_cols: Sequence[str] = NON_KEY_FIELDS,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate across files, keeping the most recently arrived row for each business key.

    Only the business key, arrival sort key and ``value_cols`` are shuffled. ``valid_rows`` is the
    number of input rows per key. If ``store`` (from ``scratch_tables``) is given, only potential
    duplicates are shuffled, and the result is materialized eagerly so it can be reused.
    """
    projected_df = valid_df.select(*BUSINESS_KEY, *value_cols, *ARRIVAL_SORT_KEY)
    if store is None:
        return keep_last(
            projected_df, BUSINESS_KEY, ARRIVAL_SORT_KEY, count_as="valid_rows"
        )
    stored_df = store(projected_df)
    key_hash = xxhash64(*BUSINESS_KEY)
    duplicate_hashes_df = find_duplicate_keys(
        stored_df.select(key_hash.alias("hashed")), ["hashed"]
    ).drop("copies")
    duplicate_hashes_df, metrics = checkpoint_with_metrics(
        duplicate_hashes_df, count=count("*")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        stored_df, key_hash, duplicate_hashes_df, metrics["count"]
    )
    unique_df = unique_df.withColumn("valid_rows", lit(1))
    return unique_df.unionByName(store(get_current_rows(candidates_df, value_cols)))


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str] = FILE_BUSINESS_KEY
) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return rows.groupBy(*keys).agg(count("*").alias("copies")).where(col("copies") > 1)


def duplicate_rows(
    valid_df: DataFrame, keys: Sequence[str] = FILE_BUSINESS_KEY
) -> DataFrame:
    """Return all rows with a duplicate key, including first occurrences; key columns come first."""
    groups = SkewAwareGroups(valid_df, keys)
    duplicate_keys_df = groups.agg(count("*").alias("copies")).where(col("copies") > 1)
    return groups.join(duplicate_keys_df, "left_semi")


def split_duplicates(
    valid_df: DataFrame,
    scope: Sequence[str] = ("source_file",),
    order: Sequence[str] = ("line_no",),
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows and all rows that belong to a duplicate group.

    Rows with the same ``scope`` and business key are duplicates. The first by ``order``, which must
    be unique within a group, is retained and flagged with ``is_clean`` in the second result.

    Both results share a single aggregation over the keys. Only potential duplicates are shuffled,
    and at most once, however often the results are read.
    """
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    keys = [*scope, *BUSINESS_KEY]
    key_counts_df = SkewAwareGroups(valid_df, keys).agg(
        count("*").alias("_copies"), F.min(sort_key).alias("_first")
    )
    duplicate_keys_df = key_counts_df.where("_copies > 1").drop("_copies")
    duplicate_keys_df, metrics = checkpoint_with_metrics(
        duplicate_keys_df,
        count=count("*"),
        size=estimate_table_bytes(duplicate_keys_df, duplicate_keys_df.columns),
    )
    if fits_broadcast(valid_df.sparkSession, metrics["size"]):
        joined_df = SkewAwareGroups(valid_df, keys).join(duplicate_keys_df, "left")
        unique_df = valid_df.limit(0)
    else:
        key_hash = xxhash64(*keys)
        candidates_df, unique_df = split_by_bloom_filter(
            valid_df, key_hash, duplicate_keys_df.select(key_hash), metrics["count"]
        )
        joined_df = checkpoint(
            SkewAwareGroups(candidates_df, keys).join(duplicate_keys_df, "left")
        )
    is_unique = col("_first").isNull()
    is_first = col("_first") == sort_key
    return (
        joined_df.where(is_unique | is_first)
        .select(*valid_df.columns)
        .union(unique_df),
        joined_df.where(~is_unique).select(
            *valid_df.columns, is_first.alias("is_clean")
        ),
    )


def find_key_conflicts(valid_df: DataFrame) -> DataFrame:
    """Return the row count, variant count and differing fields per key duplicated within a file."""
    variants_df = (
        duplicate_rows(valid_df).groupBy(*FILE_BUSINESS_KEY, *NON_KEY_FIELDS).count()
    )
    # Wrap each field in a struct so that min and max compare nulls instead of ignoring them.
    conflict_conditions = {
        field: F.min(struct(field)) != F.max(struct(field)) for field in NON_KEY_FIELDS
    }
    return variants_df.groupBy(*FILE_BUSINESS_KEY).agg(
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
        matching_condition_names(conflict_conditions).alias("differing_fields"),
    )


def deduplication_losses(valid_df: DataFrame) -> DataFrame:
    """Summarize the rows and sales that ``clean_rows`` drops from each file with duplicates.

    A dropped row whose amount differs from the retained row's was probably a separate purchase, so
    these rows are also reported separately.
    """
    groups = SkewAwareGroups(valid_df, FILE_BUSINESS_KEY)
    retained_df = groups.agg(
        count("*").alias("copies"),
        F.min("line_no").alias("kept_line"),
        min_by("sales", "line_no").alias("kept_sales"),
    ).where(col("copies") > 1)
    dropped_df = groups.join(retained_df).where(col("line_no") > col("kept_line"))
    amount_differs = ~col("sales").eqNullSafe(col("kept_sales"))
    return dropped_df.groupBy("source_file").agg(
        count("*").alias("dropped_rows"),
        total(finite_or_null("sales")).alias("dropped_sales"),
        count_if(amount_differs).alias("other_amount_rows"),
        total(when(amount_differs, finite_or_null("sales"))).alias(
            "other_amount_sales"
        ),
    )


def find_duplicate_orders(valid_df: DataFrame) -> DataFrame:
    """Find distinct orders with the same customer, product, date, quantity and sales amount."""
    # The grouping columns cover the rest of the business key, so order ids are unique per group.
    return (
        get_current_rows(valid_df, ["quantity", "sales"])
        .where(is_finite("sales"))
        .groupBy(
            *hash_prefixed_keys(
                "customer_id", "product_id", "order_date", "quantity", "sales"
            )
        )
        .agg(
            count("*").alias("orders"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
        )
        .where(col("orders") > 1)
        .withColumn("excess_sales", col("sales") * (col("orders") - 1))
        .drop("_hash")
    )
