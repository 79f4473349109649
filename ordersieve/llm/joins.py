"""Joins that avoid shuffling document text where possible and handle skewed keys.

Each join uses the same plan at any scale and only broadcasts data of bounded size:

- A Bloom filter (``ordersieve.operators.sifting``) identifies rows that cannot have a match.
- Hot keys are salted in proportion to their row count. The target number of rows per salt is at
  least ``_MIN_ROWS_PER_SALT`` and at least 1 / ``_MAX_SALTS`` of all rows, so fewer than
  ``_MAX_SALTS`` keys are ever salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ordersieve.functions.values import total
from ordersieve.operators.sifting import split_by_bloom_filter
from ordersieve.workspace import checkpoint_with_metrics

_MIN_ROWS_PER_SALT = 64
_MAX_SALTS = 50_000


def join_wide_rows(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join wide rows to a lookup table that matches a subset of them, using a Bloom filter.

    ``how`` is inner, left_semi, left or left_anti, and the join key must have the same type on both
    sides. ``lookup_df`` is materialised eagerly. Only rows that may match are shuffled; for left
    and left_anti joins, the remaining rows are read a second time and bypass the join.

    For skewed keys, provide ``spread_by`` and a ``holders`` column as for ``join_skewed_groups``.
    """
    lookup_df, metrics = checkpoint_with_metrics(lookup_df, count=count("*"))
    key_hash = xxhash64(key)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, key_hash, lookup_df.select(key_hash), metrics["count"]
    )
    if spread_by is None:
        joined_df = candidates_df.join(lookup_df.hint("merge"), key, how)
    else:
        joined_df = join_skewed_groups(candidates_df, lookup_df, key, spread_by, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def join_skewed_groups(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``key``, salting hot keys.

    The salt is derived from ``spread_by``, which must vary within each key. ``lookup_df`` is
    materialised eagerly and must have a ``holders`` column with the row count of each key.
    """
    lookup_df, metrics = checkpoint_with_metrics(lookup_df, holders=total("holders"))
    num_salts = _num_salts(col("holders"), metrics["holders"])
    replicated_df = lookup_df.withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    )
    salted_df = _with_salt(
        df, lookup_df.select(key, num_salts.alias("slices")), key, spread_by
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "slice"], how).drop(
        "slice"
    )


def build_star_partitions(pairs_df: DataFrame) -> DataFrame:
    """Split (``hub``, ``member``) comparison pairs into small salted partitions.

    Returns distinct (``hub``, ``slice``, ``member``) rows, where ``slice`` is the salt. The hub is
    included as a member of each of its partitions, so its text is shuffled once per partition
    rather than once per pair. An optional ``weight`` column gives the cost of a large member
    relative to a typical one.
    """
    weight = col("weight") if "weight" in pairs_df.columns else lit(1)
    pairs_df, metrics = checkpoint_with_metrics(pairs_df, weight=total(weight))
    salt_counts_df = pairs_df.groupBy("hub").agg(
        _num_salts(F.sum(weight), metrics["weight"]).alias("slices")
    )
    hub_and_member = explode(array("hub", "member")).alias("member")
    return (
        _with_salt(pairs_df, salt_counts_df, "hub", "member")
        .select("hub", "slice", hub_and_member)
        .distinct()
    )


def _num_salts(group_size: Column, total_rows: int) -> Column:
    return ceil(
        group_size / max(_MIN_ROWS_PER_SALT, total_rows // _MAX_SALTS + 1)
    ).cast("int")


def _with_salt(
    df: DataFrame, salt_counts_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    hot_keys_df = broadcast(salt_counts_df.where("slices > 1"))
    salt = pmod(xxhash64(spread_by), coalesce("slices", lit(1))).cast("int")
    return df.join(hot_keys_df, key, "left").withColumn("slice", salt).drop("slices")
