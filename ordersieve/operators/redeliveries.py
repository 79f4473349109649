"""Detect redelivered files: exact duplicates, overlapping exports and clusters of overlapping files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ordersieve.functions.csv_text import has_content
from ordersieve.functions.values import set_fingerprint, total
from ordersieve.operators.components import cluster_members
from ordersieve.operators.dedup import keep_first
from ordersieve.operators.frames import hash_prefixed_keys
from ordersieve.operators.ordered import number_rows
from ordersieve.operators.skew import SkewAwareGroups, skew_aware_join
from ordersieve.schema import BUSINESS_KEY, FILE_BUSINESS_KEY, LINE_ID
from ordersieve.workspace import checkpoint

# Files that share a key are self-joined in tiles of about this size to spread the work across tasks.
FILES_PER_TILE = 512


def find_duplicate_files(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Find files with the same sequence of non-blank lines, and the oldest file in each group.

    A cheap order-independent checksum selects candidate duplicates first. Only the candidates'
    lines are then numbered to compute an order-sensitive fingerprint.
    """
    content_df = lines_df.where(has_content(col("line_text")))
    mtimes_df = files_df.select(col("file_name").alias("source_file"), "mtime")
    line_count = count("*").alias("lines")
    checksum = bit_xor(xxhash64("line_text"))
    checksums_df = content_df.groupBy("source_file").agg(
        line_count, checksum.alias("digest")
    )
    candidates_df = _filter_shared_digests(
        checksums_df.where(col("lines") > 1).join(mtimes_df, "source_file")
    )

    candidate_lines_df = skew_aware_join(
        content_df, candidates_df.select("source_file"), ["source_file"], "left_semi"
    )
    fingerprints_df = (
        number_rows(candidate_lines_df, ["source_file"], ["line_no"])
        .groupBy("source_file")
        .agg(line_count, set_fingerprint("position", "line_text").alias("digest"))
    )
    return _filter_shared_digests(
        fingerprints_df.join(mtimes_df, "source_file")
    ).select(
        col("source_file").alias("file_name"),
        "original_file",
        "group_size",
        (col("lines") - 1).alias("records"),
    )


def _filter_shared_digests(digests_df: DataFrame) -> DataFrame:
    by_digest = SkewAwareGroups(
        checkpoint(digests_df), ["lines", "digest"], spread_by=F.hash("source_file")
    )
    groups_df = by_digest.agg(
        F.min(struct("mtime", "source_file"))["source_file"].alias("original_file"),
        count("*").alias("group_size"),
    )
    return by_digest.join(groups_df.where(col("group_size") > 1))


def find_overlapping_files(
    valid_df: DataFrame, files_per_tile: int = FILES_PER_TILE
) -> DataFrame:
    """Return every pair of files that share a business key, with overlap counts and Jaccard similarity.

    Keys that occur in the same set of files are aggregated first. A thousand copies of a file are
    therefore paired once rather than once per key, and every generated pair is in the result.
    """
    file_keys_df = checkpoint(valid_df.select(*FILE_BUSINESS_KEY).distinct())
    by_key = SkewAwareGroups(
        file_keys_df, BUSINESS_KEY, spread_by=F.hash("source_file")
    )
    file_sets_df = by_key.agg(
        count("*").alias("files"), set_fingerprint("source_file").alias("set")
    )
    one_key_per_set_df = keep_first(
        file_sets_df.where(col("files") > 1), ["set"], count_as="keys"
    )
    members_df = checkpoint(
        by_key.join(one_key_per_set_df).select("set", "files", "keys", "source_file")
    )

    num_tiles = ceil(col("files") / files_per_tile)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return members_df.select(
            "set",
            "keys",
            col("source_file").alias(f"file_{side}"),
            pmod(xxhash64("source_file"), num_tiles).alias(f"tile_{side}"),
            explode(sequence(lit(0), num_tiles - 1)).alias(f"tile_{other_side}"),
        )

    pairs_df = (
        build_join_side("a", "b")
        .join(
            build_join_side("b", "a").hint("merge"), ["set", "keys", "tile_a", "tile_b"]
        )
        .where("file_a < file_b")
        .groupBy("file_a", "file_b")
        .agg(F.sum("keys").alias("shared_keys"))
    )
    pairs_df = checkpoint(pairs_df)
    key_counts_df = file_keys_df.groupBy("source_file").count()
    # These joins can be skewed: one large export may overlap with nearly every other file.
    pairs_df = skew_aware_join(
        pairs_df,
        key_counts_df.toDF("file_a", "keys_a"),
        ["file_a"],
        spread_by=F.hash("file_b"),
    )
    pairs_df = skew_aware_join(
        pairs_df,
        key_counts_df.toDF("file_b", "keys_b"),
        ["file_b"],
        spread_by=F.hash("file_a"),
    )
    union_size = col("keys_a") + col("keys_b") - col("shared_keys")
    jaccard = (col("shared_keys") / union_size).alias("jaccard")
    return pairs_df.select(
        "file_a", "file_b", "keys_a", "keys_b", "shared_keys", jaccard
    )


def cluster_files_by_shared_keys(validated_df: DataFrame) -> DataFrame:
    """Assign each file a ``family``: its connected component over shared valid business keys."""
    key_cols = [when(col("is_valid"), col(name)).alias(name) for name in BUSINESS_KEY]
    line_keys_df = checkpoint(validated_df.select(*LINE_ID, *key_cols))
    # A key belongs to exactly one cluster, so it can be counted under any one of its files.
    key_counts_df = (
        line_keys_df.dropna()
        .groupBy(*hash_prefixed_keys(*BUSINESS_KEY))
        .agg(F.min("source_file").alias("source_file"))
        .groupBy("source_file")
        .count()
    )
    files_df = cluster_members(line_keys_df, "source_file", BUSINESS_KEY).join(
        key_counts_df, "source_file", "left"
    )
    by_cluster = SkewAwareGroups(
        checkpoint(files_df), ["cluster"], spread_by=F.hash("source_file")
    )
    return by_cluster.join(by_cluster.agg(total("count").alias("family_keys"))).select(
        "source_file",
        col("cluster").alias("family"),
        col("cluster_size").alias("family_files"),
        "family_keys",
    )
