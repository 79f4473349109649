"""Deduplicate runs of consecutive lines using winnowing fingerprints.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting",
2003. The minimum hash in each sliding window of lines is a fingerprint, so any two occurrences of a
run at least as long as the window are guaranteed to share one. Only positions with a shared
fingerprint become candidates.

Candidates are extended in both directions, but not pairwise: a line may appear in a third of all
documents, and its first occurrence is not necessarily the one whose surrounding lines match.
Instead, each position is expanded into every window that contains it, and identical windows are
grouped in a single aggregation. Overlapping windows then merge into complete runs. Uses only
built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordersieve.llm.corpus import (
    doc_key,
    index_range,
    pack,
    unpack_row,
    text_or_empty,
    remove_lines,
)
from ordersieve.llm.joins import join_wide_rows, join_skewed_groups
from ordersieve.workspace import checkpoint


def drop_repeated_runs(docs: DataFrame, min_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_lines`` lines that also occurs earlier.

    An occurrence is earlier if it is in a document with a lower id or starts earlier in the same
    document, so the first occurrence of every line is kept. Lines are trimmed before comparison.
    Blank lines neither count towards nor break a run, and are removed only if they are inside one.
    Adds ``removed_lines`` (zero-based line numbers) and ``n_removed_lines``.

    Null and empty texts are unchanged, and very long texts are searched in full. Null ids sort
    last, and different texts with the same id are ordered by hash. Duplicate rows count as one
    document and get the same result. Other columns pass through unless they share a name with an
    output column, and empty input gives empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    hashed_df = checkpoint(
        docs.select(doc_key().alias("key"), _hashed_lines().alias("lines"))
    )
    fingerprints_df = hashed_df.select(
        "key", inline(_winnow_fingerprints(col("lines"), min_lines))
    )
    counts_df = fingerprints_df.groupBy("fingerprint").agg(count("*").alias("holders"))
    shared_df = counts_df.where("holders > 1")
    candidates_df = join_skewed_groups(
        fingerprints_df, shared_df, "fingerprint", spread_by="key"
    )

    windows_df = candidates_df.select(
        "key", explode(_sliding_windows(col("around"), min_lines)).alias("lines")
    )
    windows_df = checkpoint(
        windows_df.select(
            col("lines.hash").alias("content"),
            struct("key", col("lines")[0]["number"].alias("start")).alias("place"),
            col("lines")[min_lines - 1]["number"].alias("end"),
        )
    )
    window_stats_df = windows_df.groupBy("content").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        count("*").alias("holders"),
    )
    repeated_df = window_stats_df.where("first < last").drop("last")
    duplicates_df = join_skewed_groups(
        windows_df, repeated_df, "content", spread_by="place"
    ).where("place > first")
    removals_df = (
        duplicates_df.select(
            "place.key", explode(sequence("place.start", "end")).alias("number")
        )
        .groupBy("key")
        .agg(sort_array(collect_set("number")).alias("removed"))
    )

    joined_df = join_wide_rows(pack(docs, key=doc_key()), removals_df, "key", "left")
    removed_lines = coalesce("removed", array())
    return unpack_row(
        joined_df,
        text=remove_lines(col("row.text"), col("removed")),
        removed_lines=removed_lines,
        n_removed_lines=size(removed_lines).cast("long"),
    )


def _hashed_lines() -> Column:
    """Return the line ``number`` and ``hash`` of each non-blank line."""
    trimmed_lines = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(" \t\v\f\r"))
    )

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line != "",
            struct(line_number.alias("number"), xxhash64(line).alias("hash")),
        )

    return array_compact(transform(trimmed_lines, hash_line))


def _sliding_windows(items: Column, window_size: int) -> Column:
    return transform(
        index_range(size(items) - window_size + 1),
        lambda i: F.slice(items, i + 1, window_size),
    )


def _winnow_fingerprints(lines: Column, window_size: int) -> Column:
    """Return each line that is a window's leftmost minimum, with its context lines in ``around``."""

    def find_min_index(window: Column, start: Column) -> Column:
        hashes = window["hash"]
        return (start + array_position(hashes, array_min(hashes)) - 1).cast("int")

    def build_fingerprint(index: Column) -> Column:
        context_start = greatest(index - window_size + 1, lit(0))
        context = F.slice(lines, context_start + 1, index + window_size - context_start)
        return struct(
            lines[index]["hash"].alias("fingerprint"), context.alias("around")
        )

    return transform(
        array_distinct(transform(_sliding_windows(lines, window_size), find_min_index)),
        build_fingerprint,
    )
