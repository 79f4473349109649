"""Detect changes between input folder listings and decide which files to process."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from ordersieve.functions.values import total
from ordersieve.operators.skew import SkewAwareGroups
from ordersieve.schema import FILE_SIGNATURE_FIELDS


def diff_manifest(
    files: DataFrame, manifest: DataFrame, seen_files: DataFrame
) -> DataFrame:
    """Classify each current or saved file as ``added``, ``changed``, ``removed`` or ``unchanged``.

    A file name not seen before is ``added`` regardless of its signature. A null saved value is
    treated as different from any current value.
    """
    current_df = files.select(
        "file_name", *FILE_SIGNATURE_FIELDS, lit(True).alias("is_current")
    )
    saved_cols = [f"saved_{name}" for name in FILE_SIGNATURE_FIELDS]
    saved_df = manifest.select("file_name", *FILE_SIGNATURE_FIELDS).toDF(
        "file_name", *saved_cols
    )
    seen_names = seen_files.select("file_name", lit(True).alias("was_seen")).distinct()
    change = (
        when(col("is_current").isNull(), "removed")
        .when(col("was_seen").isNull(), "added")
        .when(struct(*FILE_SIGNATURE_FIELDS) == struct(*saved_cols), "unchanged")
        .otherwise("changed")
    )
    return (
        current_df.join(seen_names, "file_name", "left")
        .join(saved_df, "file_name", "full")
        .select(
            "file_name", change.alias("change"), *FILE_SIGNATURE_FIELDS, *saved_cols
        )
    )


def needs_cleaning() -> Column:
    """Return whether a file's ``change`` indicates content that has not been cleaned yet."""
    return col("change").isin("added", "changed")


def poll_action() -> Column:
    """Aggregate one poll's changes into an action: ``incremental``, ``full`` or ``skip``.

    New content is cleaned incrementally. If the only changes are removals, all remaining files
    are reprocessed so that the latest datasets no longer contain the removed rows.
    """
    return (
        when(count_if(needs_cleaning()) > 0, "incremental")
        .when(count_if(col("change") == "removed") > 0, "full")
        .otherwise("skip")
    )


def work_set(changes: DataFrame, action: str) -> DataFrame:
    """Return the files to clean for an action, each with its ``cause`` and ``size``."""
    if action == "full":
        remaining_files = changes.where(col("change") != "removed")
        return remaining_files.select(
            "file_name", lit("reprocessed").alias("cause"), "size"
        )
    selected_files = changes.where(needs_cleaning() & lit(action == "incremental"))
    return selected_files.select("file_name", col("change").alias("cause"), "size")


def derive_change_events(listings: DataFrame) -> DataFrame:
    """Return each addition, change and removal after the first poll in a listing history."""
    changes = _compare_polls(listings)
    return changes.where(~col("change").isin("baseline", "unchanged"))


def derive_poll_decisions(listings: DataFrame) -> DataFrame:
    """Return the watcher's action and input volume for each poll in a listing history."""
    change = col("change")
    action = when(bool_or(change == "baseline"), "baseline").otherwise(poll_action())

    def sum_over_work_set(value: Column) -> Column:
        return (
            when(action == "incremental", total(when(needs_cleaning(), value)))
            .when(action == "full", total(when(change != "removed", value)))
            .otherwise(0)
        )

    return (
        _compare_polls(listings)
        .groupBy("polled_at")
        .agg(
            action.alias("action"),
            count_if(change != "removed").alias("listed_files"),
            count_if(change == "added").alias("added_files"),
            count_if(change == "changed").alias("changed_files"),
            count_if(change == "removed").alias("removed_files"),
            sum_over_work_set(lit(1)).alias("work_files"),
            sum_over_work_set(col("new_size")).alias("work_bytes"),
        )
    )


def _compare_polls(listings: DataFrame) -> DataFrame:
    """Diff each poll against the previous one, with one row per poll and file listed in either."""
    by_poll = SkewAwareGroups(listings, ["polled_at"], spread_by=F.hash("file_name"))
    # This unpartitioned window has one row per poll, so it does not grow with the file count.
    poll_window = Window.orderBy("polled_at")
    polls = by_poll.agg().withColumns(
        {
            "next_poll": lead("polled_at").over(poll_window),
            "is_first": lag("polled_at").over(poll_window).isNull(),
        }
    )
    # Emit each file twice: as the new side of its own poll's diff and the old side of the next.
    exploded_df = by_poll.join(polls).withColumn(
        "poll", explode(array("polled_at", "next_poll"))
    )
    is_new = col("poll") == col("polled_at")
    signature_matches = [F.min(name) == F.max(name) for name in FILE_SIGNATURE_FIELDS]
    change = (
        when(bool_or(is_new & col("is_first")), "baseline")
        .when(bool_and(is_new), "added")
        .when(~bool_or(is_new), "removed")
        .when(least(*signature_matches), "unchanged")
        .otherwise("changed")
    )
    return (
        exploded_df.where(col("poll").isNotNull())
        .groupBy("poll", "file_name")
        .agg(
            change.alias("change"),
            F.max(when(~is_new, col("size"))).alias("old_size"),
            F.max(when(is_new, col("size"))).alias("new_size"),
        )
        .withColumnRenamed("poll", "polled_at")
    )
