"""Queries for the folder watcher's saved state, change detection and poll decisions."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.watcher import plan_poll
from ordersieve.operators.manifest import (
    derive_change_events,
    diff_manifest,
    derive_poll_decisions,
)
from ordersieve.sinks.datasets import save_table
from ordersieve.sources.folder import input_files
from ordersieve.sources.tables import read_table
from ordersieve.sources.watch_state import import_state_from_tables, parse_entries
from ordersieve.workspace import new_work_dir


def load_watch_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the manifest as a typed table, keeping readable values of legacy and corrupt entries."""
    path = f"{output_dir or new_work_dir(spark, 'manifest')}/typed_manifest"
    return save_table(parse_entries(read_table(spark, data_dir, "watch_state")), path)


def manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as added, changed, removed or unchanged since the last saved state."""
    return diff_manifest(
        input_files(read_table(spark, data_dir, "input_files")),
        parse_entries(read_table(spark, data_dir, "watch_state")),
        read_table(spark, data_dir, "seen_files"),
    )


def watcher_work_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that a poll would clean now, with their cause and size (dry run)."""
    listing_df = read_table(spark, data_dir, "input_files")
    return plan_poll(listing_df, import_state_from_tables(spark, data_dir)).files


def file_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the folder listing history into a log of added, changed and removed events."""
    return derive_change_events(read_table(spark, data_dir, "folder_polls"))


def watcher_poll_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watcher's action for each poll and the number of files and bytes it reads."""
    return derive_poll_decisions(read_table(spark, data_dir, "folder_polls"))
