"""Plans for incrementally applying resent and removed files to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.current_table import (
    current_table,
    load_current_orders,
    merge_resends,
)
from ordersieve.jobs.file_store import CleanFileStore
from ordersieve.jobs.run import Run
from ordersieve.operators.resends import track_reject_resolution, diff_file_versions
from ordersieve.schema import ORDER_FIELDS
from ordersieve.sources.folder import input_files
from ordersieve.sources.tables import read_table
from ordersieve.workspace import new_work_dir


def upsert_resent_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert resent rows into the current orders table, running the initial load if needed."""
    output_dir = output_dir or new_work_dir(spark, "upsert")
    table = current_table(spark, f"{output_dir}/current_orders")
    if not table.exists():
        load_current_orders(table, read_table(spark, data_dir, "order_rows"))
    merged_df = merge_resends(
        table, read_table(spark, data_dir, "order_resends"), Run(output_dir)
    )
    return merged_df.select(*ORDER_FIELDS, "source_file", "arrived_at", "outcome")


def replace_resent_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored clean rows of each resent file with those of its latest version."""
    store = _build_loaded_store(
        spark, data_dir, output_dir or new_work_dir(spark, "replace")
    )
    return store.replace(read_table(spark, data_dir, "order_resends"))


def purge_removed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete stored rows of files removed from the input folder and count the keys lost."""
    store = _build_loaded_store(
        spark, data_dir, output_dir or new_work_dir(spark, "purge")
    )
    tracked_files_df = read_table(spark, data_dir, "watch_state")
    current_files_df = input_files(read_table(spark, data_dir, "input_files"))
    return store.purge(
        tracked_files_df.join(current_files_df, "file_name", "left_anti")
    )


def resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level change feed between consecutive versions of each resent file."""
    initial_df = read_table(spark, data_dir, "order_rows")
    return diff_file_versions(initial_df, read_table(spark, data_dir, "order_resends"))


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rejected rows as fixed later, already covered, unresolved or missing a key."""
    initial_df = read_table(spark, data_dir, "order_rows")
    return track_reject_resolution(
        initial_df, read_table(spark, data_dir, "order_resends")
    )


def _build_loaded_store(
    spark: SparkSession, data_dir: str, output_dir: str
) -> CleanFileStore:
    store = CleanFileStore(spark, f"{output_dir}/clean_by_file")
    if not store.versions.exists():
        store.load(read_table(spark, data_dir, "order_rows"))
    return store
