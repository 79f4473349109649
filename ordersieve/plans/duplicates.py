"""Plans for detecting and removing duplicate order lines and files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.cleaning import read_clean_rows, stamp
from ordersieve.jobs.duplicate_folders import export_duplicates
from ordersieve.jobs.run import Run
from ordersieve.operators.dedup import (
    clean_rows,
    get_current_rows,
    deduplication_losses,
    find_duplicate_orders,
    duplicate_rows,
    find_key_conflicts,
    find_duplicate_keys,
)
from ordersieve.operators.layouts import expand_compact
from ordersieve.operators.redeliveries import (
    find_duplicate_files,
    cluster_files_by_shared_keys,
    find_overlapping_files,
)
from ordersieve.operators.spellings import find_id_variants
from ordersieve.operators.validation import validate_rows, valid_rows
from ordersieve.plans.runs import DAILY_START
from ordersieve.schema import NON_KEY_FIELDS, FILE_BUSINESS_KEY, LINE_ID, ORDER_FIELDS
from ordersieve.sinks.datasets import write_dataset
from ordersieve.sources.folder import input_files
from ordersieve.sources.tables import read_table
from ordersieve.workspace import new_work_dir


def clean_order_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    started_at: datetime = DAILY_START,
    part_files: int | None = None,
) -> DataFrame:
    """Deduplicate the valid rows within each file, write the clean dataset and read it back."""
    run = Run(output_dir or new_work_dir(spark, "clean"), started_at)
    clean_df = clean_rows(
        valid_rows(read_table(spark, data_dir, "order_rows").drop("arrived_at"))
    )
    write_dataset(
        stamp(clean_df, started_at), run.folder("clean"), part_files=part_files
    )
    return read_clean_rows(spark, run)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate business keys among each file's valid rows, with their counts."""
    return find_duplicate_keys(valid_rows(read_table(spark, data_dir, "order_rows")))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate key within a file, including those deduplication keeps."""
    valid_df = valid_rows(read_table(spark, data_dir, "order_rows"))
    return duplicate_rows(valid_df).select(*FILE_BUSINESS_KEY, *NON_KEY_FIELDS)


def duplicates_by_input(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each file's duplicates under its sanitized name and report name collisions."""
    path = f"{output_dir or new_work_dir(spark, 'duplicates')}/duplicate_rows_by_input"
    return export_duplicates(read_table(spark, data_dir, "order_rows"), path)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which non-key fields, if any, differ for each duplicate key within a file."""
    return find_key_conflicts(valid_rows(read_table(spark, data_dir, "order_rows")))


def compact_dedup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what deduplication drops from three-column files, which are keyed on ID alone."""
    compact_df = expand_compact(read_table(spark, data_dir, "compact_rows"))
    return deduplication_losses(valid_rows(compact_df))


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID variants that deduplication misses due to case or invisible characters."""
    return find_id_variants(valid_rows(read_table(spark, data_dir, "order_rows")))


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each order line across all files."""
    current_df = get_current_rows(valid_rows(read_table(spark, data_dir, "order_rows")))
    return current_df.select(*ORDER_FIELDS, *LINE_ID, "arrived_at", "valid_rows")


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate purchases entered under different order IDs."""
    return find_duplicate_orders(valid_rows(read_table(spark, data_dir, "order_rows")))


def identical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input files with identical content, which a run would double-count."""
    files_df = input_files(read_table(spark, data_dir, "input_files"))
    return find_duplicate_files(read_table(spark, data_dir, "csv_lines"), files_df)


def file_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key overlap between file pairs to detect rolling exports and partial resends."""
    return find_overlapping_files(valid_rows(read_table(spark, data_dir, "order_rows")))


def redelivery_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files that share order lines and must be reprocessed or removed together."""
    return cluster_files_by_shared_keys(
        validate_rows(read_table(spark, data_dir, "order_rows"))
    )
