"""Plans for reading input files and conforming them to the order schema."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.evolution import EvolvingTable
from ordersieve.operators.frames import pool
from ordersieve.operators.layouts import (
    conform_records,
    conform_table,
    expand_compact,
    inventory_layouts,
    recover_misparsed_records,
)
from ordersieve.operators.profiling import reconcile_file_listing, infer_types
from ordersieve.operators.records import find_malformed, scan_records
from ordersieve.operators.validation import cast_order_fields
from ordersieve.sources.folder import CapturedFolder, read_input_text
from ordersieve.sources.tables import read_table
from ordersieve.workspace import new_work_dir


def scan_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every input record into string fields, paired with the header of its file."""
    return scan_records(*read_input_text(spark, data_dir))


def conform_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform full, partial, compact and unrecognized layouts to one 20-column string schema."""
    return conform_records(*read_input_text(spark, data_dir))


def adapt_compact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand three-column rows to the order schema, using derived keys and default values."""
    return expand_compact(
        read_table(spark, data_dir, "compact_rows").drop("arrived_at")
    )


def pooled_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union full and compact rows as strings in the order schema, keeping duplicates."""
    dfs = [read_table(spark, data_dir, name) for name in ("order_rows", "compact_rows")]
    return pool(*map(conform_table, dfs))


def type_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast all order fields, setting unparseable values to null."""
    return cast_order_fields(
        read_table(spark, data_dir, "order_rows").drop("arrived_at")
    )


def recover_misread_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover orders rejected only due to header case, header padding or semicolon delimiters."""
    return recover_misparsed_records(*read_input_text(spark, data_dir))


def layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct header in the input folder and how it differs from the order schema."""
    return inventory_layouts(*read_input_text(spark, data_dir))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed lines that a run would silently pad, truncate or misparse."""
    return find_malformed(*read_input_text(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each input file from all of its values."""
    return infer_types(*read_input_text(spark, data_dir))


def evolve_order_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order files into a table with schema evolution and describe its columns."""
    table = EvolvingTable(
        spark, f"{output_dir or new_work_dir(spark, 'evolve')}/wide_orders"
    )
    table.load(CapturedFolder.load(spark, data_dir))
    return table.describe()


def folder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file's status, including empty, misnamed and unlisted files that reports omit."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return reconcile_file_listing(lines_df, read_table(spark, data_dir, "input_files"))
