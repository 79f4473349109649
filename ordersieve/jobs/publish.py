"""Publish the curated table of clean orders for analysts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from ordersieve.functions.times import format_month
from ordersieve.jobs.cleaning import stamp
from ordersieve.operators.dedup import clean_rows
from ordersieve.operators.layouts import conform_records
from ordersieve.operators.validation import valid_rows
from ordersieve.schema import ORDER_DATE_SORT_KEY
from ordersieve.sinks.table import SnapshotTable
from ordersieve.sources.folder import InputFolder, input_files


def curated_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the curated table at ``path``, partitioned by order month.

    It is always fully overwritten, so any tool can read a snapshot's ``location`` as plain Parquet.
    """
    return SnapshotTable(
        spark, path, "order_month", cluster_by=[*ORDER_DATE_SORT_KEY, "source_file"]
    )


def publish_folder(
    folder: InputFolder, table: SnapshotTable, started_at: datetime
) -> None:
    """Atomically overwrite the table with the clean rows of all input files."""
    files_df = input_files(folder.listing()).select("file_name")
    clean_df = clean_rows(valid_rows(conform_records(folder.lines(files_df), files_df)))
    table.overwrite(
        stamp(clean_df, started_at).withColumn(
            "order_month", format_month("order_date")
        )
    )


def summarise_by_month(curated_df: DataFrame) -> DataFrame:
    """Return row, file, order and customer counts and the order date range for each month."""
    return curated_df.groupBy("order_month").agg(
        count("*").alias("clean_rows"),
        count_distinct("source_file").alias("source_files"),
        count_distinct("order_id").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
