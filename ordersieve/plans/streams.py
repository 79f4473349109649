"""Streaming jobs that process all available data in a data folder's tables and then stop.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and reads only
the files added to its source tables since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.schema import LINE_ID, ORDER_FIELDS
from ordersieve.sources.folder import CapturedFolder
from ordersieve.sources.tables import stream_table
from ordersieve.streaming import arrivals, listings, orders
from ordersieve.workspace import new_work_dir


def stream_file_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the listed files in micro-batches and return the reports of all batches."""
    path = _stream_dir(spark, output_dir, "file_arrivals")
    files_df = stream_table(spark, data_dir, "input_files")
    arrivals.clean_file_stream(
        files_df, CapturedFolder.load(spark, data_dir), path
    ).awaitTermination()
    return arrivals.read_batch_reports(spark, path).drop("generated_at_utc")


def stream_route_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each order row to the valid or invalid dataset and return the rows of both."""
    path = _stream_dir(spark, output_dir, "routed_rows")
    orders.route_rows(
        stream_table(spark, data_dir, "order_rows"), path
    ).awaitTermination()
    return orders.read_routed_rows(spark, path).select(*LINE_ID, *ORDER_FIELDS, "route")


def stream_dedup_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream, emitting each order line exactly once, and return all output rows."""
    path = _stream_dir(spark, output_dir, "first_deliveries")
    raw_df = stream_table(spark, data_dir, "order_rows")
    orders.deduplicate_order_stream(raw_df, path).awaitTermination()
    return orders.read_deduplicated_orders(spark, path).select(*ORDER_FIELDS, *LINE_ID)


def stream_current_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert initial deliveries and resends into the current orders table and return it."""
    path = _stream_dir(spark, output_dir, "current_orders")
    initial_df = stream_table(spark, data_dir, "order_rows")
    resends_df = stream_table(spark, data_dir, "order_resends")
    orders.upsert_current_orders(initial_df, resends_df, path).awaitTermination()
    return (
        orders.get_current_orders_table(spark, path)
        .read()
        .select(*ORDER_FIELDS, *LINE_ID, "arrived_at")
    )


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain and return the counts of raw, invalid and late rows per arrival hour."""
    path = _stream_dir(spark, output_dir, "hourly_quality")
    orders.monitor_hourly_quality(
        stream_table(spark, data_dir, "order_rows"), path
    ).awaitTermination()
    return orders.get_hourly_quality_table(spark, path).read().drop("arrival_month")


def stream_watch_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the watcher's manifest from a stream of folder listings and return it."""
    path = _stream_dir(spark, output_dir, "manifest")
    listings.track_listings(
        stream_table(spark, data_dir, "folder_polls"), path
    ).awaitTermination()
    return listings.read_manifest(spark, path)


def _stream_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or new_work_dir(spark, 'stream')}/streams/{name}"
