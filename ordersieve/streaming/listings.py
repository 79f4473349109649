"""Maintain the watcher's manifest from a stream of folder listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by
from pyspark.sql.streaming import StreamingQuery

from ordersieve.schema import FILE_SIGNATURE_FIELDS
from ordersieve.sinks.table import SnapshotTable
from ordersieve.streaming.runner import (
    start,
    use_rocksdb_state_store,
    build_upsert_writer,
)


def track_listings(
    listings_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Track the first-seen time, last-seen time and poll count for each file and signature.

    The aggregates are min, max and count, so the result is independent of input order and batching.
    """
    stats_df = listings_df.groupBy("file_name", *FILE_SIGNATURE_FIELDS).agg(
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        count("*").alias("polls"),
    )
    # Not partitioned: every poll lists every file, so a batch touches the whole table anyway.
    table = SnapshotTable(listings_df.sparkSession, output_dir)
    with use_rocksdb_state_store(listings_df.sparkSession):
        return start(
            build_upsert_writer(stats_df, table, ["file_name", *FILE_SIGNATURE_FIELDS]),
            output_dir,
            interval,
        )


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every file ever listed, its latest signature and whether it is in the latest poll."""
    stats_df = SnapshotTable(spark, output_dir).read()
    latest_poll_time = stats_df.agg(F.max("last_seen")).scalar()
    files_df = stats_df.groupBy("file_name").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *[max_by(name, "last_seen").alias(name) for name in FILE_SIGNATURE_FIELDS],
        F.sum("polls").alias("polls"),
        count("*").alias("signatures"),
    )
    return files_df.withColumn("present", col("last_seen") == latest_poll_time)
