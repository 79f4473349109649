"""Helpers for starting checkpointed streaming queries."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordersieve.session import settings
from ordersieve.sinks.merging import upsert
from ordersieve.sinks.table import SnapshotTable

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changes, and skip the per-key lookup needed to track row counts.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state partition preallocates megabytes of disk space, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``output_dir`` and resumes from there.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for queries started in this context, so their state can exceed memory."""
    return settings(spark, _ROCKSDB_STATE_SETTINGS)


def build_upsert_writer(
    agg_df: DataFrame, table: SnapshotTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregation into ``table``.

    Each micro-batch contains the full new value of every updated group, so replays are idempotent.
    """
    table.create_if_missing(agg_df.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert(table, batch_df, keys)

    return agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
