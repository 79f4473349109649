"""Streaming order jobs: routing by validity, deduplication, upserts and hourly quality metrics.

None of them sets a watermark, because order lines can arrive months late and must not be dropped.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from ordersieve.functions.times import format_month, utc_date
from ordersieve.jobs.current_table import current_table
from ordersieve.operators.dedup import keep_last
from ordersieve.operators.monitoring import quality_by_hour
from ordersieve.operators.resends import union_deliveries
from ordersieve.operators.validation import validate_rows, valid_rows
from ordersieve.schema import BUSINESS_KEY, ARRIVAL_SORT_KEY, TYPED_ORDER_SCHEMA
from ordersieve.sinks.datasets import read_dataset
from ordersieve.sinks.merging import upsert
from ordersieve.sinks.table import SnapshotTable
from ordersieve.sources.tables import create_empty_df
from ordersieve.storage import Storage
from ordersieve.streaming.runner import (
    start,
    use_rocksdb_state_store,
    build_upsert_writer,
)

_TYPED_ROW_SCHEMA = (
    f"source_file string, line_no bigint, arrived_at timestamp, {TYPED_ORDER_SCHEMA}"
)


def route_rows(
    raw_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each typed row to ``rows/route=valid`` or ``rows/route=invalid``, exactly once.

    Each micro-batch writes its own partition under both routes and its own report under
    ``batch_reports``. Replaying the batch overwrites them.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("is_valid")
        metrics = Observation()
        observed_df = batch_df.observe(
            metrics,
            count_if(is_valid).alias("valid_rows"),
            count_if(~is_valid).alias("invalid_rows"),
        )
        route = when(is_valid, "valid").otherwise("invalid")
        routed_df = observed_df.withColumns({"route": route, "batch": lit(batch_id)})
        writer = routed_df.drop("is_valid").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{output_dir}/rows", "overwrite", ["route", "batch"])
        Storage(batch_df.sparkSession).write_json(
            f"{output_dir}/batch_reports/{batch_id:08d}.json",
            {"batch": batch_id, **metrics.get},
        )

    return start(
        validate_rows(raw_df).writeStream.foreachBatch(write_batch),
        output_dir,
        interval,
    )


def read_routed_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the valid and invalid rows written by ``route_rows``, with their ``route`` column."""
    return _read_stream_output(
        spark, f"{output_dir}/rows", f"{_TYPED_ROW_SCHEMA}, route string, batch bigint"
    )


def deduplicate_order_stream(
    raw_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first valid row for each business key to ``clean``, dropping later duplicates.

    Keys never expire, so they are kept in the disk-backed RocksDB state store.
    """
    deduplicated_df = _pre_deduplicate(valid_rows(raw_df)).dropDuplicates(
        list(BUSINESS_KEY)
    )
    writer = deduplicated_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/clean"
    )
    with use_rocksdb_state_store(raw_df.sparkSession):
        return start(writer, output_dir, interval)


def read_deduplicated_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows committed by ``deduplicate_order_stream``."""
    return _read_stream_output(spark, f"{output_dir}/clean", _TYPED_ROW_SCHEMA)


def get_current_orders_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the target table of ``upsert_current_orders``: latest row per key, resends win ties."""
    return current_table(spark, output_dir)


def upsert_current_orders(
    originals_df: DataFrame,
    resends_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the valid rows of both streams into the table from ``get_current_orders_table``.

    The row retained for each key is independent of processing order, so late and replayed batches
    are safe.
    """
    valid_df = valid_rows(union_deliveries(originals_df, resends_df))
    orders_df = valid_df.withColumn("order_month", format_month("order_date"))
    table = get_current_orders_table(originals_df.sparkSession, output_dir)
    table.create_if_missing(orders_df.schema)
    sort_key = [*ARRIVAL_SORT_KEY, "is_resend"]

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert(
            table, keep_last(batch_df, BUSINESS_KEY, sort_key), BUSINESS_KEY, sort_key
        )

    return start(orders_df.writeStream.foreachBatch(upsert_batch), output_dir, interval)


def get_hourly_quality_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the target table of ``monitor_hourly_quality``."""
    return SnapshotTable(spark, output_dir, partition_by="arrival_month")


def monitor_hourly_quality(
    raw_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain data quality metrics per arrival hour. Streaming state is one row per hour."""
    month = format_month(utc_date("window_start"))
    hourly_df = quality_by_hour(validate_rows(raw_df)).withColumn(
        "arrival_month", month
    )
    table = get_hourly_quality_table(raw_df.sparkSession, output_dir)
    return start(
        build_upsert_writer(hourly_df, table, ["window_start"]), output_dir, interval
    )


def _pre_deduplicate(df: DataFrame) -> DataFrame:
    """Statelessly deduplicate by business key within each Arrow batch.

    Streaming deduplication has no map-side combine, so without this step every duplicate of a key
    would be shuffled to a single task.
    """
    keys = list(BUSINESS_KEY)

    def deduplicate_batches(batches):
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", [range(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def _read_stream_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not Storage(spark).exists(path):
        return create_empty_df(spark, schema)
    return read_dataset(spark, path, schema, "parquet")
