"""Streaming jobs that clean files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, timestamp_millis, unix_millis
from pyspark.sql.streaming import StreamingQuery

from ordersieve.jobs.cleaning import RunOptions, clean_files
from ordersieve.jobs.run import Run, read_all_file_reports
from ordersieve.sources.folder import InputFolder, input_files
from ordersieve.sources.tables import read_table, stream_table
from ordersieve.storage import Storage
from ordersieve.streaming.runner import start
from ordersieve.workspace import checkpoint_with_metrics

_DEFAULT_RUN_OPTIONS = RunOptions(per_file_folders=False)


def clean_file_stream(
    arrivals_df: DataFrame,
    folder: InputFolder,
    output_dir: str,
    interval: str | None = None,
    options: RunOptions = _DEFAULT_RUN_OPTIONS,
) -> StreamingQuery:
    """Run the cleaning job on each micro-batch of a stream of ``file_name`` rows.

    Runs are named by batch ID, so a batch replayed after a restart overwrites its own output. The
    stream processes each file once; modified and deleted files are handled by the watcher.
    """

    def clean_batch(files_df: DataFrame, batch_id: int) -> None:
        if not files_df.isEmpty():
            clean_files(
                folder, files_df, Run(output_dir, name=f"batch_{batch_id:08d}"), options
            )

    names_df = input_files(arrivals_df).select("file_name")
    return start(names_df.writeStream.foreachBatch(clean_batch), output_dir, interval)


def watch_folder(
    folder: InputFolder,
    output_dir: str,
    interval: str | None = None,
    options: RunOptions = _DEFAULT_RUN_OPTIONS,
) -> None:
    """Clean each input file once. If ``interval`` is set, poll for new files until stopped.

    Spark's file stream source silently skips names such as ``_a.csv``. To avoid this, new files
    from the folder listing are appended to a log, and the stream reads that log.
    """
    spark = folder.spark
    log_dir = f"{output_dir}/arrivals"
    _log_new_files(folder, log_dir)
    arrivals_df = stream_table(spark, log_dir, "input_files")
    query = clean_file_stream(arrivals_df, folder, output_dir, interval, options)
    try:
        while interval and not query.awaitTermination(
            _interval_to_seconds(spark, interval)
        ):
            _log_new_files(folder, log_dir)
        query.awaitTermination()
    finally:
        query.stop()


def read_batch_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-file reports for all micro-batches."""
    return read_all_file_reports(spark, output_dir, runs="batch_*")


def _log_new_files(folder: InputFolder, log_dir: str) -> None:
    path = f"{log_dir}/input_files.parquet"
    new_files_df = input_files(folder.listing())
    is_first_poll = not Storage(folder.spark).exists(path)
    if not is_first_poll:
        new_files_df = new_files_df.join(
            read_table(folder.spark, log_dir, "input_files"), "file_name", "left_anti"
        )
    new_files_df, metrics = checkpoint_with_metrics(new_files_df, count=count("*"))
    if metrics["count"] or is_first_poll:
        new_files_df.hint("rebalance").write.parquet(path, "append")


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    epoch_plus_interval = timestamp_millis(lit(0)) + lit(interval).cast("interval")
    return spark.range(1).select(unix_millis(epoch_plus_interval) / 1000).first()[0]
