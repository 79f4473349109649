"""Entry points for cleaning runs over the input folder, one per trigger type."""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.archive import archive_inputs
from ordersieve.jobs.cleaning import (
    BadSelection,
    RunOptions,
    RunStopped,
    clean_folder,
    clean_pattern,
    count_files,
    read_clean_rows,
)
from ordersieve.jobs.publish import curated_table, summarise_by_month, publish_folder
from ordersieve.jobs.requests import summarise_requests
from ordersieve.jobs.retry import retry_failures
from ordersieve.jobs.run import (
    Run,
    read_all_file_reports,
    read_file_reports,
    read_latest_summary,
)
from ordersieve.jobs.watcher import poll_folder
from ordersieve.operators.counts import FILE_COUNTS, summarise_counts
from ordersieve.operators.selection import reading_order
from ordersieve.sources.folder import CapturedFolder, input_files
from ordersieve.sources.tables import read_table
from ordersieve.sources.watch_state import import_state_from_tables
from ordersieve.workspace import new_work_dir

# Default start times are fixed so that query results are reproducible.
DAILY_START = datetime(2026, 4, 1, 5, 0, tzinfo=UTC)
POLL_START = datetime(2026, 3, 31, 0, 1, tzinfo=UTC)
MANUAL_START = datetime(2026, 3, 31, 9, 30, tzinfo=UTC)


def daily_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    started_at: datetime = DAILY_START,
) -> DataFrame:
    """Clean every input file, write all datasets and reports, and return the per-file reports."""
    run = Run(output_dir or new_work_dir(spark, "daily"), started_at)
    clean_folder(CapturedFolder.load(spark, data_dir), run)
    return read_file_reports(spark, run).drop("generated_at_utc")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals that the daily run would report, without writing anything (dry run)."""
    folder = CapturedFolder.load(spark, data_dir)
    return summarise_counts(
        count_files(folder, input_files(folder.listing()).select("file_name"))
    )


def watcher_triggered_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    started_at: datetime = POLL_START,
) -> DataFrame:
    """Poll the folder once and return the report and trigger cause for each cleaned file."""
    run = Run(output_dir or new_work_dir(spark, "watcher"), started_at)
    poll = poll_folder(
        CapturedFolder.load(spark, data_dir),
        run,
        import_state_from_tables(spark, data_dir),
    )
    causes_df = poll.files.withColumnRenamed("file_name", "input_file")
    reports_df = read_all_file_reports(spark, run.output_dir, run.run_id).join(
        causes_df, "input_file"
    )
    return reports_df.select("run_id", "input_file", "cause", *FILE_COUNTS, "status")


def manual_glob_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    started_at: datetime = MANUAL_START,
    pattern: str = "web_*.csv",
) -> DataFrame:
    """Clean the files matching a glob pattern as a single source and return the run summary."""
    run = Run(output_dir or new_work_dir(spark, "manual"), started_at)
    # If no files match, the run writes a failure summary, which is returned instead of raising.
    with suppress(BadSelection):
        clean_pattern(CapturedFolder.load(spark, data_dir), pattern, run)
    return read_latest_summary(spark, run.output_dir)


def requested_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a success or failure summary for each requested run."""
    path = f"{output_dir or new_work_dir(spark, 'requests')}/reports/requested_runs"
    requests_df = read_table(spark, data_dir, "run_requests")
    summaries_df = summarise_requests(
        CapturedFolder.load(spark, data_dir), requests_df, path
    )
    return summaries_df.drop("file_list", "file_glob", "generated_at_utc")


def select_run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's file list, pattern or default into the files it would read."""
    requests_df = read_table(spark, data_dir, "run_requests")
    return reading_order(requests_df, read_table(spark, data_dir, "input_files"))


def rerun_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    started_at: datetime = DAILY_START,
) -> DataFrame:
    """Simulate recovery: interrupt the daily run, rerun it and return its clean dataset."""
    run = Run(output_dir or new_work_dir(spark, "rerun"), started_at)
    folder = CapturedFolder.load(spark, data_dir)
    with suppress(RunStopped):
        clean_folder(
            folder, run, RunOptions(should_stop=lambda output: output != "clean")
        )
    clean_folder(folder, run)
    return read_clean_rows(spark, run)


def retry_failed_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry files from failed or killed runs that have not been processed successfully since."""
    run = Run(output_dir or new_work_dir(spark, "retry"))
    run_log_df = read_table(spark, data_dir, "run_log")
    return retry_failures(CapturedFolder.load(spark, data_dir), run_log_df, run)


def publish_curated_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    started_at: datetime = DAILY_START,
) -> DataFrame:
    """Atomically publish the folder's clean orders by month and return a monthly summary."""
    table = curated_table(
        spark, f"{output_dir or new_work_dir(spark, 'publish')}/curated_orders"
    )
    publish_folder(CapturedFolder.load(spark, data_dir), table, started_at)
    return summarise_by_month(table.read())


def archive_processed_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    started_at: datetime = DAILY_START,
) -> DataFrame:
    """Archive a run's raw input for replay and return the archive status of each file."""
    run = Run(output_dir or new_work_dir(spark, "archive"), started_at)
    folder = CapturedFolder.load(spark, data_dir)
    return archive_inputs(folder, f"{run.output_dir}/archive", run.run_id)
