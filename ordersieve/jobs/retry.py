"""Retry files that earlier runs failed to clean."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from ordersieve.jobs.cleaning import RunOptions, clean_files
from ordersieve.jobs.run import FILE_REPORT_SCHEMA, Run, read_file_reports
from ordersieve.operators.counts import FILE_COUNTS
from ordersieve.operators.run_history import open_failures
from ordersieve.sources.folder import InputFolder, input_files
from ordersieve.sources.tables import create_empty_df
from ordersieve.workspace import checkpoint_with_metrics


def retry_failures(
    folder: InputFolder,
    run_log_df: DataFrame,
    run: Run,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Clean the files with an unresolved failure that are still ``present`` in the folder.

    Returns every file with an unresolved failure, with null counts for missing files. The run is
    skipped if none of the files is present.
    """
    spark = folder.spark
    listing_df = input_files(folder.listing()).select("file_name")
    failures_df, metrics = checkpoint_with_metrics(
        open_failures(run_log_df).join(
            listing_df, col("input_file") == col("file_name"), "left"
        ),
        present=count("file_name"),
    )
    is_present = col("file_name").isNotNull()
    reports_df = create_empty_df(spark, FILE_REPORT_SCHEMA)
    if metrics["present"]:
        clean_files(
            folder, failures_df.where(is_present).select("file_name"), run, options
        )
        reports_df = read_file_reports(spark, run)
    return failures_df.join(reports_df, "input_file", "left").select(
        "input_file",
        "failed_runs",
        "last_failed_run",
        is_present.alias("present"),
        *[when(is_present, coalesce(name, lit(0))).alias(name) for name in FILE_COUNTS],
    )
