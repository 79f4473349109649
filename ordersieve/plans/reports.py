"""Plans for reporting on data quality and pipeline run health."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.operators.counts import count_judged, with_run_total
from ordersieve.operators.estimates import (
    amount_quantiles,
    distinct_counts_by_month,
    find_hot_keys,
)
from ordersieve.operators.frames import pool
from ordersieve.operators.layouts import expand_compact
from ordersieve.operators.monitoring import (
    delivery_delays,
    monthly_drift,
    quality_by_day,
    reconcile_load,
    sender_freshness,
)
from ordersieve.operators.run_history import health_by_day, find_unprocessed_files
from ordersieve.operators.validation import validate_rows, valid_rows
from ordersieve.sinks.datasets import read_dataset, write_dataset
from ordersieve.sources.folder import input_files
from ordersieve.sources.tables import read_table
from ordersieve.workspace import checkpoint, new_work_dir


def file_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five quality counts per full or compact file and in total, and read them back."""
    path = f"{output_dir or new_work_dir(spark, 'quality')}/reports/file_quality"
    compact_df = expand_compact(read_table(spark, data_dir, "compact_rows"))
    counts_df = count_judged(
        validate_rows(pool(read_table(spark, data_dir, "order_rows"), compact_df))
    )
    report_df = with_run_total(checkpoint(counts_df))
    write_dataset(report_df, path, "json")
    return read_dataset(spark, path, report_df.schema, "json")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals of each file's row counts and sales amounts by load outcome."""
    return reconcile_load(validate_rows(read_table(spark, data_dir, "order_rows")))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and rejection rate per arrival day, alerting against the prior week."""
    return quality_by_day(validate_rows(read_table(spark, data_dir, "order_rows")))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per order date to show when each day's data is complete."""
    return delivery_delays(valid_rows(read_table(spark, data_dir, "order_rows")))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sender's delivery cadence, flagging gaps longer than any seen before."""
    return sender_freshness(read_table(spark, data_dir, "order_rows"))


def value_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in ship mode, segment, region and category."""
    return monthly_drift(valid_rows(read_table(spark, data_dir, "order_rows")))


def run_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs per day: outcomes, max duration, most common failure and ID collisions."""
    return health_by_day(read_table(spark, data_dir, "run_log"))


def unprocessed_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input files that no successful run has read since they were last modified."""
    files_df = input_files(read_table(spark, data_dir, "input_files"))
    return find_unprocessed_files(files_df, read_table(spark, data_dir, "run_log"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order lines, orders, customers and products per arrival month."""
    return distinct_counts_by_month(
        valid_rows(read_table(spark, data_dir, "order_rows"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each amount column per category, for tuning range checks."""
    return amount_quantiles(valid_rows(read_table(spark, data_dir, "order_rows")))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files, orders, customers and products that account for at least 1% of all rows."""
    return find_hot_keys(read_table(spark, data_dir, "order_rows"))
