"""Derive pipeline health metrics and the backlog of unprocessed files from the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lower,
    substring_index,
    unix_micros,
    unix_seconds,
    when,
)

from ordersieve.functions.file_names import base_name
from ordersieve.functions.times import parse_run_id, utc_date
from ordersieve.functions.values import most_frequent
from ordersieve.operators.skew import SkewAwareGroups


def open_failures(run_log_df: DataFrame) -> DataFrame:
    """Return the files whose run failed or was killed and that have had no successful run since.

    A success resolves a file's failures with the same or a lower run id. A run's ``input_paths``
    may span several rows of the log.
    """
    run_id = col("run_id")
    is_failed = ~col("succeeded")
    by_file = SkewAwareGroups(
        _attempts_per_file(run_log_df), ["input_file"], spread_by=F.hash("run_id")
    )
    last_success_df = by_file.agg(F.max(when(~is_failed, run_id)).alias("last_success"))
    return (
        by_file.join(last_success_df)
        .where(
            is_failed & (col("last_success").isNull() | (run_id > col("last_success")))
        )
        .groupBy("input_file")
        .agg(
            count_distinct(run_id).alias("failed_runs"),
            F.max(run_id).alias("last_failed_run"),
        )
    )


def find_unprocessed_files(files_df: DataFrame, run_log_df: DataFrame) -> DataFrame:
    """Return the listed files whose current content has not been processed by a successful run.

    ``state`` is ``never_cleaned``, or ``changed_since`` if the file was modified after its last
    successful run started. Unlike ``open_failures``, this also finds files never submitted to a run.
    """
    processed_df = (
        _attempts_per_file(run_log_df)
        .where("succeeded")
        .groupBy(col("input_file").alias("file_name"))
        .agg(F.max(parse_run_id(col("run_id"))).alias("last_cleaned_at"))
    )
    state = when(col("last_cleaned_at").isNull(), "never_cleaned").when(
        unix_seconds("last_cleaned_at") < col("mtime"), "changed_since"
    )
    return (
        files_df.join(processed_df, "file_name", "left")
        .select("file_name", state.alias("state"), "mtime", "size", "last_cleaned_at")
        .where(col("state").isNotNull())
    )


def health_by_day(run_log_df: DataFrame) -> DataFrame:
    """Summarise runs by start date: outcomes, run id collisions, max duration and top failure reason."""
    attempts_df = (
        run_log_df.distinct()
        .withColumn("started_at", parse_run_id(col("run_id")))
        .where(col("started_at").isNotNull())
        .withColumns({"run_day": utc_date("started_at"), "status": lower("status")})
    )
    status = col("status")
    duration_seconds = (
        unix_micros("generated_at_utc") - unix_micros("started_at")
    ) / 1e6
    per_run_df = attempts_df.groupBy("run_day", "run_id").agg(
        count("*").alias("attempts"),
        count_if(status == "success").alias("succeeded"),
        count_if(status == "failed").alias("failed"),
        F.max(duration_seconds).alias("seconds"),
    )
    per_day_df = per_run_df.groupBy("run_day").agg(
        *[F.sum(name).alias(name) for name in ("attempts", "succeeded", "failed")],
        F.sum(col("attempts") - col("succeeded") - col("failed")).alias("unfinished"),
        count_if(col("attempts") > 1).alias("shared_run_ids"),
        F.max("seconds").alias("longest_seconds"),
    )
    top_reasons_df = (
        attempts_df.where(status == "failed")
        .groupBy("run_day", substring_index("reason", "\n", 1).alias("first_line"))
        .count()
        .groupBy("run_day")
        .agg(most_frequent("first_line", "count").alias("top_reason"))
    )
    return per_day_df.join(top_reasons_df, "run_day", "left")


def _attempts_per_file(run_log_df: DataFrame) -> DataFrame:
    succeeded = lower("status").eqNullSafe("success")
    return (
        run_log_df.withColumn("path", explode("input_paths"))
        .where(col("path").isNotNull())
        .select(
            "run_id",
            succeeded.alias("succeeded"),
            base_name("path").alias("input_file"),
        )
    )
