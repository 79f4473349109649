"""Report the processing backlog and run health of an input folder."""

from pyspark.sql.functions import col, count_if, desc

from ordersieve.jobs.run import read_run_log, read_runs
from ordersieve.operators.run_history import (
    health_by_day,
    open_failures,
    find_unprocessed_files,
)
from ordersieve.sources.folder import InputFolder, input_files


def get_folder_status(folder: InputFolder, output_dir: str, days: int = 7) -> dict:
    """Return pending and failed file counts, and run health for the last ``days`` days with runs."""
    run_log_df = read_run_log(folder.spark, output_dir)
    state_counts = [
        count_if(col("state") == state).alias(state)
        for state in ("never_cleaned", "changed_since")
    ]
    backlog_df = find_unprocessed_files(input_files(folder.listing()), run_log_df).agg(
        *state_counts
    )
    health_df = health_by_day(read_runs(folder.spark, output_dir))
    sorted_health_df = health_df.withColumn(
        "run_day", col("run_day").cast("string")
    ).sort(desc("run_day"))
    return {
        **backlog_df.first().asDict(),
        "open_failures": open_failures(run_log_df).count(),
        "days": [row.asDict() for row in sorted_health_df.take(days)],
    }
