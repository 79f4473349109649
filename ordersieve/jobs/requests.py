"""On-demand cleaning runs for a file list, a glob pattern or the whole folder."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from ordersieve.functions.times import format_run_id
from ordersieve.jobs.cleaning import (
    RunOptions,
    clean_files,
    clean_paths,
    count_files,
    list_for_run,
)
from ordersieve.jobs.run import Run, now
from ordersieve.operators.counts import run_totals
from ordersieve.operators.selection import requested_files, selection_problem
from ordersieve.sinks.datasets import read_dataset
from ordersieve.sinks.folders import write_folders
from ordersieve.sources.folder import CsvFolder, InputFolder
from ordersieve.storage import Storage
from ordersieve.workspace import checkpoint


def process_request(
    folder: InputFolder,
    run: Run,
    file_list: str | None = None,
    file_glob: str | None = None,
    options: RunOptions = RunOptions(),
) -> dict:
    """Execute one cleaning run and return its summary.

    ``file_list`` (colon-separated names) overrides ``file_glob``, which overrides the default of
    all input files. A file that is listed twice is cleaned twice.
    """
    listing_df = list_for_run(folder, run)
    request_df = folder.spark.range(1).select(
        col("id").alias("request_id"),
        lit(file_list or "").alias("file_list"),
        lit(file_glob or "").alias("file_glob"),
    )
    files_df = requested_files(request_df, listing_df).select(
        "file_name", "position", "listed"
    )
    return clean_files(folder, files_df.fillna({"position": 0}), run, options)


def process_path_request(
    default_folder: CsvFolder,
    run: Run,
    file_list: str | None = None,
    file_glob: str | None = None,
    options: RunOptions = RunOptions(),
) -> dict:
    """Like ``process_request``, but paths and glob patterns may specify their own directory."""
    entries = [entry for entry in (file_list or "").strip().split(":") if entry.strip()]
    if not entries:
        return process_request(
            resolve_folder(file_glob or "", default_folder),
            run,
            None,
            file_glob,
            options,
        )
    if not any("/" in entry for entry in entries):
        return process_request(default_folder, run, file_list, None, options)
    qualify_path = Storage(default_folder.spark).qualified
    paths = [
        qualify_path(entry if "/" in entry else f"{default_folder.path}/{entry}")
        for entry in entries
    ]
    files_df = default_folder.spark.createDataFrame(
        list(enumerate(paths)), "position long, path string"
    )
    return clean_paths(files_df, run, options)


def resolve_folder(pattern: str, default_folder: CsvFolder) -> CsvFolder:
    """Return the folder for the pattern's directory part, falling back to the default folder."""
    return CsvFolder(
        default_folder.spark, posixpath.dirname(pattern.strip()) or default_folder.path
    )


def summarise_requests(
    folder: InputFolder, requests_df: DataFrame, path: str
) -> DataFrame:
    """Write a success or failure summary for each request in a batch, and read them back.

    A file is cleaned once however many requests select it, since its counts do not depend on
    other files. The summaries include ``file_list`` and ``file_glob`` to show what was requested.
    """
    entries_df = checkpoint(requested_files(requests_df, folder.listing()))
    counts_df = count_files(
        folder, entries_df.where("listed").select("file_name").distinct()
    )
    # Union in a placeholder entry per request, so requests that select no files still get a row.
    entry_counts_df = entries_df.join(
        counts_df, col("file_name") == col("input_file"), "left"
    ).unionByName(requests_df.select("request_id"), allowMissingColumns=True)
    succeeded = selection_problem().isNull()
    outcomes_df = entry_counts_df.groupBy("request_id").agg(
        when(succeeded, "success").otherwise("failed").alias("status"),
        selection_problem().alias("reason"),
        count("file_name").alias("selected_files"),
        *[
            when(succeeded, total).otherwise(0).alias(name)
            for name, total in run_totals().items()
        ],
    )
    summaries_df = requests_df.join(outcomes_df, "request_id").select(
        "request_id",
        format_run_id("requested_at").alias("run_id"),
        *outcomes_df.columns[1:],
        "file_list",
        "file_glob",
        lit(now().isoformat()).alias("generated_at_utc"),
    )
    write_folders(summaries_df, path, "request_id", summaries_df.columns[1:], "json")
    written_df = read_dataset(
        requests_df.sparkSession, path, summaries_df.schema, "json"
    )
    return written_df.select(*summaries_df.columns)
