"""Archive a run's raw input so that the run can be replayed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, struct, when

from ordersieve.functions.file_names import is_input_name
from ordersieve.functions.values import set_fingerprint
from ordersieve.sinks.datasets import write_dataset
from ordersieve.sources.folder import CapturedFolder, InputFolder, input_files
from ordersieve.storage import Storage
from ordersieve.workspace import checkpoint, checkpoint_with_metrics


class ArchiveMismatchError(RuntimeError):
    """Raised when an archive's contents do not match the source files."""


def archive_inputs(folder: InputFolder, archive_dir: str, run_id: str) -> DataFrame:
    """Copy the input files' text to ``processed_<run_id>``, verify it and return a per-file report.

    The archive uses the layout that ``CapturedFolder.load`` reads, so any job can run against it.
    The input folder is not modified. Once an archive has passed verification, later calls verify
    it again but never rewrite it.
    """
    listing_df = checkpoint(folder.listing())
    storage = Storage(folder.spark)
    archive_name = f"processed_{run_id}"
    path = f"{archive_dir}/{archive_name}"
    marker_path = f"{path}/checked.json"

    files_df = input_files(listing_df)
    lines_df = folder.lines(files_df)
    is_verified = storage.exists(marker_path)
    if not is_verified:
        write_dataset(lines_df, f"{path}/csv_lines.parquet", "parquet")
        write_dataset(files_df, f"{path}/input_files.parquet", "parquet")

    archive = CapturedFolder.load(folder.spark, path)
    comparison_df = _summarise_contents(files_df, lines_df, "source").join(
        _summarise_contents(archive.listed, archive.text, "copy"), "file_name", "full"
    )
    is_mismatch = ~col("source").eqNullSafe(col("copy"))
    comparison_df, metrics = checkpoint_with_metrics(
        comparison_df, files=count("*"), different=count_if(is_mismatch)
    )
    if metrics["different"]:
        raise ArchiveMismatchError(
            f"{metrics['different']} files differ between the folder and {path}"
        )
    if not is_verified:
        storage.write_json(marker_path, {"run_id": run_id, "files": metrics["files"]})

    is_archived = is_input_name(col("file_name"))
    return listing_df.join(comparison_df, "file_name", "left").select(
        "file_name",
        is_archived.alias("archived"),
        when(is_archived, archive_name).alias("archive_folder"),
        "copy.line_count",
        "copy.char_count",
    )


def _summarise_contents(
    files_df: DataFrame, lines_df: DataFrame, output_col: str
) -> DataFrame:
    stats_df = lines_df.groupBy(col("source_file").alias("file_name")).agg(
        count("*").alias("line_count"),
        F.sum(length("line_text")).alias("char_count"),
        set_fingerprint("line_no", "line_text").alias("fingerprint"),
    )
    all_files_df = (
        files_df.select("file_name").join(stats_df, "file_name", "full").fillna(0)
    )
    return all_files_df.select(
        "file_name", struct(*stats_df.columns[1:]).alias(output_col)
    )
