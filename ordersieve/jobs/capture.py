"""Ingest an input folder into the tables that the built-in queries read."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros

from ordersieve.operators.layouts import conform_records
from ordersieve.schema import LINE_ID, ORDER_FIELDS
from ordersieve.sources.folder import CapturedFolder, InputFolder, input_files
from ordersieve.workspace import checkpoint


def capture_folder(
    folder: InputFolder, data_dir: str, lenient_headers: bool = False
) -> None:
    """Write the ``input_files``, ``csv_lines`` and ``order_rows`` tables to a new data folder.

    ``order_rows`` contains the records of all input files, conformed to the order schema but still
    as strings. A file's modification time is used as its arrival time. The job fails rather than
    overwrite an existing table.
    """
    listing_df = checkpoint(folder.listing())
    arrived_at = timestamp_micros(F.round(col("mtime") * 1_000_000).cast("long"))
    files_df = input_files(listing_df).select(
        "file_name", arrived_at.alias("arrived_at")
    )
    listing_df.write.parquet(f"{data_dir}/input_files.parquet")
    # Sort by file and line so that later runs on a few files benefit from data skipping.
    folder.lines(files_df).orderBy(*LINE_ID).write.parquet(
        f"{data_dir}/csv_lines.parquet"
    )

    lines_df = CapturedFolder.load(folder.spark, data_dir).text
    records_df = conform_records(lines_df, files_df, lenient_headers)
    orders_df = records_df.select(*LINE_ID, "arrived_at", *ORDER_FIELDS)
    orders_df.write.parquet(f"{data_dir}/order_rows.parquet")
