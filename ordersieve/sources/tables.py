"""Read the Parquet tables in a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.schema import ORDER_FIELDS
from ordersieve.storage import escape_glob

_INGEST_METADATA_SCHEMA = "source_file string, line_no bigint, arrived_at timestamp"
_RAW_ORDER_SCHEMA = ", ".join(f"{field} string" for field in ORDER_FIELDS)
LISTING_SCHEMA = "file_name string, mtime double, ctime double, size bigint"

TABLE_SCHEMAS = {
    "order_rows": f"{_INGEST_METADATA_SCHEMA}, {_RAW_ORDER_SCHEMA}",
    "order_resends": f"{_INGEST_METADATA_SCHEMA}, {_RAW_ORDER_SCHEMA}",
    "compact_rows": f"{_INGEST_METADATA_SCHEMA}, id string, name string, amount string",
    "csv_lines": "source_file string, line_no bigint, line_text string",
    "input_files": LISTING_SCHEMA,
    "watch_state": "file_name string, entry_json string",
    "seen_files": "file_name string",
    "folder_polls": f"polled_at timestamp, {LISTING_SCHEMA}",
    "run_log": (
        "run_id string, status string, reason string, input_paths array<string>, "
        "generated_at_utc timestamp"
    ),
    "run_requests": "request_id bigint, requested_at timestamp, file_list string, file_glob string",
}

# By default, a file stream skips files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    path = f"{escape_glob(data_dir)}/{name}.parquet"
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that picks up newly added files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    # Use a glob pattern because the file stream source rejects a plain path to a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def create_empty_df(spark: SparkSession, schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
