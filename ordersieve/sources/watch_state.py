"""Save, load and import the state that the folder watcher persists between polls."""

import json
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    try_parse_json,
    when,
)

from ordersieve.schema import FILE_SIGNATURE_FIELDS
from ordersieve.sinks.table import SnapshotTable
from ordersieve.sources.hidden_files import json_members, read_in_tasks
from ordersieve.sources.tables import create_empty_df, read_table
from ordersieve.storage import Storage
from ordersieve.workspace import checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)

_JSON_NUMBER = r"^[ \t\r\n]*-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?[ \t\r\n]*\z"
_SURROGATE = re.compile(r"[\ud800-\udfff]")
_ENTRY_SCHEMA = (
    "entry struct<mtime: variant, ctime: variant, size: variant>, broken string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Error message substrings that indicate corrupt state rather than a cluster failure.
_CORRUPTION_ERROR_MARKERS = (
    "ChecksumException",
    "CANNOT_READ_FILE_FOOTER",
    "is not a Parquet file",
    "ParquetDecodingException",
    "PATH_NOT_FOUND",
)


@dataclass(frozen=True)
class WatchState:
    """The last poll's ``manifest`` (``file_name`` and signature) and ``seen`` file names."""

    manifest: DataFrame
    seen: DataFrame


def save_state(state_dir: str, listing_df: DataFrame) -> None:
    """Save a listing as both manifest and seen files, in one commit to keep them consistent."""
    table = SnapshotTable(listing_df.sparkSession, state_dir)
    table.overwrite(listing_df.select("file_name", *FILE_SIGNATURE_FIELDS))


def load_state(spark: SparkSession, state_dir: str) -> WatchState | None:
    """Load the latest saved state, or return None if it is missing or corrupt."""
    table = SnapshotTable(spark, state_dir)
    if not table.exists():
        return None
    try:
        manifest_df = checkpoint(table.read())
    except (ValueError, KeyError, TypeError, PySparkException, Py4JJavaError) as error:
        is_spark_error = isinstance(error, (PySparkException, Py4JJavaError))
        if is_spark_error and not any(
            marker in str(error) for marker in _CORRUPTION_ERROR_MARKERS
        ):
            raise
        logger.warning("Ignoring the damaged watcher state in %s: %s", state_dir, error)
        return None
    return WatchState(manifest_df, manifest_df.select("file_name"))


def import_state_from_tables(spark: SparkSession, data_dir: str) -> WatchState | None:
    """Import a previous watcher's state from tables in ``data_dir``, or return None if empty."""
    entries_df = read_table(spark, data_dir, "watch_state")
    return _build_imported_state(entries_df, read_table(spark, data_dir, "seen_files"))


def import_state_from_json(
    spark: SparkSession, manifest_path: str, seen_path: str
) -> WatchState | None:
    """Like ``import_state_from_tables``, but read the state from two JSON documents.

    The manifest maps file names to entries. The seen file names are a list or an object's keys.
    A missing or malformed document is treated as empty. Each document is parsed incrementally
    within a task, so it can be of any size.
    """
    entries_df = _read_json_members(spark, manifest_path).where(col("key").isNotNull())
    seen_name = coalesce("key", try_parse_json("value").cast("string"))
    return _build_imported_state(
        entries_df.toDF("file_name", "entry_json"),
        _read_json_members(spark, seen_path).select(seen_name.alias("file_name")),
    )


def parse_entries(entries_df: DataFrame) -> DataFrame:
    """Parse ``entry_json`` into typed signature columns, with nulls for unparseable values.

    ``entry_format`` is ``current`` for an object, ``legacy`` for a bare modification time and
    ``unreadable`` for anything else.
    """
    entry_json = col("entry_json")
    # Spark's JSON parsers stop after the first value. Rule out trailing content by requiring
    # the text to parse both as a single array element and as an object member.
    wrapped_json = concat(lit('{"entry":'), entry_json, lit("}"))
    wrapper = from_json(wrapped_json, _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
    is_single_value = json_array_length(concat(lit("["), entry_json, lit("]"))) == 1
    parsed_df = entries_df.select(
        "file_name",
        when(is_single_value & wrapper["broken"].isNull(), wrapper["entry"]).alias(
            "entry"
        ),
        when(entry_json.rlike(_JSON_NUMBER), entry_json.try_cast("double")).alias(
            "bare_mtime"
        ),
    )
    entry = col("entry")
    return parsed_df.select(
        "file_name",
        when(entry.isNotNull(), "current")
        .when(col("bare_mtime").isNotNull(), "legacy")
        .otherwise("unreadable")
        .alias("entry_format"),
        coalesce(_variant_to_double(entry["mtime"]), "bare_mtime").alias("mtime"),
        _variant_to_double(entry["ctime"]).alias("ctime"),
        _variant_to_bigint(entry["size"]).alias("size"),
    )


def _build_imported_state(
    entries_df: DataFrame, seen_df: DataFrame
) -> WatchState | None:
    return (
        None if entries_df.isEmpty() else WatchState(parse_entries(entries_df), seen_df)
    )


def _variant_to_double(variant: Column) -> Column:
    is_number = schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, variant.try_cast("double"))


def _variant_to_bigint(variant: Column) -> Column:
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def _read_json_members(spark: SparkSession, path: str) -> DataFrame:
    """Read each member's ``key`` and JSON-encoded ``value``; return no rows if any is malformed."""
    empty_df = create_empty_df(spark, "key string, value string")
    storage = Storage(spark)
    if not storage.exists(path):
        return empty_df
    path_df = spark.range(1, numPartitions=1).select(
        lit(storage.qualified(path)).alias("path")
    )
    columns = {"key": pa.string(), "value": pa.string()}
    members_df = read_in_tasks(path_df, _parse_json_members, columns).select(*columns)
    is_corrupt = col("value").isNull()
    members_df, metrics = checkpoint_with_metrics(
        members_df.hint("rebalance"), damage=count_if(is_corrupt)
    )
    if metrics["damage"]:
        logger.warning("Ignoring %s, which is not a JSON object or list", path)
    return empty_df if metrics["damage"] else members_df


def _parse_json_members(text) -> Iterator[tuple[str | None, str | None]]:
    try:
        for key, value in json_members(text):
            # Non-UTF-8 file names are saved with lone surrogates, which Spark cannot represent.
            yield key and _SURROGATE.sub("\ufffd", key), json.dumps(value)
    except ValueError:
        yield None, None
