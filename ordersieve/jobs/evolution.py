"""Schema evolution for a string-typed order table that gains columns as files introduce them."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_arrays,
    struct,
    transform,
    transform_values,
    trim,
    try_element_at,
    when,
)

from ordersieve.functions.csv_text import split_fields
from ordersieve.functions.values import total
from ordersieve.operators.frames import prevent_filter_pushdown
from ordersieve.operators.records import file_headers, extract_fields, record_lines
from ordersieve.schema import LINE_ID, ORDER_FIELDS, FILE_SIGNATURE_FIELDS
from ordersieve.sinks.merging import replace_files, upsert
from ordersieve.sinks.table import SnapshotTable
from ordersieve.sources.folder import InputFolder, input_files
from ordersieve.workspace import checkpoint, checkpoint_with_metrics

# source_file is reserved for lineage, so a colliding input column gets a leading underscore.
_LINEAGE_COLUMN_PATTERN = re.compile(r"_*source_file")


class EvolvingTable:
    """Store the records of all order files, plus each file's signature and column ``names``.

    An order file has at least one record and an ``order_id`` column. Column names are trimmed and
    lowercased, empty names are ignored, and a duplicate name resolves to its first occurrence.
    Order fields are stored as columns and all other fields in a map, so headers can be arbitrarily
    wide and new columns require no rewrite.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rows = SnapshotTable(spark, f"{path}/rows", cluster_by=LINE_ID)
        self.files = SnapshotTable(spark, f"{path}/files")

    def load(self, folder: InputFolder) -> None:
        """Incrementally load new and modified input files, replacing their stored rows."""
        signature = struct(*FILE_SIGNATURE_FIELDS).alias("signature")
        pending_df = input_files(folder.listing()).select("file_name", signature)
        if self.files.exists():
            pending_df = pending_df.join(
                self.files.read(), pending_df.columns, "left_anti"
            )
        pending_df, metrics = checkpoint_with_metrics(pending_df, count=count("*"))
        if self.files.exists() and not metrics["count"]:
            return

        lines_df = folder.lines(pending_df)
        raw_header = split_fields(col("header_line"))
        headers_df = checkpoint(
            file_headers(lines_df, pending_df)
            .withColumn("header", transform(raw_header, lambda name: lower(trim(name))))
            .where((col("records") > 0) & array_contains("header", "order_id"))
            .withColumn("names", array_remove(array_distinct("header"), ""))
        )
        records_df = _parse_records(lines_df, headers_df)
        file_columns_df = headers_df.select(
            col("source_file").alias("file_name"), "names"
        )
        files_df = pending_df.join(file_columns_df, "file_name", "left")

        # Commit rows first: if the job fails between the writes, the next run reloads these files.
        self.rows.create_if_missing(records_df.schema)
        replace_files(
            self.rows,
            pending_df.withColumnRenamed("file_name", "source_file"),
            records_df,
        )
        self.files.create_if_missing(files_df.schema)
        upsert(self.files, files_df, ["file_name"])

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return the rows with ``source_file`` and the named columns (all columns by default)."""
        if names is None:
            names_df = self.files.read().select(explode("names")).distinct()
            names = sorted(name for (name,) in names_df.collect())
        columns = [
            _field_value(name).alias(
                f"_{name}" if _LINEAGE_COLUMN_PATTERN.fullmatch(name) else name
            )
            for name in names
        ]
        return self.rows.read().select("source_file", *columns)

    def describe(self) -> DataFrame:
        """Profile each input column, reporting its completeness and the file that introduced it."""
        rows_df = self.rows.read()
        order_fields = map_from_arrays(lit(list(ORDER_FIELDS)), array(*ORDER_FIELDS))
        entries = concat(map_entries(order_fields), map_entries("other_fields"))
        non_blank_df = rows_df.select(inline(entries)).where(trim("value") != "")
        counts_df = non_blank_df.groupBy(col("key").alias("column_name")).count()
        file_columns_df = self.files.read().withColumn("column_name", explode("names"))
        earliest_file = F.min(
            when(col("names").isNotNull(), struct("signature.mtime", "file_name"))
        )
        is_order_field = col("column_name").isin(*ORDER_FIELDS).alias("is_order_field")
        return (
            file_columns_df.unionByName(counts_df, allowMissingColumns=True)
            .groupBy("column_name", is_order_field)
            .agg(
                count("file_name").alias("files"),
                earliest_file["file_name"].alias("first_file"),
                total("count").alias("filled_values"),
            )
            .withColumn("table_rows", rows_df.agg(count("*")).scalar())
        )


def _parse_records(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    def get_indices(names: Column) -> Column:
        return transform(
            names, lambda name: (array_position("header", name) - 1).cast("int")
        )

    order_fields = lit(list(ORDER_FIELDS))
    other_names = array_except("names", order_fields)
    layouts_df = headers_df.withColumns(
        {
            "places": get_indices(order_fields),
            "other_places": map_from_arrays(other_names, get_indices(other_names)),
        }
    )
    records_df = record_lines(lines_df, layouts_df, "places", "other_places")
    split_df = records_df.withColumn("values", split_fields(col("line_text")))
    other_values = transform_values(
        "other_places", lambda _, index: get("values", index)
    )
    other_fields = map_filter(other_values, lambda _, value: value != "")
    parsed_df = extract_fields(
        prevent_filter_pushdown(split_df, ["values"]), col("values"), ORDER_FIELDS
    )
    return parsed_df.select(*LINE_ID, *ORDER_FIELDS, other_fields.alias("other_fields"))


def _field_value(name: str) -> Column:
    return (
        col(name) if name in ORDER_FIELDS else try_element_at("other_fields", lit(name))
    )
