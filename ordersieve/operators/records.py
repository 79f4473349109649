"""Parse text lines into CSV records, using each file's own header.

``lines`` has ``source_file``, ``line_no`` and ``line_text``. ``files`` lists the files to read
in ``file_name``. Lines without content are skipped; a file's first remaining line is its header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    get,
    size,
    struct,
    when,
    zip_with,
)

from ordersieve.functions.csv_text import has_content, split_fields
from ordersieve.functions.values import non_empty_or_default
from ordersieve.operators.frames import prevent_filter_pushdown
from ordersieve.operators.skew import SkewAwareGroups


def file_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``files`` that have a header, with ``header_line`` and a ``records`` count."""
    first_line = F.min(struct("line_no", "line_text"))
    headers = _group_by_file(lines).agg(
        first_line["line_no"].alias("header_no"),
        first_line["line_text"].alias("header_line"),
        (count("*") - 1).alias("records"),
    )
    return headers.join(
        files.withColumnRenamed("file_name", "source_file"), "source_file"
    )


def record_lines(lines: DataFrame, headers: DataFrame, *header_cols: str) -> DataFrame:
    """Return the data lines of each file, joined with ``header_cols`` from its ``file_headers`` row.

    Callers add header-derived columns to ``headers`` so that they are computed once per file.
    """
    joined_df = _group_by_file(lines).join(
        headers.select("source_file", "header_no", "_salts", *header_cols)
    )
    return joined_df.where(col("line_no") > col("header_no")).drop("header_no")


def extract_fields(
    records: DataFrame, values: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named columns, taking each from ``values`` at its index in the ``places`` array.

    A field is null if its value is empty, or if its index is -1 or past the end of the record.
    """
    field_exprs = {
        name: get("_values", get("places", index)) for index, name in enumerate(names)
    }
    extracted_df = (
        records.withColumn("_values", values)
        .withColumns(field_exprs)
        .drop("_values", "places")
    )
    return prevent_filter_pushdown(extracted_df, names).withColumns(
        {name: non_empty_or_default(name) for name in names}
    )


def with_header_names(headers: DataFrame) -> DataFrame:
    """Add ``header``, the array of raw column names in ``header_line``."""
    return headers.withColumn("header", split_fields(col("header_line")))


def scan_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each record's ``header`` and ``fields``, with empty fields as null.

    ``fields`` is truncated or padded to the length of the header.
    """
    records = record_lines(
        lines, with_header_names(file_headers(lines, files)), "header"
    )
    values = F.slice(split_fields(col("line_text")), 1, size("header"))
    fields = zip_with(values, "header", lambda value, _: when(value != "", value))
    return records.select("source_file", "line_no", "header", fields.alias("fields"))


def find_malformed(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the records a run would silently pad, truncate or misparse, with their raw text."""
    headers = with_header_names(file_headers(lines, files))
    headers = headers.withColumn("expected_fields", size("header"))
    values = split_fields(col("line_text"))
    records = record_lines(lines, headers, "header_line", "expected_fields")
    records = prevent_filter_pushdown(records.withColumn("values", values), ["values"])
    actual_count = size("values")
    expected_count = col("expected_fields")
    problem = (
        when(col("line_text") == col("header_line"), "repeated_header")
        .when(actual_count < expected_count, "too_short")
        .when(actual_count > expected_count, "too_long")
        .when(array_max("values") == "", "all_empty")
    )
    return records.select(
        "source_file",
        "line_no",
        problem.alias("problem"),
        expected_count,
        actual_count.alias("found_fields"),
        "line_text",
    ).where(col("problem").isNotNull())


def _group_by_file(lines: DataFrame) -> SkewAwareGroups:
    return SkewAwareGroups(lines.where(has_content(col("line_text"))), ["source_file"])
