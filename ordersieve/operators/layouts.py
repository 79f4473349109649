"""Conform input files of any layout to the 20 order fields, keeping the values as strings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    size,
    struct,
    transform,
    trim,
    when,
)

from ordersieve.functions.csv_text import split_fields
from ordersieve.operators.frames import prevent_filter_pushdown
from ordersieve.operators.records import (
    file_headers,
    extract_fields,
    record_lines,
    with_header_names,
)
from ordersieve.operators.validation import flag_valid, valid_rows
from ordersieve.schema import LINE_ID, ORDER_FIELDS

# Maps order fields to their source columns in the three-column compact layout.
COMPACT_COLUMNS = {"order_id": "id", "customer_name": "name", "sales": "amount"}

# Order fields derived from a compact column, as (prefix, source column).
COMPACT_DERIVED = {
    "customer_id": ("CUST-", "id"),
    "product_id": ("PROD-", "id"),
    "product_name": ("Item-", "name"),
}

# Default values for the remaining order fields of a compact row.
COMPACT_DEFAULTS = {
    "order_date": "2026-03-14",
    "ship_date": "2026-03-16",
    "ship_mode": "Standard Class",
    "segment": "Consumer",
    "country": "India",
    "city": "DemoCity",
    "state": "DemoState",
    "postal_code": "000000",
    "region": "Demo",
    "category": "General",
    "sub_category": "General",
    "quantity": "1",
    "discount": "0",
    "profit": "0",
}

# Default ``source_file`` for input that lacks that column.
UNKNOWN_SOURCE = "unknown.csv"


def expand_compact(rows: DataFrame) -> DataFrame:
    """Replace ``id``, ``name`` and ``amount`` with the 20 order fields, keeping other columns."""
    fields = _compact_fields(lambda column: column)
    replaced_columns = (*COMPACT_COLUMNS.values(), *ORDER_FIELDS)
    other_columns = [
        name for name in rows.columns if name.lower() not in replaced_columns
    ]
    return rows.select(
        *other_columns, *[fields[field].alias(field) for field in ORDER_FIELDS]
    )


def conform_table(rows: DataFrame) -> DataFrame:
    """Conform a table with named columns to exactly the 20 order fields and ``source_file``.

    Compact tables are expanded. Otherwise, a field is null unless a column has its exact name.
    """
    if "source_file" not in rows.columns:
        rows = rows.withColumn("source_file", lit(UNKNOWN_SOURCE))
    column_names = {name.lower() for name in rows.columns}
    if (
        column_names.issuperset(COMPACT_COLUMNS.values())
        and "order_id" not in column_names
    ):
        rows = expand_compact(rows.select("source_file", *COMPACT_COLUMNS.values()))
    fields = [
        (col(field) if field in rows.columns else lit(None)).cast("string").alias(field)
        for field in ORDER_FIELDS
    ]
    return rows.select(*fields, "source_file")


def conform_records(
    lines: DataFrame, files: DataFrame, lenient: bool = False
) -> DataFrame:
    """Parse records into the 20 order fields, plus the line id and the other columns of ``files``.

    Fields are matched to columns by exact name. With ``lenient``, matching ignores case and
    padding, and a file whose header has semicolons but no comma is read as semicolon-delimited.
    """
    headers = with_layout(file_headers(lines, files), "layout", lenient)
    records = record_lines(lines, headers, "layout", *files.drop("file_name").columns)
    return _extract_order_fields(records, "layout", lenient).drop("line_text")


def conform_by_mapping(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Parse the files in ``mapping`` into the 20 order fields, ignoring their header names.

    Each row of ``mapping`` gives the ``field`` at a 1-based ``position`` in a ``source_file``.
    If several columns map to the same field, the first is used.
    """
    index = col("position") - 1
    field_indices = [
        coalesce(F.min(when(col("field") == field, index)), lit(-1))
        for field in ORDER_FIELDS
    ]
    by_file = mapping.groupBy(col("source_file").alias("file_name"))
    files = by_file.agg(array(*field_indices).cast("array<int>").alias("places"))
    layout = _layout_struct(
        _uses_semicolons(col("header_line")), lit(False), col("places")
    )
    records = record_lines(
        lines, file_headers(lines, files).withColumn("layout", layout), "layout"
    )
    return _extract_order_fields(records, "layout", lenient=True).drop("line_text")


def recover_misparsed_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the typed records that are valid under lenient parsing but not strict parsing."""
    headers = with_layout(file_headers(lines, files), "strict", lenient=False)
    headers = with_layout(headers, "lenient", lenient=True)
    misparsed_headers = headers.where(col("strict") != col("lenient"))
    records = record_lines(lines, misparsed_headers, "strict", "lenient")
    strict_df = _extract_order_fields(records, "strict", lenient=False)
    rejected_df = flag_valid(strict_df).where(~col("is_valid"))
    retry_df = rejected_df.select(*LINE_ID, "line_text", "lenient")
    return valid_rows(
        _extract_order_fields(retry_df, "lenient", lenient=True).drop("line_text")
    )


def inventory_layouts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each distinct header with the order layout, and count its files and records."""
    headers = (
        file_headers(lines, files)
        .groupBy("header_line")
        .agg(
            count("*").alias("files"),
            F.sum("records").alias("records"),
            F.min("source_file").alias("first_file"),
        )
    )
    field_indices = col("found.places")
    is_compact = col("found.compact")
    missing = F.filter(
        lit(list(ORDER_FIELDS)), lambda _, i: ~is_compact & (field_indices[i] < 0)
    )
    unused = F.filter("header", lambda _, i: ~array_contains(field_indices, i))
    layout_type = (
        when(is_compact, "compact")
        .when(array_min(field_indices) >= 0, "full")
        .when(array_max(field_indices) < 0, "foreign")
        .otherwise("partial")
    )
    return with_header_names(with_layout(headers, "found", lenient=False)).select(
        "header_line",
        layout_type.alias("layout"),
        missing.alias("missing_fields"),
        unused.alias("unused_columns"),
        "files",
        "records",
        "first_file",
    )


def with_layout(headers: DataFrame, layout_col: str, lenient: bool) -> DataFrame:
    """Add a struct column describing how to parse the records under ``header_line``.

    Its ``places`` array holds the source column index of each order field, or -1 if missing.
    Duplicate header names (case-insensitive) are treated as missing.
    """
    line = col("header_line")
    use_semicolons = _uses_semicolons(line) if lenient else lit(False)
    raw_names = split_record(line, use_semicolons)
    lower_names = transform(
        raw_names, lambda name: lower(trim(name) if lenient else name)
    )
    name_cols = {
        "_exact": lower_names if lenient else raw_names,
        "_lowered": lower_names,
    }
    df = prevent_filter_pushdown(headers.withColumns(name_cols), list(name_cols))
    df = prevent_filter_pushdown(
        df.withColumn("_repeats", _repeats("_lowered")), ["_repeats"]
    )

    def find_index(name: Column | str, array_col: str) -> Column:
        is_duplicate = array_contains("_repeats", name)
        return when(is_duplicate, -1).otherwise(array_position(array_col, name) - 1)

    def find_indices(names: list[str | None], array_col: str) -> Column:
        indices = transform(
            lit(names), lambda name: coalesce(find_index(name, array_col), lit(-1))
        )
        return indices.cast("array<int>")

    def occurs_once(name: str) -> Column:
        return find_index(name, "_lowered") >= 0

    is_compact = (
        occurs_once("id")
        & occurs_once("name")
        & occurs_once("amount")
        & ~occurs_once("order_id")
    )
    compact_indices = find_indices(
        [COMPACT_COLUMNS.get(field) for field in ORDER_FIELDS], "_lowered"
    )
    field_indices = when(is_compact, compact_indices).otherwise(
        find_indices(list(ORDER_FIELDS), "_exact")
    )
    return df.withColumn(
        layout_col, _layout_struct(use_semicolons, is_compact, field_indices)
    ).drop(*name_cols, "_repeats")


def split_record(line: Column, use_semicolons: Column) -> Column:
    """Split a line on semicolons where ``use_semicolons`` is true, and on commas otherwise."""
    return when(use_semicolons, split_fields(line, ";")).otherwise(split_fields(line))


def _repeats(array_col: str) -> Column:
    """Return the duplicate names in an array, or null in the common case that there are none."""
    duplicates = F.filter(
        array_col, lambda name, index: array_position(array_col, name) <= index
    )
    return when(size(array_distinct(array_col)) < size(array_col), duplicates)


def _uses_semicolons(header_line: Column) -> Column:
    return header_line.contains(";") & ~header_line.contains(",")


def _layout_struct(
    use_semicolons: Column, is_compact: Column, field_indices: Column
) -> Column:
    fields = {
        "semicolons": use_semicolons,
        "compact": is_compact,
        "places": field_indices,
    }
    return struct(*[expr.alias(name) for name, expr in fields.items()])


def _extract_order_fields(
    records: DataFrame, layout_col: str, lenient: bool
) -> DataFrame:
    """Add the order fields to the records, using the ``with_layout`` struct in ``layout_col``."""
    line = col("line_text")
    values = split_record(line, col("semicolons")) if lenient else split_fields(line)
    extracted_df = extract_fields(
        records.select("*", f"{layout_col}.*"), values, ORDER_FIELDS
    )
    column_to_field = {column: field for field, column in COMPACT_COLUMNS.items()}
    expanded = _compact_fields(column_to_field.get)
    is_compact = col("compact")
    fields = {
        name: when(is_compact, expanded[name]).otherwise(col(name))
        for name in ORDER_FIELDS
    }
    return extracted_df.withColumns(fields).drop(layout_col, "semicolons", "compact")


def _compact_fields(resolve_column: Callable[[str], str]) -> dict[str, Column]:
    """Build the order field expressions for a compact row.

    ``resolve_column`` maps each compact column name to the column that holds its value.
    """
    trimmed = {
        column: trim(resolve_column(column)) for column in COMPACT_COLUMNS.values()
    }
    return {
        **{field: trimmed[column] for field, column in COMPACT_COLUMNS.items()},
        **{
            field: concat(lit(prefix), trimmed[column])
            for field, (prefix, column) in COMPACT_DERIVED.items()
        },
        **{field: lit(value) for field, value in COMPACT_DEFAULTS.items()},
    }
