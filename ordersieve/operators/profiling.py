"""Data profiling: column statistics, type inference, file coverage and audit sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    row_number,
    trim,
    when,
    xxhash64,
)

from ordersieve.functions.csv_text import has_content, split_fields
from ordersieve.functions.file_names import is_input_name
from ordersieve.functions.parsing import DECIMAL_NOTATION, parse_date
from ordersieve.functions.values import non_empty_or_default, most_frequent, total
from ordersieve.operators.frames import (
    prevent_filter_pushdown,
    hash_prefixed_keys,
    pool,
)
from ordersieve.operators.records import file_headers, record_lines, with_header_names
from ordersieve.operators.validation import flag_valid
from ordersieve.schema import LINE_ID, ORDER_FIELDS
from ordersieve.workspace import checkpoint


def profile_columns(df: DataFrame, fields: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """Compute exact completeness, padding, cardinality and length of string columns in one scan."""
    frequencies = (
        df.unpivot([], list(fields), "field", "text")
        .withColumn("value", trim("text"))
        .groupBy("field", "value")
        .agg(
            F.count("*").alias("rows"),
            count_if(col("text") != col("value")).alias("padded"),
        )
    )
    value = col("value")
    count = col("rows")
    non_empty_value = non_empty_or_default("value")
    # Ensure every field gets a profile row even when the input is empty.
    all_fields = df.sparkSession.tvf.explode(lit(list(fields))).toDF("field")
    return (
        pool(frequencies, all_fields)
        .groupBy("field")
        .agg(
            total(when(value.isNull(), count)).alias("null_values"),
            total(when(value == "", count)).alias("empty_values"),
            total(when(value != "", count)).alias("filled_values"),
            total(when(value != "", col("padded"))).alias("padded_values"),
            F.count(non_empty_value).alias("distinct_values"),
            F.min(length(non_empty_value)).alias("min_length"),
            F.max(length(non_empty_value)).alias("max_length"),
            most_frequent(non_empty_value, "rows").alias("top_value"),
            F.max(when(value != "", count).otherwise(0)).alias("top_count"),
        )
    )


def infer_types(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column."""
    headers = checkpoint(
        with_header_names(file_headers(lines, files)).where(col("records") > 0)
    )
    cells = record_lines(lines, headers).select(
        "source_file", posexplode(split_fields(col("line_text"))).alias("index", "text")
    )
    value, value_type = trim("text"), col("kind")
    is_boolean = octet_length(value).between(4, 5) & value.rlike(
        r"(?i)^(?:true|false)\z"
    )
    narrowest_type = (
        # Fast path: most values start with a letter and can skip number and date parsing.
        when(value >= "A", when(is_boolean, "boolean"))
        .when(value.rlike(r"^[+-]?\d{1,18}\z"), "bigint")
        .when(value.rlike(rf"^[+-]?{DECIMAL_NOTATION}\z"), "double")
        .when(parse_date(value).isNotNull(), "date")
    )
    # Maps each candidate type to its count column and the value types it can represent.
    type_specs = {
        "bigint": ("integer_values", ["bigint"]),
        "double": ("number_values", ["bigint", "double"]),
        "date": ("date_values", ["date"]),
        "boolean": ("boolean_values", ["boolean"]),
    }
    counts = (
        prevent_filter_pushdown(
            cells.where(value != "").withColumn("kind", narrowest_type), ["kind"]
        )
        .groupBy("source_file", "index")
        .agg(
            F.count("*").alias("filled_values"),
            *[
                count_if(value_type.isin(accepted_types)).alias(name)
                for name, accepted_types in type_specs.values()
            ],
        )
    )
    matching_types = [
        when(col(name) == col("filled_values"), dtype)
        for dtype, (name, _) in type_specs.items()
    ]
    columns = headers.select(
        "source_file", posexplode("header").alias("index", "column_name")
    )
    return columns.join(counts, ["source_file", "index"], "left").select(
        "source_file",
        (col("index") + 1).alias("position"),
        "column_name",
        *[coalesce(name, lit(0)).alias(name) for name in counts.columns[2:]],
        coalesce(*matching_types, lit("string")).alias("inferred_type"),
    )


def reconcile_file_listing(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return every listed or loaded file, with the reason if run reports would omit it."""
    line_counts = lines.groupBy(col("source_file").alias("file_name")).agg(
        F.count("*").alias("line_count"),
        count_if(~has_content(col("line_text"))).alias("skipped_lines"),
    )
    listed_files = listing.select("file_name", "size", lit(True).alias("is_listed"))
    files = listed_files.join(line_counts, "file_name", "full").fillna(
        0, ["line_count", "skipped_lines"]
    )
    content_line_count = col("line_count") - col("skipped_lines")
    coverage = (
        when(col("is_listed").isNull(), "unlisted")
        .when(~is_input_name(col("file_name")), "ignored_name")
        .when(content_line_count == 0, "empty")
        .when(content_line_count == 1, "header_only")
        .otherwise("reported")
    )
    return files.select(
        "file_name",
        coverage.alias("coverage"),
        "size",
        "line_count",
        "skipped_lines",
        greatest(content_line_count - 1, lit(0)).alias("records"),
    )


def sample_for_audit(
    raw_df: DataFrame, rows_per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Return a random sample of raw rows, stratified by file and validity.

    Rows are ranked by a seeded hash of their line id, so the sample does not depend on storage
    order. Spark also applies a ``row_number`` limit before the shuffle (for limits up to 1,000
    rows), so each task shuffles only a few rows of a large file.
    """
    validity = when(col("is_valid"), "valid").otherwise("invalid")
    flagged_df = flag_valid(raw_df).withColumn("verdict", validity)
    strata_cols = ["source_file", "verdict"]
    sample_hash = xxhash64(lit(seed), *LINE_ID)
    sample_window = Window.partitionBy(*hash_prefixed_keys(*strata_cols)).orderBy(
        sample_hash, "line_no"
    )
    ranked_df = flagged_df.withColumn("draw", row_number().over(sample_window))
    stratum_sizes = flagged_df.groupBy(*strata_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    sample = ranked_df.where(col("draw") <= rows_per_stratum).join(
        stratum_sizes, strata_cols
    )
    return sample.select(*strata_cols, "draw", "stratum_rows", "line_no", *ORDER_FIELDS)
