"""Propose column-to-field mappings for files with unrecognised headers.

Each column is profiled by the frequencies of its value patterns, prefixes and suffixes. Files with
known headers provide a reference profile for every order field. Unknown columns are compared
with these using the Bhattacharyya coefficient: 1 for equal distributions, 0 for disjoint ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    row_number,
    sqrt,
    trim,
    when,
)

from ordersieve.functions.parsing import written_shape
from ordersieve.operators.dedup import keep_last
from ordersieve.operators.layouts import split_record, with_layout
from ordersieve.operators.records import file_headers, record_lines
from ordersieve.operators.skew import SkewAwareGroups, skew_aware_join
from ordersieve.schema import ORDER_FIELDS
from ordersieve.sinks.datasets import save_table
from ordersieve.workspace import checkpoint


def propose_mappings(
    lines_df: DataFrame,
    files_df: DataFrame,
    model_dir: str,
    min_similarity: float = 0.55,
) -> DataFrame:
    """Return one row per column of each file that has records and an unrecognised header.

    ``closest_field`` is the most similar order field. It becomes the ``proposed_field`` if it meets
    ``min_similarity`` and no other column of the file ranks higher for that field. The model is
    saved as a table.
    """
    headers_df = with_layout(file_headers(lines_df, files_df), "layout", lenient=True)
    headers_df = checkpoint(
        headers_df.where((col("records") > 0) & ~col("layout.compact"))
    )
    is_unknown_header = array_max("layout.places") < 0

    model_df = save_table(
        fit(lines_df, headers_df.where(~is_unknown_header)), f"{model_dir}/marks"
    )
    unknown_headers_df = headers_df.where(is_unknown_header)
    closest_df = find_closest_fields(model_df, lines_df, unknown_headers_df)

    field_window = Window.partitionBy("source_file", "field").orderBy(
        desc("similarity"), "index"
    )
    is_match = (row_number().over(field_window) == 1) & (
        col("similarity") >= min_similarity
    )
    proposals_df = closest_df.withColumn("proposed_field", when(is_match, col("field")))
    column_names = split_record(col("header_line"), col("layout.semicolons"))
    columns_df = unknown_headers_df.select(
        "source_file", posexplode(column_names).alias("index", "column_name")
    )
    return columns_df.join(proposals_df, ["source_file", "index"], "left").select(
        "source_file",
        (col("index") + 1).alias("position"),
        "column_name",
        "proposed_field",
        col("field").alias("closest_field"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def fit(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Learn ``expected`` feature (``mark``) frequencies per ``field`` from known-layout files."""
    field_number = array_position("layout.places", col("index"))
    cells_df = _explode_cells(lines_df, headers_df).withColumn("number", field_number)
    frequencies_df = _feature_frequencies(cells_df.where(col("number") > 0), ["number"])
    field_name = element_at(lit(list(ORDER_FIELDS)), col("number").cast("int"))
    return frequencies_df.select(
        field_name.alias("field"), "mark", col("share").alias("expected")
    )


def find_closest_fields(
    model_df: DataFrame, lines_df: DataFrame, headers_df: DataFrame
) -> DataFrame:
    """Return the closest ``field`` and its ``similarity`` for each file and column ``index``."""
    column_keys = ["source_file", "index"]
    observed_df = _feature_frequencies(
        _explode_cells(lines_df, headers_df), column_keys
    )
    similarities_df = (
        skew_aware_join(observed_df, model_df, ["mark"], spread_by=F.hash(*column_keys))
        .groupBy(*column_keys, "field")
        .agg(
            F.round(F.sum(sqrt(col("share") * col("expected"))), 6).alias("similarity")
        )
    )
    return keep_last(similarities_df, column_keys, ["similarity"])


def _explode_cells(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    # Order and ship dates share a format, so distinguish them by which is earliest in the record.
    dates = regexp_extract_all("line_text", lit(r"\d{4}-\d\d-\d\d"), 0)
    values = split_record(col("line_text"), col("layout.semicolons"))
    return (
        record_lines(lines_df, headers_df, "layout")
        .withColumn("first_date", array_min(dates))
        .select(
            "source_file",
            "layout",
            "first_date",
            posexplode(values).alias("index", "text"),
        )
        .withColumn("value", trim("text"))
        .where(col("value") != "")
        .withColumn("is_first_date", col("value").eqNullSafe(col("first_date")))
    )


def _feature_frequencies(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = col("value")
    is_date = value.rlike(r"^\d{4}-\d\d-\d\d\z")
    # Ignore a date's digits: they reflect when the file was written, not which field it is.
    date_feature = when(is_date, col("is_first_date").cast("string"))
    features = {
        "shape": written_shape(value),
        "begins": coalesce(date_feature, left(value, lit(2))),
        "ends": coalesce(
            date_feature, regexp_replace(right(value, lit(3)), "[1-9]", "9")
        ),
    }
    prefixed_features = array(
        *[concat(lit(f"{kind}:"), feature) for kind, feature in features.items()]
    )
    counts_df = (
        cells_df.groupBy(*keys, "value", "is_first_date")
        .count()
        .withColumn("mark", explode(prefixed_features))
        .groupBy(*keys, "mark")
        .agg(F.sum("count").alias("times"))
    )
    groups = SkewAwareGroups(checkpoint(counts_df), keys, spread_by=F.hash("mark"))
    with_totals_df = groups.join(groups.agg(F.sum("times").alias("marks")))
    return with_totals_df.select(
        *keys, "mark", (col("times") / col("marks")).alias("share")
    )
