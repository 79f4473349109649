"""Detect inconsistently formatted variants of a value, which exact matching treats as distinct.

Rows are counted per variant first, so each window partition holds only a value's few variants.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    length,
    lit,
    lower,
    ltrim,
    max_by,
    regexp_replace,
    struct,
)

from ordersieve.operators.frames import hash_prefixed_keys

ID_FIELDS = ("order_id", "customer_id", "product_id")

# ASCII whitespace and the no-break space, all of which are invisible in a spreadsheet.
_WHITESPACE_PATTERN = r"[\s\xA0]"


def find_id_variants(
    valid_df: DataFrame, fields: Sequence[str] = ID_FIELDS
) -> DataFrame:
    """Find ids that differ only in case or whitespace from their most frequent variant, ``usual_id``.

    Deduplication treats each variant as a distinct id. Frequency ties go to the one that sorts first.
    """
    variants_df = (
        valid_df.unpivot([], list(fields), "field", "written_id")
        .groupBy("field", "written_id")
        .agg(count("*").alias("written_rows"))
    )
    normalised_id = lower(regexp_replace("written_id", _WHITESPACE_PATTERN, ""))
    id_window = Window.partitionBy(*hash_prefixed_keys("field", normalised_id))
    frequency_window = id_window.orderBy(desc("written_rows"), "written_id")
    canonical_variant = first(struct("written_id", "written_rows")).over(
        frequency_window
    )
    return (
        variants_df.withColumn("usual", canonical_variant)
        .select(
            *variants_df.columns,
            col("usual.written_id").alias("usual_id"),
            col("usual.written_rows").alias("usual_rows"),
        )
        .where(col("written_id") != col("usual_id"))
    )


def find_truncated_postal_codes(valid_df: DataFrame) -> DataFrame:
    """Find postal codes that lost leading zeros, and return each with its ``restored_code``.

    Only observed values are used: a code is restored to the longest form of the same number
    delivered for the same city and state.
    """
    location_key = ["state", "city"]
    postal_code = col("postal_code")
    variants_df = (
        valid_df.where(
            (col("state") != "") & (col("city") != "") & postal_code.rlike(r"^\d+\z")
        )
        .groupBy(*location_key, postal_code)
        .agg(count("*").alias("affected_rows"))
    )
    code_window = Window.partitionBy(*location_key, ltrim(postal_code, lit("0")))
    longest_code = max_by(postal_code, length(postal_code)).over(code_window)
    return variants_df.withColumn("restored_code", longest_code).where(
        postal_code != col("restored_code")
    )
