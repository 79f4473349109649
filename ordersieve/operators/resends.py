"""Capture changes between versions of resent files, and track which rejected rows were resolved."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lag,
    lead,
    lit,
    size,
    struct,
    when,
)

from ordersieve.functions.values import matching_condition_names
from ordersieve.operators.frames import hash_prefixed_keys
from ordersieve.operators.skew import SkewAwareGroups, skew_aware_join
from ordersieve.operators.validation import (
    ORDER_RULES,
    validate_rows,
    passes,
    valid_rows,
)
from ordersieve.schema import BUSINESS_KEY, NON_KEY_FIELDS, FILE_BUSINESS_KEY, LINE_ID


def union_deliveries(initial_df: DataFrame, resends_df: DataFrame) -> DataFrame:
    """Union initial deliveries and resends, adding an ``is_resend`` flag."""
    return initial_df.withColumn("is_resend", lit(False)).unionByName(
        resends_df.withColumn("is_resend", lit(True))
    )


def diff_file_versions(initial_df: DataFrame, resends_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive versions of each file.

    A version is identified by file and arrival time; a resend overrides an initial delivery with
    the same time. Each version is deduplicated to the last valid line per business key. Only files
    with multiple versions are parsed.
    """
    deliveries_df = union_deliveries(initial_df, resends_df)
    version_key = ["source_file", "arrived_at"]
    # The window runs over one row per version, so its size is bounded by a file's delivery count.
    version_window = Window.partitionBy("source_file").orderBy("arrived_at")
    arrival_if_has_previous = when(
        lag("arrived_at").over(version_window).isNotNull(), col("arrived_at")
    )
    comparisons_df = (
        deliveries_df.groupBy(*version_key)
        .agg(F.max("is_resend").alias("is_resend"))
        .withColumn(
            "comparisons",
            array(arrival_if_has_previous, lead("arrived_at").over(version_window)),
        )
        .select(*version_key, "is_resend", explode("comparisons").alias("compared_at"))
        .where(col("compared_at").isNotNull())
    )
    compared_df = valid_rows(
        skew_aware_join(deliveries_df, comparisons_df, [*version_key, "is_resend"])
    )

    is_new_version = col("arrived_at") == col("compared_at")
    record = struct("line_no", *NON_KEY_FIELDS)
    paired_df = compared_df.groupBy(
        *hash_prefixed_keys(*FILE_BUSINESS_KEY, "compared_at")
    ).agg(
        F.max(when(~is_new_version, record)).alias("old"),
        F.max(when(is_new_version, record)).alias("new"),
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    field_changed = {
        f: (change_type == "update") & ~old[f].eqNullSafe(new[f])
        for f in NON_KEY_FIELDS
    }
    return paired_df.select(
        "source_file",
        col("compared_at").alias("arrived_at"),
        *BUSINESS_KEY,
        change_type.alias("change"),
        matching_condition_names(field_changed).alias("changed_fields"),
    ).where((col("change") != "update") | (size("changed_fields") > 0))


def track_reject_resolution(initial_df: DataFrame, resends_df: DataFrame) -> DataFrame:
    """Report whether a valid row with the same key arrived for each reject in an initial delivery.

    ``resolution`` is ``no_key``, ``covered`` (arrived by then), ``mended`` (arrived later) or ``open``.
    """
    has_key = passes(*[rule for rule in ORDER_RULES if rule.field in BUSINESS_KEY])
    is_valid = col("is_valid")
    keyed_df = validate_rows(union_deliveries(initial_df, resends_df)).where(has_key)
    valid_arrival = when(is_valid, struct("arrived_at", "source_file"))
    matches_df = (
        SkewAwareGroups(keyed_df, BUSINESS_KEY)
        .agg(
            F.min(valid_arrival).alias("match"),
            bool_or(~is_valid).alias("was_rejected"),
        )
        .where(col("was_rejected") & col("match").isNotNull())
    )
    # Rejected rows with a key were aggregated above, so ``_salts`` already includes their salts.
    rejects_by_key = SkewAwareGroups(
        validate_rows(initial_df).where(~is_valid), BUSINESS_KEY
    )
    match = col("match")
    is_resolved_later = match["arrived_at"] > col("arrived_at")
    resolution = (
        when(~has_key, "no_key")
        .when(match.isNull(), "open")
        .when(is_resolved_later, "mended")
        .otherwise("covered")
    )
    return rejects_by_key.join(matches_df, "left").select(
        *LINE_ID,
        resolution.alias("resolution"),
        when(is_resolved_later, match["arrived_at"]).alias("mended_at"),
        when(is_resolved_later, match["source_file"]).alias("mended_by"),
    )
