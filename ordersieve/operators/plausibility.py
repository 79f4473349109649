"""Row-level and cross-row anomaly checks for data that has passed validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from ordersieve.functions.values import is_finite
from ordersieve.operators.ordered import number_rows
from ordersieve.operators.skew import SkewAwareGroups, skew_aware_join
from ordersieve.operators.validation import validate_rows
from ordersieve.schema import LINE_ID
from ordersieve.workspace import checkpoint

# (determinant, dependent) pairs: the first field should uniquely determine the second.
FUNCTIONAL_DEPENDENCIES = (
    ("order_id", "customer_id"),
    ("customer_id", "segment"),
    ("postal_code", "city"),
    ("city", "state"),
    ("state", "country"),
    ("product_id", "product_name"),
    ("product_id", "category"),
    ("sub_category", "category"),
)


def find_inconsistent_orders(valid_df: DataFrame) -> DataFrame:
    """Find orders with multiple customers or order dates, or a line shipped before its order date.

    A min/max comparison finds the few inconsistent orders; only those get exact distinct counts.
    """
    shipped_early = (col("ship_date") < col("order_date")).alias("early")
    lines = checkpoint(
        valid_df.select(
            *LINE_ID, "order_id", "customer_id", "order_date", shipped_early
        )
    )
    by_order = SkewAwareGroups(lines, ["order_id"])
    order_attrs = struct("customer_id", "order_date")
    order_flags = by_order.agg(
        ((F.min(order_attrs) != F.max(order_attrs)) | bool_or("early")).alias("offends")
    )
    return (
        by_order.join(order_flags.where("offends"), "left_semi")
        .groupBy("order_id")
        .agg(
            count("*").alias("valid_rows"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("order_date").alias("order_dates"),
            count_if("early").alias("early_shipments"),
            count_distinct("source_file").alias("files"),
        )
    )


def find_price_outliers(
    valid_df: DataFrame, factor: float = 10.0, min_rows: int = 5
) -> DataFrame:
    """Find rows with a unit price more than ``factor`` times above or below the product's median.

    Uses the exact lower median. Products with fewer than ``min_rows`` priced rows are skipped.
    """
    priced_df = checkpoint(
        valid_df.where(is_finite("sales") & (col("sales") > 0)).select(
            *LINE_ID, "product_id", (col("sales") / col("quantity")).alias("unit_price")
        )
    )
    price = col("unit_price")
    median = col("median_price")
    group_size = col("group_size")
    # Prices repeat, so sort only the distinct prices of each product.
    histogram = priced_df.groupBy("product_id", "unit_price").count()
    last_position = col("position")
    medians = (
        number_rows(histogram, ["product_id"], ["unit_price"], copies="count")
        .where(
            (group_size >= min_rows)
            & ceil(group_size / 2).between(
                last_position - col("count") + 1, last_position
            )
        )
        .select("product_id", price.alias("median_price"))
    )
    direction = when(price > factor * median, "high").when(
        median > factor * price, "low"
    )
    return (
        skew_aware_join(priced_df, medians, ["product_id"])
        .select(*priced_df.columns, median, direction.alias("direction"))
        .where(col("direction").isNotNull())
    )


def find_conversion_losses(raw_df: DataFrame) -> DataFrame:
    """Find numeric values in valid rows that were probably misparsed or lost in type conversion.

    Returns one row per line and field. ``loss`` is ``decimal_comma`` (``12,50`` parsed as 1250),
    ``fraction_cut`` (a quantity of 2.5 truncated to 2), ``not_finite`` or ``unreadable`` (an
    unparseable profit).
    """

    def classify_amount_loss(field: str) -> Column:
        text = trim(f"raw_{field}")
        without_thousands = regexp_replace(text, r",\d{3}\b", "")
        return (
            when(col(field).isNull(), when(text != "", "unreadable"))
            .when(~is_finite(field), "not_finite")
            .when(without_thousands.contains(","), "decimal_comma")
        )

    losses = {
        "sales": classify_amount_loss("sales"),
        "quantity": when(col("raw_quantity").rlike(r"\.\d*[1-9]"), "fraction_cut"),
        "profit": classify_amount_loss("profit"),
    }
    checks = [
        struct(
            lit(field).alias("field"),
            loss.alias("loss"),
            col(f"raw_{field}").alias("raw_value"),
            col(field).cast("double").alias("typed_value"),
        )
        for field, loss in losses.items()
    ]
    validated_df = validate_rows(
        raw_df.withColumns({f"raw_{field}": col(field) for field in losses})
    )
    field_results = validated_df.where("is_valid").select(
        *LINE_ID, inline(array(*checks))
    )
    return field_results.where(col("loss").isNotNull())


def check_functional_dependencies(
    valid_df: DataFrame,
    dependencies: Sequence[tuple[str, str]] = FUNCTIONAL_DEPENDENCIES,
) -> DataFrame:
    """Measure how well one string field determines another, to assess candidate validation rules.

    Rows where either field is blank are excluded. ``conflicting_rows`` is the minimum number of
    rows that would have to change for the dependency to hold.
    """
    dependency_cols = ["determinant", "dependent"]
    observations = [
        struct(
            lit(determinant).alias("determinant"),
            lit(dependent).alias("dependent"),
            col(determinant).alias("key"),
            col(dependent).alias("value"),
        )
        for determinant, dependent in dependencies
    ]
    key_stats = (
        valid_df.select(inline(array(*observations)))
        .where((col("key") != "") & (col("value") != ""))
        .groupBy(*dependency_cols, "key", "value")
        .count()
        .groupBy(*dependency_cols, "key")
        .agg(
            F.sum("count").alias("rows"),
            (F.sum("count") - F.max("count")).alias("dissenting"),
        )
    )
    return key_stats.groupBy(*dependency_cols).agg(
        F.sum("rows").alias("checked_rows"),
        count("*").alias("checked_keys"),
        count_if(col("dissenting") > 0).alias("conflicting_keys"),
        F.sum("dissenting").alias("conflicting_rows"),
        (F.sum("dissenting") / F.sum("rows")).alias("conflict_share"),
    )
