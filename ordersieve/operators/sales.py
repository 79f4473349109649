"""Build product records and sales metrics from the current row of each order line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from ordersieve.functions.times import format_month, utc_date
from ordersieve.functions.values import (
    non_empty_or_default,
    finite_or_null,
    most_frequent,
    total,
)
from ordersieve.operators.dedup import get_current_rows
from ordersieve.operators.frames import hash_prefixed_keys, pool
from ordersieve.schema import BUSINESS_KEY, ARRIVAL_SORT_KEY
from ordersieve.workspace import checkpoint

PRODUCT_FIELDS = ("product_name", "category", "sub_category")


def build_golden_products(valid_df: DataFrame, are_current: bool = False) -> DataFrame:
    """Build one golden record per product from each field's most frequent value across order lines.

    Set ``are_current`` if the rows have already been deduplicated by ``get_current_rows``.
    """
    attribute_cols = [
        non_empty_or_default(field).alias(field) for field in PRODUCT_FIELDS
    ]
    value_counts_df = (
        (valid_df if are_current else get_current_rows(valid_df, PRODUCT_FIELDS))
        .groupBy("product_id", *attribute_cols)
        .agg(
            count("*").alias("votes"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
        )
        .unpivot(
            ["product_id", "votes", "first", "last"],
            list(PRODUCT_FIELDS),
            "field",
            "value",
        )
        .groupBy("product_id", "field", "value")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    value_by_field = {
        field: when(col("field") == field, col("value")) for field in PRODUCT_FIELDS
    }
    category_count = when(
        value_by_field["category"].isNotNull(), col("votes")
    ).otherwise(0)
    return value_counts_df.groupBy("product_id").agg(
        *[
            most_frequent(value, "votes").alias(field)
            for field, value in value_by_field.items()
        ],
        total(when(col("field") == "category", col("votes"))).alias("order_lines"),
        (F.sum(category_count) - F.max(category_count)).alias("category_conflicts"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
    )


def restate_sales_by_month_end(valid_df: DataFrame) -> DataFrame:
    """Return line counts and sales per order month, as of the end of each month with deliveries.

    ``valid_df`` holds initial deliveries and resends (flagged by ``is_resend``); resends win ties.
    A line counts as new at the month-end close of its first arrival, and as restated at any close
    where its sales differ from the previous close. Lines are pre-aggregated by validity interval,
    so only the aggregates are exploded across closes.
    """
    latest_sales = F.max(struct(*ARRIVAL_SORT_KEY, "is_resend", "sales"))[
        "sales"
    ].alias("sales")
    arrival_month = format_month(utc_date("arrived_at")).alias("since")
    monthly_df = valid_df.groupBy(
        *hash_prefixed_keys(*BUSINESS_KEY), arrival_month
    ).agg(latest_sales)
    # Each key has at most one row per calendar month, which bounds the window partition size.
    history_window = Window.partitionBy("_hash", *BUSINESS_KEY).orderBy("since")
    window_cols = {
        "until": lead("since").over(history_window),
        "earlier": lag("sales").over(history_window),
    }
    intervals_df = checkpoint(
        monthly_df.withColumns(window_cols)
        .groupBy(format_month("order_date").alias("order_month"), "since", "until")
        .agg(
            count("*").alias("order_lines"),
            total(finite_or_null("sales")).alias("sales_total"),
            count_if(col("earlier").isNull()).alias("new_lines"),
            count_if(col("earlier") != col("sales")).alias("restated_lines"),
        )
    )
    close_months = intervals_df.agg(collect_set("since")).scalar()
    is_interval_start = col("close_month") == col("since")
    return (
        intervals_df.withColumn("closes", close_months)
        .withColumn("close_month", explode("closes"))
        .where("since <= close_month and (until is null or close_month < until)")
        .groupBy("close_month", "order_month")
        .agg(
            *[F.sum(name).alias(name) for name in ("order_lines", "sales_total")],
            *[
                total(when(is_interval_start, col(n))).alias(n)
                for n in ("new_lines", "restated_lines")
            ],
        )
    )


def roll_up_sales(valid_df: DataFrame) -> DataFrame:
    """Aggregate sales by month, region and category (``level`` 3), with subtotals down to level 0.

    Sums are rolled up from the level 3 aggregates, and each distinct count from its own
    deduplicated projection, so the full order lines are never expanded per grouping set.
    """
    dimensions = ["order_month", "region", "category"]
    current_df = get_current_rows(
        valid_df, ["region", "category", "quantity", "sales", "profit"]
    )
    order_lines_df = checkpoint(
        current_df.select(
            format_month("order_date").alias("order_month"),
            non_empty_or_default("region", "unknown").alias("region"),
            non_empty_or_default("category", "unknown").alias("category"),
            "order_id",
            "customer_id",
            "quantity",
            "sales",
            "profit",
        )
    )
    additive_metrics = {
        "order_lines": count("*"),
        "units": F.sum("quantity"),
        "sales_total": F.sum(finite_or_null("sales")),
        "profit_total": F.sum(finite_or_null("profit")),
    }
    base_agg_df = order_lines_df.groupBy(*dimensions).agg(
        *[expr.alias(name) for name, expr in additive_metrics.items()]
    )
    subtotals_df = base_agg_df.rollup(*dimensions).agg(
        *[F.sum(name).alias(name) for name in additive_metrics]
    )

    def deduplicate_per_level(column: str, metric_name: str) -> DataFrame:
        grouping_sets = [
            [*dimensions[:level], column] for level in range(len(dimensions) + 1)
        ]
        distinct_df = order_lines_df.select(*dimensions, column).distinct()
        return distinct_df.groupingSets(grouping_sets, *distinct_df.columns).agg(
            lit(1).alias(metric_name)
        )

    orders_df = deduplicate_per_level("order_id", "orders")
    customers_df = deduplicate_per_level("customer_id", "customers")
    # A rollup of empty input has no grand total row, so add a zero row to guarantee one.
    zero_total_df = valid_df.sparkSession.range(1).select(lit(0).alias("order_lines"))
    level = sum(col(name).isNotNull().cast("int") for name in dimensions)
    metric_names = [
        "order_lines",
        "orders",
        "customers",
        "units",
        "sales_total",
        "profit_total",
    ]
    return (
        pool(subtotals_df, orders_df, customers_df, zero_total_df)
        .groupBy(level.alias("level"), *dimensions)
        .agg(*[total(name).alias(name) for name in metric_names])
    )
