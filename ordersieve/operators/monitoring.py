"""Feed monitoring metrics: load reconciliation, data quality, freshness, latency and drift."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
    trunc,
    when,
)

from ordersieve.functions.times import format_month, utc_date, utc_hour
from ordersieve.functions.values import finite_or_null, is_finite, total
from ordersieve.operators.skew import SkewAwareGroups
from ordersieve.schema import BUSINESS_KEY, ARRIVAL_SORT_KEY
from ordersieve.workspace import checkpoint

DRIFT_FIELDS = ("ship_mode", "segment", "region", "category")


def reconcile_load(validated_df: DataFrame) -> DataFrame:
    """Total each file's rows and sales by outcome: invalid, current, duplicate or superseded."""
    arrival_key = struct(*ARRIVAL_SORT_KEY)
    latest = col("latest")
    by_key = SkewAwareGroups(validated_df, [*BUSINESS_KEY, "is_valid"])
    key_stats = by_key.agg(
        count("*").alias("copies"), F.max(arrival_key).alias("latest")
    )
    duplicate_keys = key_stats.where(col("is_valid") & (col("copies") > 1)).drop(
        "copies"
    )
    outcome = (
        when(~col("is_valid"), "invalid")
        .when(latest.isNull() | (latest == arrival_key), "current")
        .when(latest["source_file"] == col("source_file"), "repeat_in_file")
        .otherwise("superseded")
    )
    return (
        by_key.join(duplicate_keys, "left")
        .groupBy("source_file", outcome.alias("fate"))
        .agg(
            count("*").alias("row_count"),
            total(finite_or_null("sales")).alias("sales_total"),
            count_if(~is_finite("sales")).alias("rows_without_amount"),
        )
    )


def quality_by_day(
    validated_df: DataFrame,
    lookback_days: int = 7,
    alert_factor: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Compare each arrival day's invalid row rate with that of the preceding calendar days."""
    daily_df = validated_df.groupBy(utc_date("arrived_at").alias("day")).agg(
        count_distinct("source_file").alias("files"),
        count("*").alias("raw_rows"),
        count_if(~col("is_valid")).alias("invalid_rows"),
    )
    # Each day contributes to its own totals and to the lookback window of the following days.
    exploded_df = daily_df.withColumn(
        "age", explode(sequence(lit(0), lit(lookback_days)))
    )
    is_current_day = col("age") == 0
    totals = exploded_df.groupBy(date_add("day", "age").alias("arrival_day")).agg(
        *[
            F.sum(when(is_current_day, col(name))).alias(name)
            for name in daily_df.columns[1:]
        ],
        F.sum(when(~is_current_day, col("raw_rows"))).alias("prior_rows"),
        F.sum(when(~is_current_day, col("invalid_rows"))).alias("prior_invalid"),
    )
    # Compare the rates by cross-multiplying as decimals, which is exact and cannot overflow.
    observed = col("invalid_rows").cast("decimal(19)") * col("prior_rows")
    expected = col("prior_invalid").cast("decimal(19)") * col("raw_rows")
    alert = observed * alert_factor.denominator > expected * alert_factor.numerator
    return totals.where(col("raw_rows").isNotNull()).select(
        "arrival_day",
        *daily_df.columns[1:],
        (col("invalid_rows") / col("raw_rows")).alias("invalid_share"),
        (col("prior_invalid") / col("prior_rows")).alias("prior_share"),
        coalesce(alert, lit(False)).alias("alert"),
    )


def quality_by_hour(validated_df: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Count raw, valid, invalid and late rows per UTC arrival hour. Supports streaming input."""
    is_valid = col("is_valid")
    is_late = datediff(utc_date("arrived_at"), "order_date") > late_after_days
    return validated_df.groupBy(utc_hour("arrived_at").alias("window_start")).agg(
        count("*").alias("raw_rows"),
        count_if(is_valid).alias("valid_rows"),
        count_if(~is_valid).alias("invalid_rows"),
        count_if(is_valid & is_late).alias("late_rows"),
        total(when(is_valid, finite_or_null("sales"))).alias("valid_sales"),
    )


def sender_freshness(df: DataFrame, sender_pattern: str = r"^\p{L}*") -> DataFrame:
    """Report each sender's delivery cadence and the days since its last delivery.

    The sender is the part of the file name that matches the pattern, by default its leading
    letters. Staleness is measured against the latest arrival across all senders, and a sender is
    ``overdue`` once it exceeds the longest gap between that sender's previous deliveries.
    """
    sender = regexp_extract("source_file", sender_pattern, 0).alias("sender")
    daily_df = checkpoint(
        df.groupBy("source_file", "arrived_at")
        .count()
        .groupBy(sender, utc_date("arrived_at").alias("day"))
        .agg(count("*").alias("deliveries"), F.sum("count").alias("delivered_rows"))
    )
    # Each sender has at most one row per calendar day, which bounds the window partition size.
    gap = datediff("day", lag("day").over(Window.partitionBy("sender").orderBy("day")))
    sender_stats = (
        daily_df.withColumn("gap", gap)
        .groupBy("sender")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("delivered_rows").alias("delivered_rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    staleness_days = datediff(daily_df.agg(F.max("day")).scalar(), "last_day")
    is_overdue = coalesce(col("silent_days") > col("longest_gap_days"), lit(False))
    return sender_stats.withColumn("silent_days", staleness_days).withColumn(
        "overdue", is_overdue
    )


def delivery_delays(valid_df: DataFrame) -> DataFrame:
    """Summarize, per order date, the delay in days until each order line first arrived."""
    first_arrivals = valid_df.groupBy(*BUSINESS_KEY).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    delay_days = datediff(utc_date("arrived_at"), "order_date")
    # Compute the median from a histogram, whose size is bounded by the number of calendar days.
    histogram = first_arrivals.groupBy("order_date", delay_days.alias("delay")).count()
    delay, line_count = col("delay"), col("count")
    date_window = Window.partitionBy("order_date")
    reaches_median = 2 * F.sum(line_count).over(date_window.orderBy(delay)) >= F.sum(
        line_count
    ).over(date_window)
    return (
        histogram.withColumn("past_half", reaches_median)
        .groupBy("order_date")
        .agg(
            total(line_count).alias("order_lines"),
            total(when(delay < 0, line_count)).alias("ahead"),
            total(when(delay.between(0, 3), line_count)).alias("within_3_days"),
            total(when(delay.between(4, 30), line_count)).alias("within_30_days"),
            total(when(delay > 30, line_count)).alias("later"),
            F.min(when(col("past_half"), delay)).alias("median_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def monthly_drift(
    valid_df: DataFrame, fields: Sequence[str] = DRIFT_FIELDS
) -> DataFrame:
    """Compute the month-over-month total variation distance of each field's distribution."""
    value_cols = [coalesce(field, lit("")).alias(field) for field in fields]
    counts = (
        valid_df.select(
            trunc(utc_date("arrived_at"), "month").alias("own_month"), *value_cols
        )
        .unpivot("own_month", list(fields), "field", "value")
        .groupBy("field", "own_month", "value")
        .count()
    )
    # Emit each count twice: for its own month and as the baseline for the next month.
    months = explode(array("own_month", add_months("own_month", 1)))
    is_current_month = col("month") == col("own_month")
    paired_counts = (
        counts.withColumn("month", months)
        .groupBy("field", "month", "value")
        .agg(
            total(when(is_current_month, col("count"))).alias("now"),
            total(when(~is_current_month, col("count"))).alias("before"),
        )
    )
    current_count = col("now")
    previous_count = col("before")
    by_month = SkewAwareGroups(
        checkpoint(paired_counts), ["field", "month"], spread_by=F.hash("value")
    )
    totals = by_month.agg(
        F.sum(current_count).alias("month_rows"),
        F.sum(previous_count).alias("previous_rows"),
    )
    share_diff = F.abs(
        current_count / col("month_rows") - previous_count / col("previous_rows")
    )
    return (
        by_month.join(totals.where("month_rows > 0 AND previous_rows > 0"))
        .groupBy(
            "field",
            format_month("month").alias("arrival_month"),
            "month_rows",
            "previous_rows",
        )
        .agg(
            least(F.sum(share_diff) / 2, lit(1.0)).alias("drift"),
            count_if(previous_count == 0).alias("new_values"),
            count_if(current_count == 0).alias("vanished_values"),
        )
    )
