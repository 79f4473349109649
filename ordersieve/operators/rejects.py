"""Report why rows were rejected, and repair those that have an unambiguous fix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    trim,
    when,
)

from ordersieve.functions.parsing import (
    parse_date_leniently,
    parse_percentage,
    written_shape,
)
from ordersieve.functions.values import matching_condition_names
from ordersieve.operators.frames import prevent_filter_pushdown
from ordersieve.operators.validation import (
    ORDER_RULES,
    PARSERS,
    ValidationRule,
    flag_valid,
    passes,
    cast_order_fields,
    typed_value,
)
from ordersieve.schema import LINE_ID

# Fallback parser for each repairable field.
LENIENT_PARSERS = {
    "order_date": parse_date_leniently,
    "ship_date": parse_date_leniently,
    "discount": parse_percentage,
}


def explain_rejects(
    raw_df: DataFrame, rules: Sequence[ValidationRule] = ORDER_RULES
) -> DataFrame:
    """Return one row per line and failing field, with the ``reason`` and original ``raw_value``."""
    return _find_failures(raw_df, rules).drop("is_sole_cause")


def count_rule_failures(
    raw_df: DataFrame, rules: Sequence[ValidationRule] = ORDER_RULES
) -> DataFrame:
    """Count total and sole-cause failures per field and reason, including zero counts."""
    observed_df = (
        _find_failures(raw_df, rules)
        .groupBy("field", "reason")
        .agg(
            count("*").alias("failed_rows"),
            count_if("is_sole_cause").alias("sole_cause_rows"),
            count_distinct("source_file").alias("files"),
        )
    )
    failure_modes = [
        struct(lit(rule.field).alias("field"), lit(reason).alias("reason"))
        for rule in rules
        for reason in _failure_conditions(rule)
    ]
    all_modes_df = raw_df.agg(count("*").alias("rows")).select(
        inline(array(*failure_modes)), "rows"
    )
    failure_rate = col("failed_rows") / greatest("rows", lit(1))
    counts_df = all_modes_df.join(observed_df, ["field", "reason"], "left").fillna(0)
    return counts_df.withColumn("failed_share", failure_rate).drop("rows")


def _failure_conditions(rule: ValidationRule) -> dict[str, Column]:
    """Map each of a rule's failure reasons to its condition; the first match takes precedence."""
    value = typed_value(rule.field)
    conditions = {"missing": col(rule.field).isNull() | (trim(rule.field) == "")}
    if rule.field in PARSERS:
        conditions["unreadable"] = value.isNull()
    if rule.in_range is not None:
        conditions["out_of_range"] = ~rule.in_range(value)
    return conditions


def _find_failures(raw_df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    reason_cols = {
        f"_reason_{index}": coalesce(
            *[when(cond, reason) for reason, cond in _failure_conditions(rule).items()]
        )
        for index, rule in enumerate(rules)
    }
    rejected_df = (
        flag_valid(raw_df, rules).where(~col("is_valid")).withColumns(reason_cols)
    )
    failure_count = sum(col(name).isNotNull().cast("int") for name in reason_cols)
    rule_results = [
        struct(
            lit(rule.field).alias("field"),
            col(name).alias("reason"),
            col(rule.field).alias("raw_value"),
        )
        for rule, name in zip(rules, reason_cols, strict=True)
    ]
    per_field_df = rejected_df.select(
        *LINE_ID,
        inline(array(*rule_results)),
        (failure_count == 1).alias("is_sole_cause"),
    )
    return per_field_df.where(col("reason").isNotNull())


def summarise_unparseable_formats(raw_df: DataFrame) -> DataFrame:
    """Count unparseable dates and numbers by field and format pattern."""
    unparsed_cols = [
        when(typed_value(field).isNull(), trim(field)).alias(field) for field in PARSERS
    ]
    return (
        raw_df.select("source_file", *unparsed_cols)
        .unpivot("source_file", list(PARSERS), "field", "text")
        .where(col("text") != "")
        .groupBy("field", written_shape(col("text")).alias("shape"))
        .agg(
            count("*").alias("occurrences"),
            count_distinct("source_file").alias("files"),
            F.min("text").alias("example"),
        )
    )


def repair_rejects(raw_df: DataFrame) -> DataFrame:
    """Return the typed rejected rows that become valid with lenient date and discount parsing."""
    rejected_df = flag_valid(raw_df).where(~col("is_valid"))
    fallback_cols = {
        f"_{field}": parse(trim(field)) for field, parse in LENIENT_PARSERS.items()
    }
    typed_df = prevent_filter_pushdown(
        cast_order_fields(rejected_df.withColumns(fallback_cols)),
        [*PARSERS, *fallback_cols],
    )
    repaired_df = typed_df.withColumns(
        {
            "repaired_fields": matching_condition_names(
                {f: col(f).isNull() for f in LENIENT_PARSERS}
            ),
            **{field: coalesce(field, f"_{field}") for field in LENIENT_PARSERS},
        }
    )
    return repaired_df.where(passes(*ORDER_RULES)).select(
        *raw_df.columns, "repaired_fields"
    )
