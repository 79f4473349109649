"""Cast order rows to their target types and apply the validation rules.

Every function takes rows with the 20 order fields as strings and passes other columns through.
All of them support both batch and streaming DataFrames.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from ordersieve.functions.parsing import (
    parse_date,
    parse_double,
    parse_int,
    parse_money,
)
from ordersieve.operators.frames import prevent_filter_pushdown
from ordersieve.schema import ORDER_FIELDS

# Parser for each non-string field.
PARSERS = {
    "order_date": parse_date,
    "ship_date": parse_date,
    "sales": parse_money,
    "quantity": parse_int,
    "discount": parse_double,
    "profit": parse_money,
}


@dataclass(frozen=True)
class ValidationRule:
    """Require a field to be present and parseable, and its typed value to pass ``in_range`` if set."""

    field: str
    in_range: Callable[[Column], Column] | None = None

    def accepts(self, value: Column) -> Column:
        """Return a non-null boolean column indicating whether the typed value passes this rule."""
        is_present = value.isNotNull() if self.field in PARSERS else value != ""
        is_valid = (
            is_present if self.in_range is None else is_present & self.in_range(value)
        )
        return coalesce(is_valid, lit(False))


# Spark orders NaN above every number, so NaN passes the sales rule but fails the discount rule.
ORDER_RULES = (
    ValidationRule("order_id"),
    ValidationRule("customer_id"),
    ValidationRule("product_id"),
    ValidationRule("order_date"),
    ValidationRule("ship_date"),
    ValidationRule("sales", lambda sales: sales >= 0),
    ValidationRule("quantity", lambda quantity: quantity > 0),
    ValidationRule("discount", lambda discount: discount.between(0, 1)),
)


# Cache these expressions because building them takes hundreds of calls into the JVM.
@cache
def typed_value(field: str) -> Column:
    """Trim a string field, and parse it if it is a date or numeric field."""
    trimmed = trim(field)
    return PARSERS[field](trimmed) if field in PARSERS else trimmed


@cache
def passes(*rules: ValidationRule, value_of: Callable[[str], Column] = col) -> Column:
    """Return whether a row passes all rules; ``value_of`` maps a field name to its typed value."""
    conditions = [rule.accepts(value_of(rule.field)) for rule in rules]
    return reduce(operator.and_, conditions, lit(True))


def cast_order_fields(
    raw_df: DataFrame, fields: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Trim and cast the order fields; unparseable values become null instead of raising an error."""
    return raw_df.withColumns({field: typed_value(field) for field in fields})


def validate_rows(
    raw_df: DataFrame, rules: Sequence[ValidationRule] = ORDER_RULES
) -> DataFrame:
    """Cast the order fields and add an ``is_valid`` flag."""
    checked_fields = [
        field for field in PARSERS if any(rule.field == field for rule in rules)
    ]
    parsed_df = prevent_filter_pushdown(
        cast_order_fields(raw_df, checked_fields), checked_fields
    )
    # Cast the remaining fields last, so rows dropped by a downstream filter or join skip that work.
    typed_df = cast_order_fields(
        parsed_df, [field for field in ORDER_FIELDS if field not in checked_fields]
    )
    return typed_df.withColumn("is_valid", passes(*rules))


def flag_valid(
    raw_df: DataFrame, rules: Sequence[ValidationRule] = ORDER_RULES
) -> DataFrame:
    """Add an ``is_valid`` flag, keeping the fields' raw string values."""
    flagged_df = raw_df.withColumn("is_valid", passes(*rules, value_of=typed_value))
    return prevent_filter_pushdown(flagged_df, ["is_valid"])


def valid_rows(
    raw_df: DataFrame, rules: Sequence[ValidationRule] = ORDER_RULES
) -> DataFrame:
    """Return the typed rows that pass every rule, including duplicates."""
    return validate_rows(raw_df, rules).where("is_valid").drop("is_valid")


def invalid_rows(
    raw_df: DataFrame, rules: Sequence[ValidationRule] = ORDER_RULES
) -> DataFrame:
    """Return the typed rows that fail at least one rule, including duplicates."""
    return validate_rows(raw_df, rules).where(~col("is_valid")).drop("is_valid")
