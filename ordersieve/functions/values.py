"""General-purpose predicates, null handling and aggregate expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)


def non_empty_or_default(col_name: str, default: str | None = None) -> Column:
    """Replace nulls and empty strings in a string column with ``default``."""
    text = col(col_name)
    non_empty = when(text != "", text)
    return non_empty if default is None else non_empty.otherwise(default)


def is_finite(col_name: str) -> Column:
    """Return whether a numeric column is not null, NaN or infinite (NaN sorts above infinity)."""
    return col(col_name).isNotNull() & (F.abs(col_name) < float("inf"))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a numeric column with null."""
    return when(is_finite(col_name), col(col_name))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def most_frequent(value: Column | str, count_col: str) -> Column:
    """Return the mode of pre-counted values, ignoring nulls; ties go to the smallest value."""
    value = col(value) if isinstance(value, str) else value
    return min_by(value, when(value.isNotNull(), struct(-col(count_col), value)))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def set_fingerprint(*columns: Column | str) -> Column:
    """Aggregate distinct rows into a 192-bit fingerprint that is equal for equal sets.

    The aggregate is order-independent, so sets of any size can be compared without collecting them.
    """
    return struct(*[bit_xor(xxhash64(lit(seed), *columns)) for seed in range(3)])
