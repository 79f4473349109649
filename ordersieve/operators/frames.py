"""Generic DataFrame utilities."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, shiftleft, shiftrightunsigned, struct


def pool(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an optimizer barrier so downstream filters do not recompute expensive columns.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It does not push through a generator, so the columns are passed through one that
    yields exactly one row. This also splits the generated method, which the JVM would not
    JIT-compile if it grew too large.
    """
    if not columns:
        return df
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns)))).select(
        *df.columns
    )


def hash_prefixed_keys(*keys: Column | str) -> list[Column | str]:
    """Prefix the keys with a ``_hash`` of the first two, to speed up sort-based grouping.

    Spark sorts for windows and for string or struct aggregates. The sort is only fast when the
    first eight bytes differ, but ids and file names share common prefixes. Each key gets its own
    half of the hash, so related rows stay adjacent and compress well in a shuffle.
    """
    high_bits = shiftleft(F.hash(keys[0]).cast("long"), 32)
    return [
        high_bits.bitwiseXOR(shiftrightunsigned(F.hash(*keys[:2]), 1)).alias("_hash"),
        *keys,
    ]


def distinct_values(df: DataFrame, column: str, max_values: int) -> list:
    """Collect a column's sorted distinct values for building a query plan, e.g. as column names.

    Raises ValueError if there are more than ``max_values``, without collecting them all.
    """
    rows = df.select(column).distinct().take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(f"More than {max_values} distinct values in {column}")
    return sorted(row[0] for row in rows)
