"""Corpus table reader and column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordersieve.storage import escape_glob

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def doc_key() -> Column:
    """Return a key that sorts by id and identifies a document even if its id is null or reused.

    Only rows with the same id and text share a key. Because the key is a struct, joins on it are
    null-safe.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def deterministic_uniform(purpose: str, seed: int) -> Column:
    """Return a per-document uniform value in (0, 1), exclusive, that is reproducible across runs.

    Values for different purposes are independent, so one sampling step does not bias the next.
    """
    bits = xxhash64(
        lit(purpose), lit(seed), col("doc_id").cast("long"), text_or_empty()
    )
    return (shiftrightunsigned(bits, 12) + 0.5) / 2.0**52


def pack(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols``."""
    aliased_cols = [column.alias(name) for name, column in temp_cols.items()]
    return docs.select(struct("*").alias("row"), *aliased_cols)


def unpack_row(packed_df: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``output_cols``, overwriting columns of the same name."""
    field_names = packed_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in field_names}
    columns.update({name: column.alias(name) for name, column in output_cols.items()})
    return packed_df.select(*columns.values())


def bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a higher-order function's lambda for every element,
    which would make processing a document quadratic in its length.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given zero-based lines from ``text``; a no-op if ``line_numbers`` is null."""

    def filter_lines(lines: Column) -> Column:
        kept_indices = array_except(index_range(size(lines)), line_numbers)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        bind_once(split(text, "\n"), filter_lines)
    )
