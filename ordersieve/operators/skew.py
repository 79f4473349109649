"""Join per-group aggregates back to rows when the group keys may be heavily skewed.

A window over the group, or a plain join with its aggregate, sends the whole group to one task.
Adaptive query execution (AQE) does not help: it only splits skewed joins when both sides read
directly from a shuffle, which is not the case for an aggregate on the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ordersieve.functions.values import total
from ordersieve.operators.frames import hash_prefixed_keys
from ordersieve.workspace import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.ordersieve.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# The salts used by a group are stored as a bitmask in a single long.
_NUM_SALTS = 64


def line_block_hash(lines_per_block: int = 1024) -> Column:
    """Hash each block of consecutive lines, so small files stay together and large files are split."""
    return F.hash("source_file", floor(col("line_no") / lines_per_block))


def estimate_table_bytes(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an aggregate expression estimating the size of ``columns`` in a hash table, in bytes."""
    variable_sizes = [
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name in columns
        if _is_variable_width(df.schema[name])
    ]
    return total(sum(variable_sizes, lit(32 + 8 * len(columns)).cast("long")))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a size from ``estimate_table_bytes`` is within the broadcast limit."""
    return size_bytes <= get_broadcast_limit(spark)


class SkewAwareGroups:
    """Rows grouped by ``keys``, to be aggregated and then joined back to the aggregates.

    ``spread_by`` is the integer expression used for salting and should vary within a large group.
    It defaults to ``line_block_hash``.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], spread_by: Column | None = None
    ):
        self._rows = df
        self._keys = list(keys)
        self._salt = pmod(
            line_block_hash() if spread_by is None else spread_by, lit(_NUM_SALTS)
        )

    def agg(self, *aggregates: Column) -> DataFrame:
        """Return one row per group, with a ``_salts`` bitmask that saves ``join`` an extra scan."""
        salt_mask = bit_or(call_function("shiftleft", lit(1).cast("long"), self._salt))
        uses_sort_agg = any(
            map(_is_variable_width, self._rows.agg(*aggregates, salt_mask).schema)
        )
        grouped = self._rows.groupBy(
            *(hash_prefixed_keys(*self._keys) if uses_sort_agg else self._keys)
        )
        return grouped.agg(*aggregates, salt_mask.alias("_salts")).drop("_hash")

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows with ``lookup_df``; ``how`` is inner, left, left_semi or left_anti.

        ``lookup_df`` is materialised eagerly and its size estimated. If it fits the broadcast limit,
        it is broadcast and the rows are not shuffled. Otherwise the rows are shuffled by key and
        salt, and each lookup row is replicated only to the salts its group uses. Both sides of the
        salted join read directly from a shuffle, so AQE can split skewed partitions further.
        """
        lookup_df, metrics = checkpoint_with_metrics(
            lookup_df, size=estimate_table_bytes(lookup_df, lookup_df.columns)
        )
        if fits_broadcast(lookup_df.sparkSession, metrics["size"]):
            return self._rows.join(broadcast(lookup_df.drop("_salts")), self._keys, how)

        if "_salts" not in lookup_df.columns:
            lookup_df = lookup_df.join(self.agg(), self._keys)
        replicated_df = (
            lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
            )
            .where(bit_get("_salts", "_salt") == 1)
            .drop("_salts")
        )
        salted_df = self._rows.withColumn("_salt", self._salt)
        return salted_df.join(
            replicated_df.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Column | None = None,
) -> DataFrame:
    """Join ``df`` with a separately computed lookup table; see ``SkewAwareGroups.join``."""
    return SkewAwareGroups(df, keys, spread_by).join(lookup_df.drop("_salts"), how)


def _is_variable_width(column: StructField) -> bool:
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    return isinstance(column.dataType, variable_width_types)
