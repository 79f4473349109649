"""Ordered window operations on groups that are too large for a single task.

Rows are range-partitioned into buckets of roughly equal size. Windows are evaluated within each
bucket, then a group's last row in each bucket supplies the state to carry into the group's later
buckets. Each boundary splits at most one group, so at most two summary rows per bucket are
needed, which bounds the size of the broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from ordersieve.operators.frames import hash_prefixed_keys
from ordersieve.workspace import checkpoint, checkpoint_with_metrics

# Use at least one bucket per core, and more if buckets would otherwise exceed this size.
_ROWS_PER_RANGE_BUCKET = 2_000_000

# Spark picks range boundaries from a sample of a million rows, too few to support more buckets.
_MAX_RANGE_BUCKETS = 100_000


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    copies: str | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    The ``order_by`` columns sort ascending and must be unique within a group. If ``copies`` names
    a weight column, each row counts as that many rows and gets the position of the last one.
    """
    row_count = F.sum(lit(1) if copies is None else copies)
    running_window = _bucket_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_exprs = {
        "position": row_count.over(running_window),
        "_rows": row_count.over(full_window),
    }
    bucketed_df = _apply_bucketed_windows(df, keys, order_by, count_exprs)

    group_window = Window.partitionBy(*keys)
    summaries = bucketed_df.where("_is_last").select(
        _part(keys),
        (F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")).alias(
            "_before"
        ),
        F.sum("_rows").over(group_window).alias("_size"),
        (count("*").over(group_window) > 1).alias("_is_cut"),
    )
    return _join_bucket_summaries(bucketed_df, summaries, keys).select(
        *df.columns,
        (coalesce("_before", lit(0)) + col("position")).alias("position"),
        coalesce("_size", "_rows").alias("group_size"),
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill each null in ``columns`` with the last preceding non-null value in its group, if any.

    The ``order_by`` columns sort ascending and must be unique within a group.
    """
    running_window = _bucket_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fill_exprs = {
        name: last(name, ignorenulls=True).over(running_window) for name in columns
    }
    bucketed_df = _apply_bucketed_windows(df, keys, order_by, fill_exprs)

    prior_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = [
        last(name, ignorenulls=True).over(prior_buckets).alias(name) for name in columns
    ]
    summaries = bucketed_df.where("_is_last").select(
        _part(keys),
        struct(*carried_values).alias("_inherited"),
        (count("*").over(prior_buckets) > 0).alias("_is_cut"),
    )
    return (
        _join_bucket_summaries(bucketed_df, summaries, keys)
        .withColumns(
            {name: coalesce(name, col("_inherited")[name]) for name in columns}
        )
        .select(*df.columns)
    )


def _apply_bucketed_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_exprs: Mapping[str, Column],
) -> DataFrame:
    """Assign ``_slice`` bucket ids, evaluate windows and flag each group's last row per bucket."""
    # Checkpoint first, or sampling for the range boundaries would compute the input twice.
    df, metrics = checkpoint_with_metrics(df, count=count("*"))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = min(
        max(num_cores, metrics["count"] // _ROWS_PER_RANGE_BUCKET + 1),
        _MAX_RANGE_BUCKETS,
    )
    bucketed_df = (
        df.repartitionByRange(num_buckets, *keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
        # Otherwise the window would hash-partition the buckets and assign several to some tasks.
        .repartitionById(num_buckets, "_slice")
    )
    next_row_bucket = lead("_slice").over(_bucket_window(keys, order_by))
    # The boundaries are sampled, so checkpoint to ensure every consumer sees the same buckets.
    return checkpoint(
        bucketed_df.withColumns({**window_exprs, "_is_last": next_row_bucket.isNull()})
    )


def _bucket_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*hash_prefixed_keys(*keys, "_slice")).orderBy(*order_by)


def _part(keys: Sequence[str]) -> Column:
    """Build the join key for a group within one bucket, as a struct so that it is null-safe."""
    return struct(*keys, "_slice").alias("_part")


def _join_bucket_summaries(
    bucketed_df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    split_group_summaries = broadcast(summaries.where("_is_cut"))
    return bucketed_df.select("*", _part(keys)).join(
        split_group_summaries, "_part", "left"
    )
