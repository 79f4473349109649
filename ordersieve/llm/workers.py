"""Utilities for operators that run on Python workers."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordersieve.llm.arrays import Ragged
from ordersieve.workspace import ship_library

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_COUNTS_PER_ROW = 64
_REUSED_BYTES = 31 << 20


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers and ship this library to the executors.

    The arrays built from a batch of text are about 20 times its size, so the session's batch size
    is lowered unless it has been set explicitly.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "2m")
    ship_library(spark)


def enable_memory_reuse() -> None:
    """Make this worker's allocator reuse array memory across batches.

    glibc malloc retains about twice the size of the largest block it has freed and returns the rest
    to the OS. Faulting those pages back in for every batch costs a quarter of its hashing time.
    """
    np.empty(_REUSED_BYTES, np.uint8)


def count_id_frequencies(
    df: DataFrame, encode: Callable[[pa.Array], Ragged], n_ids: int
) -> np.ndarray:
    """Encode the single column of ``df`` and count the occurrences of each id below ``n_ids``.

    Each task pre-aggregates its counts and emits them as a few wide rows. Only the final totals,
    one per id, are collected to the driver.
    """
    count_cols = [f"n{i}" for i in range(_COUNTS_PER_ROW)]
    n_rows = -(-n_ids // _COUNTS_PER_ROW)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_rows * len(count_cols), np.int64)
        for batch in batches:
            counts += np.bincount(encode(batch[0]).values, minlength=len(counts))
        yield pa.record_batch(
            [np.arange(n_rows), *counts.reshape(-1, n_rows)], ["part", *count_cols]
        )

    configure_workers(df.sparkSession)
    partial_df = df.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in ["part", *count_cols])
    )
    totals = partial_df.groupBy("part").sum(*count_cols).toArrow().sort_by("part")
    if not len(totals):
        return np.zeros(n_ids, np.int64)
    return np.concatenate([column.to_numpy() for column in totals.columns[1:]])[:n_ids]
