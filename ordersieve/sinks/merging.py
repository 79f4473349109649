"""Copy-on-write merges that rewrite only the data files containing changed rows.

The affected files are found by scanning only the table's key columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count, lit, xxhash64

from ordersieve.operators.merge import effective_changes
from ordersieve.operators.sifting import split_by_bloom_filter
from ordersieve.operators.skew import (
    fits_broadcast,
    skew_aware_join,
    estimate_table_bytes,
)
from ordersieve.sinks.table import SnapshotTable
from ordersieve.workspace import checkpoint, checkpoint_with_metrics


def replace_files(
    table: SnapshotTable, source_files_df: DataFrame, new_df: DataFrame | None = None
) -> None:
    """Delete all rows whose ``source_file`` is in ``source_files_df`` and insert any ``new_df``."""
    snapshot = table.snapshot()
    source_files_df = source_files_df.select("source_file")
    matched_df = skew_aware_join(
        table.scan(snapshot, snapshot.files),
        source_files_df,
        ["source_file"],
        "left_semi",
    )
    affected_files = table.files_holding(matched_df)
    retained_df = skew_aware_join(
        table.scan(snapshot, affected_files),
        source_files_df,
        ["source_file"],
        "left_anti",
    ).drop("data_file")
    table.swap_files(
        snapshot,
        affected_files,
        retained_df if new_df is None else retained_df.unionByName(new_df),
    )


def upsert(
    table: SnapshotTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    on_update: Mapping[str, Column] | None = None,
) -> None:
    """Upsert the ``effective_changes``; the partition value must be determined by the key.

    Inserts only append files, and a batch with only stale changes is a no-op. If the changed keys
    fit within the broadcast threshold, the stored keys are not shuffled; otherwise, a Bloom filter
    limits the join to the stored rows that may have a changed key.
    """
    snapshot, keys = table.snapshot(), list(keys)
    partition_col = col(table.partition_by) if table.partition_by else lit(0)
    changes_df, metrics = checkpoint_with_metrics(
        changes_df,
        partitions=collect_set(partition_col),
        size=estimate_table_bytes(changes_df, keys),
        count=count("*"),
    )
    if not snapshot.files:
        table.swap_files(snapshot, (), changes_df)
        return

    can_broadcast = fits_broadcast(table.spark, metrics["size"])
    key_hash = xxhash64(
        *[col(key).try_cast(snapshot.schema[key].dataType) for key in keys]
    )
    candidates_df = table.scan(snapshot, snapshot.files)
    candidates_df = candidates_df.where(
        partition_col.isin(metrics["partitions"]) | partition_col.isNull()
    )
    if can_broadcast:
        candidates_df = candidates_df.join(
            broadcast(changes_df.select(*keys)), keys, "left_semi"
        )
    else:
        candidates_df, _ = split_by_bloom_filter(
            candidates_df, key_hash, changes_df.select(key_hash), metrics["count"]
        )
    effective_df, metrics = checkpoint_with_metrics(
        effective_changes(candidates_df, changes_df, keys, order, on_update),
        count=count("*"),
        updates=count("data_file"),
    )
    if metrics["count"]:
        updates_df = effective_df.where(col("data_file").isNotNull())
        affected_files = table.files_holding(updates_df)
        existing_df = table.scan(snapshot, affected_files).drop("data_file")
        updated_keys_df = updates_df.select(*keys)
        if can_broadcast:
            retained_df = existing_df.join(
                broadcast(updated_keys_df), keys, "left_anti"
            )
        else:
            possible_matches_df, unmatched_df = split_by_bloom_filter(
                existing_df,
                key_hash,
                updated_keys_df.select(key_hash),
                metrics["updates"],
            )
            false_positives_df = checkpoint(
                possible_matches_df.join(
                    updated_keys_df.hint("merge"), keys, "left_anti"
                )
            )
            retained_df = unmatched_df.unionByName(false_positives_df)
        table.swap_files(
            snapshot,
            affected_files,
            retained_df.unionByName(effective_df.drop("data_file")),
        )
