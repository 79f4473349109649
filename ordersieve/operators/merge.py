"""Determine which incoming changes to upsert into a target table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when


def effective_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    on_update: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the inserts and updates to apply; updates carry the replaced row's ``data_file``.

    Both sides must have unique, non-null keys. With ``order_by``, a change replaces a row only if
    it is strictly greater in those columns, so stale and duplicate changes are dropped.
    ``on_update`` overrides columns on updated rows. Only the keys, the ``order_by`` columns and
    ``data_file`` are read from ``target``.
    """
    version = struct(*order_by) if order_by else lit(True)
    target_version = col("_held")
    existing_df = target.select(*keys, version.alias("_held"), "data_file")
    joined_df = changes.join(existing_df, list(keys), "left")
    if order_by:
        joined_df = joined_df.where(
            target_version.isNull() | (version > target_version)
        )
    update_exprs = {
        name: when(target_version.isNotNull(), value).otherwise(col(name))
        for name, value in (on_update or {}).items()
    }
    return joined_df.withColumns(update_exprs).drop("_held")
