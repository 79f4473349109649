"""Maintain a table with the current row for each order line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ordersieve.functions.times import format_month
from ordersieve.jobs.run import Run
from ordersieve.operators.dedup import get_current_rows
from ordersieve.operators.validation import invalid_rows, valid_rows
from ordersieve.schema import BUSINESS_KEY, ORDER_DATE_SORT_KEY, ORDER_FIELDS
from ordersieve.sinks.datasets import write_dataset
from ordersieve.sinks.merging import upsert
from ordersieve.sinks.table import SnapshotTable
from ordersieve.workspace import scratch_tables


def current_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the current-orders table at ``path``.

    The partition column is derived from the business key, so keys never move between partitions.
    """
    return SnapshotTable(spark, path, "order_month", cluster_by=ORDER_DATE_SORT_KEY)


def load_current_orders(table: SnapshotTable, raw_df: DataFrame) -> None:
    """Overwrite the table with the current rows from the initial deliveries."""
    with scratch_tables(table.spark) as materialize:
        current_df = get_current_rows(valid_rows(raw_df), store=materialize)
        table.overwrite(_as_inserted_rows(current_df, table.version() + 1))


def merge_resends(table: SnapshotTable, resends_df: DataFrame, run: Run) -> DataFrame:
    """Upsert resent rows by business key and quarantine the invalid ones.

    An existing row is updated only if it arrived strictly earlier, and only data files with
    updated rows are rewritten. Invalid rows are written to the run's invalid dataset. Returns the
    merged table with this merge's ``outcome`` for each row: ``inserted``, ``updated`` or ``kept``.
    """
    write_dataset(
        invalid_rows(resends_df).select(*ORDER_FIELDS, "source_file"),
        run.folder("invalid"),
    )
    version = table.version() + 1
    changes_df = _as_inserted_rows(get_current_rows(valid_rows(resends_df)), version)
    upsert(
        table,
        changes_df,
        BUSINESS_KEY,
        ["arrived_at"],
        on_update={"change": lit("updated")},
    )
    outcome = when(col("changed_in") == version, col("change")).otherwise("kept")
    return table.read().withColumn("outcome", outcome)


def _as_inserted_rows(current_df: DataFrame, version: int) -> DataFrame:
    # Each stored row tracks its last change type and the table version that made the change.
    return current_df.drop("valid_rows").withColumns(
        {
            "change": lit("inserted"),
            "changed_in": lit(version),
            "order_month": format_month("order_date"),
        }
    )
