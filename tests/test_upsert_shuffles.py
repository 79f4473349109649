"""Check how many rows loads and upserts shuffle, using synthetic data."""

from pyspark.sql.functions import lit

from ordersieve.jobs.current_table import current_table, load_current_orders
from ordersieve.operators import dedup
from ordersieve.operators.skew import BROADCAST_LIMIT_SETTING
from ordersieve.session import settings
from ordersieve.sinks import merging
from ordersieve.sinks.table import SnapshotTable
from tests.support import make_order, orders, collect_sorted_rows


def spy_on_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    row_counts = []
    original_func = getattr(module, func_name)

    def spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_func(df, *args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def test_load_deduplicates_only_repeated_keys(spark, tmp_path, monkeypatch):
    dedup_row_counts = spy_on_row_counts(monkeypatch, dedup, "keep_last")
    table = current_table(spark, str(tmp_path))
    rows = [make_order(order_id=f"{n % 300:03}") for n in range(305)]
    load_current_orders(table, orders(spark, *rows))
    assert collect_sorted_rows(table.read(), "order_id") == [
        (f"{n:03}",) for n in range(300)
    ]
    assert 10 <= sum(dedup_row_counts) < 40


def test_large_upsert_joins_only_target_rows_that_may_change(
    spark, tmp_path, monkeypatch
):
    join_row_counts = spy_on_row_counts(monkeypatch, merging, "effective_changes")
    table = SnapshotTable(spark, str(tmp_path), cluster_by=["id"])
    table.overwrite(spark.range(5000).withColumn("version", lit(1)))
    changes_df = spark.range(0, 5100, 25).selectExpr("int(id) as id", "2 as version")
    with settings(spark, {BROADCAST_LIMIT_SETTING: "4000"}):
        merging.upsert(table, changes_df, ["id"], ["version"])
    expected = dict.fromkeys(range(5000), 1) | dict.fromkeys(range(0, 5100, 25), 2)
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert 200 <= sum(join_row_counts) < 500
