"""Test jobs that persist state between runs. Reruns must be idempotent."""

from pathlib import Path

import pytest
from ordersieve.jobs.evolution import EvolvingTable
from ordersieve.jobs.file_store import CleanFileStore
from ordersieve.jobs.gate import apply_quality_gate
from ordersieve.jobs.publish import curated_table, publish_folder
from ordersieve.sources.folder import CsvFolder
from tests.support import (
    at,
    make_order,
    make_order_file,
    orders,
    collect_sorted_rows,
    write_files,
)


def test_replace_and_purge_are_idempotent(spark, tmp_path):
    store = CleanFileStore(spark, str(tmp_path))
    store.load(orders(spark, *[make_order(source_file=name) for name in "abc"]))
    resends_df = orders(
        spark, make_order(source_file="a", order_id="SO-2", arrived_at=at(11))
    )
    removed_files_df = spark.createDataFrame([("b",)], "file_name string")
    initial_files = set(store.rows.snapshot().files)

    for outcome in ("replaced", "stale"):
        assert ("a", outcome) in collect_sorted_rows(
            store.replace(resends_df), "source_file", "outcome"
        )
        store.purge(removed_files_df)
        assert collect_sorted_rows(store.rows.read(), "source_file", "order_id") == [
            ("a", "SO-2"),
            ("c", "SO-1"),
        ]
    assert len(initial_files & set(store.rows.snapshot().files)) == 1


def test_publish_drops_stale_month_partitions(spark, tmp_path):
    table = curated_table(spark, f"{tmp_path}/curated")
    for day in ("2025-12-31", "2026-01-01"):
        path = write_files(
            tmp_path / "in", {"a.csv": make_order_file(*[{"order_date": day}] * 2)}
        )
        publish_folder(CsvFolder(spark, path), table, at(9))
        assert collect_sorted_rows(
            table.read(), "order_month", "processing_timestamp"
        ) == [(day[:7], at(9))]


def test_schema_evolution_preserves_existing_rows_and_files(spark, tmp_path):
    table = EvolvingTable(spark, f"{tmp_path}/wide")
    folder = CsvFolder(
        spark, write_files(tmp_path / "in", {"a.csv": ["order_id,city", "1,X"]})
    )
    table.load(folder)
    initial_files = set(table.rows.snapshot().files)

    write_files(
        tmp_path / "in", {"b.csv": [" Coupon ,ORDER_ID", "SAVE,2"], "c.csv": ["x", "1"]}
    )
    for _ in range(2):
        table.load(folder)
        assert collect_sorted_rows(
            table.read(), "source_file", "order_id", "city", "coupon"
        ) == [
            ("a.csv", "1", "X", None),
            ("b.csv", "2", None, "SAVE"),
        ]
    assert initial_files < set(table.rows.snapshot().files)


def test_rewritten_file_with_very_wide_header_replaces_its_rows(spark, tmp_path):
    table = EvolvingTable(spark, f"{tmp_path}/wide")
    folder = CsvFolder(
        spark, write_files(tmp_path / "in", {"a.csv": ["order_id,city", "1,X"]})
    )
    table.load(folder)
    extra_columns = ",".join(f"c{n}" for n in range(10_001))
    write_files(
        tmp_path / "in",
        {
            "a.csv": [
                f"order_id,coupon,{extra_columns}",
                "1,",
                f"2,SAVE,{extra_columns}",
            ]
        },
    )
    table.load(folder)
    assert collect_sorted_rows(table.read(["order_id", "coupon", "c10000"])) == [
        ("a.csv", "1", None, None),
        ("a.csv", "2", "SAVE", "c10000"),
    ]
    column_stats = collect_sorted_rows(table.describe())
    assert (
        len(column_stats) == 10_003
        and ("coupon", False, 1, "a.csv", 1, 2) in column_stats
    )


def test_quality_gate_quarantines_rows_with_raw_values(spark, tmp_path):
    good_file_rows = [
        make_order(source_file="good", sales=text) for text in ("$1", "$2", " n/a ")
    ]
    bad_file_rows = [make_order(source_file="bad", sales=text) for text in ("$3", "?")]
    apply_quality_gate(
        orders(spark, *good_file_rows, *bad_file_rows),
        str(tmp_path),
        max_invalid_share=0.4,
    )
    published_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("published", "held")
    )
    assert collect_sorted_rows(published_df, "source_file", "sales") == [("good", 1.0)]
    assert collect_sorted_rows(quarantined_df, "sales") == [(" n/a ",), ("$3",), ("?",)]
