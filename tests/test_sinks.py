"""Check that written data round-trips unchanged and that table writes are atomic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, upper, when

from ordersieve.sinks.datasets import read_dataset, write_dataset
from ordersieve.sinks.merging import replace_files, upsert
from ordersieve.sinks.table import SnapshotTable
from tests.support import assert_same_rows, at, collect_sorted_rows

# Synthetic values that are often corrupted by a CSV round trip.
EDGE_CASE_TEXTS = [
    "a, b",
    '12" pot',
    "back\\",
    "\ttab\t",
    "two\nlines",
    "cr\r",
    "#1",
    "007",
    "é😀",
]


@pytest.fixture
def awkward(spark):
    numbers = [float("nan"), float("-inf"), 1e-320, 0.1 + 0.2, None]
    rows = [
        (
            text,
            numbers[n % 5],
            date(1500 + 100 * n, 1, 2),
            at(5),
            ["a", "007", "b-c"][n % 3],
        )
        for n, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    schema = "text string, number double, day date, time timestamp, sender string"
    return spark.createDataFrame(rows, schema)


def make_month_df(spark, *rows):
    return spark.createDataFrame(list(rows), "n int, month string")


def versions(spark, *rows):
    return spark.createDataFrame(
        list(rows), "n int, month string, version int, note string"
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_dataset_round_trips(spark, tmp_path, awkward, file_format):
    path = f"{tmp_path}/rows [1]"
    write_dataset(spark.range(3), path, file_format)
    write_dataset(awkward, path, file_format)
    assert_same_rows(read_dataset(spark, path, awkward.schema, file_format), awkward)


def test_readers_see_previous_snapshot_until_write_commits(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), partition_by="month")
    table.overwrite(make_month_df(spark, (1, "jan"), (2, "feb")))
    old_snapshot_df = table.read()

    failing_column = when(col("n") == 4, raise_error("stopped")).otherwise(col("n"))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.overwrite(
            make_month_df(spark, (3, "jan"), (4, "mar")).withColumn("n", failing_column)
        )
    assert collect_sorted_rows(table.read()) == [(1, "jan"), (2, "feb")]

    table.overwrite(make_month_df(spark, (5, "mar")))
    assert collect_sorted_rows(table.read()) == [(5, "mar")]
    assert collect_sorted_rows(old_snapshot_df) == [(1, "jan"), (2, "feb")]


def test_overwritten_table_is_readable_as_plain_parquet(spark, tmp_path):
    for rows in ([(1, "jan"), (2, "feb")], [(3, "feb")]):
        table = SnapshotTable(spark, f"{tmp_path}/a [1] 100%", partition_by="month")
        table.overwrite(make_month_df(spark, *rows))
        assert (
            collect_sorted_rows(pq.read_table(table.snapshot().location))
            == collect_sorted_rows(table.read())
            == rows
        )


def test_replacing_source_file_rewrites_only_affected_data_files(
    spark, tmp_path, monkeypatch, both_paths
):
    monkeypatch.setattr("ordersieve.sinks.table.ROWS_PER_FILE", 20)
    rows = [(f"{n // 10:03d}" if n < 500 else "large", n) for n in range(1000)]
    schema = "source_file string, line_no long"
    table = SnapshotTable(spark, str(tmp_path), cluster_by=["source_file", "line_no"])
    table.overwrite(spark.createDataFrame(rows, schema))
    files_before = set(table.snapshot().files)

    resent_df = spark.createDataFrame([("007", 1)], schema)
    replace_files(table, resent_df, resent_df)
    assert collect_sorted_rows(table.read()) == sorted(
        [("007", 1), *[r for r in rows if r[0] != "007"]]
    )
    assert (
        len(files_before) >= 50 and len(files_before - set(table.snapshot().files)) <= 2
    )


def test_upsert_rewrites_only_files_with_updated_rows(spark, tmp_path, both_paths):
    table = SnapshotTable(spark, str(tmp_path), partition_by="month", cluster_by=["n"])
    existing_rows = [(n, ["jan", "a/b=c", None][n % 3], 5, "old") for n in range(90)]
    table.overwrite(versions(spark, *existing_rows))
    before = table.snapshot()
    updates = (1, "a/b=c", 6, "x"), (2, None, 6, "y")
    changes_df = versions(
        spark, (0, "jan", 5, "stale"), (99, "jan", 1, "new"), *updates
    )
    expected_notes = {**dict.fromkeys(range(90), "old"), 1: "X", 2: "Y", 99: "new"}
    for _ in range(2):
        upsert(table, changes_df, ["n"], ["version"], on_update={"note": upper("note")})
        assert collect_sorted_rows(table.read(), "n", "note") == sorted(
            expected_notes.items()
        )
        assert (
            len(before.files) >= 8
            and len(set(before.files) - set(table.snapshot().files)) == 2
        )
        assert table.version() == before.version + 1


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path, monkeypatch):
    slow_writer = SnapshotTable(spark, str(tmp_path))
    fast_writer = SnapshotTable(spark, str(tmp_path))
    fast_writer.overwrite(make_month_df(spark, (1, "jan")))

    def get_stale_snapshot():
        snapshot = fast_writer.snapshot()
        fast_writer.overwrite(make_month_df(spark, (2, "feb")))
        return snapshot

    monkeypatch.setattr(slow_writer, "snapshot", get_stale_snapshot)
    with pytest.raises(FileExistsError, match="already exists"):
        upsert(slow_writer, make_month_df(spark, (3, "mar")), ["n"])
    assert collect_sorted_rows(fast_writer.read()) == [(2, "feb")]


def test_writer_deletes_own_obsolete_files_and_only_lists_those_of_other_writers(
    spark, tmp_path
):
    def read_values(paths) -> list[int]:
        return sorted(
            n
            for path in paths
            for (n,) in collect_sorted_rows(pq.read_table(path), "n")
        )

    SnapshotTable(spark, str(tmp_path), cluster_by=["n"]).overwrite(
        make_month_df(spark, (0, "jan"))
    )
    table = SnapshotTable(spark, str(tmp_path), cluster_by=["n"])
    for n in range(1, 5):
        table.overwrite(make_month_df(spark, (n, "jan")))
    assert read_values(tmp_path.rglob("part-*.parquet")) == [0, 3, 4]
    assert (
        len(list(tmp_path.glob("versions/*")))
        == len(list(tmp_path.glob("commits/0*")))
        == 3
    )
    assert read_values(map(Path, table.obsolete_files())) == [0]


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()
