"""Tests for listing and reading a folder on disk. All files and their contents are synthetic."""

import gzip
import io
import json
import os

import pytest
from pyspark.sql.functions import col, spark_partition_id

from ordersieve.session import settings
from ordersieve.sources.folder import (
    CapturedFolder,
    CsvFolder,
    UnreadableFolderError,
    input_files,
)
from ordersieve.storage import Storage
from tests.support import make_folder_tables, collect_sorted_rows, table, write_files

SPECIAL_CHAR_NAMES = [
    "_a é%41.csv",
    "_a=1.csv",
    "a b.csv",
    "a+b%20c.csv",
    "é#[1]{x},*.csv",
]


def read_all_lines(folder: CsvFolder) -> list[tuple]:
    return collect_sorted_rows(folder.lines(input_files(folder.listing())))


@pytest.mark.parametrize("is_mounted", [True, False], ids=["mounted", "remote"])
def test_listing_includes_all_files_and_preserves_names(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(Storage, "mounted_path", lambda storage, path: None)
    files = {
        **dict.fromkeys([*SPECIAL_CHAR_NAMES, ".hidden.csv", "notes.txt"], ["xy"]),
        "empty.csv": [],
    }
    folder = CsvFolder(spark, write_files(tmp_path / "in [1]", files))
    os.utime(f"{folder.path}/a b.csv", (0, 1_700_000_000.25))
    listing_df = folder.listing()
    assert dict(collect_sorted_rows(listing_df, "file_name", "size")) == {
        name: 3 * len(lines) for name, lines in files.items()
    }
    assert (
        listing_df.where(col("file_name") == "a b.csv").first().mtime
        == 1_700_000_000.25
    )
    assert read_all_lines(folder) == [(name, 1, "xy") for name in SPECIAL_CHAR_NAMES]


def test_mounted_folder_ctime_detects_rewrite_with_same_size_and_mtime(spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    signatures = []
    for text in ("old", "new"):
        write_files(tmp_path, {"a.csv": [text]})
        os.utime(tmp_path / "a.csv", (0, 1_700_000_000))
        signatures += collect_sorted_rows(folder.listing(), "mtime", "size", "ctime")
    before, after = signatures
    assert before[:2] == after[:2] == (1_700_000_000, 4)
    assert before[2] < after[2] == (tmp_path / "a.csv").stat().st_ctime


def test_many_small_files_are_combined_into_few_partitions(spark, tmp_path):
    folder = CsvFolder(
        spark, write_files(tmp_path, {f"{n}.csv": ["x"] for n in range(400)})
    )
    lines_df = folder.lines(folder.listing())
    assert collect_sorted_rows(lines_df.groupBy("line_no").count()) == [(1, 400)]
    assert lines_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, both_paths):
    files = {
        "large.csv": [f"line {n}" if n % 7 else "" for n in range(3000)],
        "small.csv": ["x"],
    }
    folder = CsvFolder(spark, write_files(tmp_path / "in", files))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = read_all_lines(folder)
    assert actual == [
        (name, n, text) for name in files for n, text in enumerate(files[name], 1)
    ]


@pytest.mark.parametrize("prefix", ["", "_"], ids=["by-spark", "in-tasks"])
def test_handles_bom_crlf_and_gzip(spark, tmp_path, prefix):
    (tmp_path / f"{prefix}windows.csv").write_bytes("\ufeffid\r\né\r\n".encode())
    (tmp_path / f"{prefix}packed.csv.gz").write_bytes(gzip.compress("id\né".encode()))
    folder = CsvFolder(spark, str(tmp_path))
    lines_df = folder.lines(folder.listing())
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == [
        (1, "id"),
        (1, "id"),
        (2, "é"),
        (2, "é"),
    ]


@pytest.mark.parametrize("count", [0, 1, 250])
def test_captured_folder_reads_only_selected_files_without_duplicates(spark, count):
    files = {f"{n:03d}.csv": ["x"] for n in range(500)}
    folder = CapturedFolder(
        *[
            table(spark, *name_and_rows)
            for name_and_rows in make_folder_tables(files).items()
        ]
    )
    selected_files = [(name,) for name in list(files)[: 2 * count : 2]]
    lines_df = folder.lines(
        spark.createDataFrame(selected_files * 2, "file_name string")
    )
    assert collect_sorted_rows(lines_df, "source_file") == selected_files


def test_reads_non_ascii_file_names_under_ascii_locale(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Storage, "file_name_encoding", lambda storage: "US-ASCII")
    folder = CsvFolder(
        spark, write_files(tmp_path / "in", {"café.csv": ["x"], "plain.csv": ["y"]})
    )
    assert read_all_lines(folder) == [("café.csv", 1, "x"), ("plain.csv", 1, "y")]


def test_ignores_subfolders_but_rejects_remote_partition_directories(
    spark, tmp_path, monkeypatch
):
    folder = CsvFolder(spark, write_files(tmp_path / "in", {"a=1.csv": ["x"]}))
    write_files(tmp_path / "in/done", {"b.csv": ["x"]})
    write_files(tmp_path / "in/day=1", {"c.csv": ["x"]})
    assert read_all_lines(folder) == [("a=1.csv", 1, "x")]
    monkeypatch.setattr(Storage, "mounted_path", lambda storage, path: None)
    with pytest.raises(UnreadableFolderError, match="day=1"):
        folder.listing()


def test_partitions_are_balanced_when_file_sizes_are_skewed(spark, tmp_path):
    files = {
        f"{n}.csv": list(map(str, range(10_000 if n < 8 else 1))) for n in range(200)
    }
    folder = CsvFolder(spark, write_files(tmp_path / "in", files))
    lines_df = folder.lines(folder.listing())
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            lines_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 80_192 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )
    assert lines_df.where("line_no != int(line_text) + 1").isEmpty()
