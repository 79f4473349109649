"""End-to-end CLI tests against a folder of synthetic files."""

import json

import pytest

from ordersieve.cli import main
from tests.support import (
    SAMPLE_ROW_OVERRIDES,
    make_order_file,
    read_json,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture
def call(spark, tmp_path, capsys, monkeypatch):
    """Provide a CLI runner that returns parsed JSON on success and stderr on failure."""
    monkeypatch.delenv("INPUT_FILES", raising=False)
    monkeypatch.delenv("INPUT_GLOB", raising=False)
    files = {
        "a.csv": make_order_file(*SAMPLE_ROW_OVERRIDES),
        "b.csv": make_order_file({}),
    }
    folder_args = [
        "--input",
        write_files(tmp_path / "in", files),
        "--output",
        f"{tmp_path}/out",
    ]

    def run_command(*args: str, status: int = 0):
        assert main([*args, *folder_args]) == status
        captured = capsys.readouterr()
        return json.loads(captured.out) if status == 0 else captured.err

    return run_command


def read_latest_inputs(tmp_path) -> list[str]:
    return read_json(tmp_path / "out/reports/summary.json")["input_files"]


def test_run_reads_input_glob_from_environment(call, tmp_path, monkeypatch):
    monkeypatch.setenv("INPUT_GLOB", f"{tmp_path}/in/a*.csv")
    summary = call("run", "--started-at", "2026-01-09T07:00+02:00")
    assert (summary["run_id"], read_latest_inputs(tmp_path)) == (
        "20260109_050000",
        ["a.csv"],
    )


@pytest.mark.parametrize("command", ["run", "poll", "stream"])
def test_underscore_prefixed_file_is_reported_once(spark, call, tmp_path, command):
    if command != "run":
        call(command, "--no-per-file-folders")
    write_files(
        tmp_path / "in",
        {"_a.csv": make_order_file({}, {}), "c.csv": make_order_file({})},
    )
    for _ in range(1 if command == "run" else 2):
        call(command, "--no-per-file-folders")
    reports_df = spark.read.json(f"{tmp_path}/out/reports/duplication_summary/*")
    new_reports_df = reports_df.where("input_file not in ('a.csv', 'b.csv')")
    assert collect_sorted_rows(new_reports_df, "input_file", "rows_in_dataset") == [
        ("_a.csv", 2),
        ("c.csv", 1),
    ]


def test_retry_reprocesses_files_from_failed_run(call):
    assert "gone.csv" in call("run", "--files", "b.csv:gone.csv", status=1)
    assert call("retry", "--no-per-file-folders") == {
        "retried_files": 1,
        "gone_files": 1,
    }


def test_status_reports_pending_files_and_open_failures(call):
    initial_status = {
        "never_cleaned": 2,
        "changed_since": 0,
        "open_failures": 0,
        "days": [],
    }
    assert call("status") == initial_status
    call(
        "run", "--files", "a.csv", "--started-at", "2020-01-01", "--no-per-file-folders"
    )
    call("run", "--files", "gone.csv", "--started-at", "2020-01-02", status=1)
    status = call("status")
    days = [
        (day["run_day"], day["succeeded"], day["failed"]) for day in status.pop("days")
    ]
    assert days == [("2020-01-02", 0, 1), ("2020-01-01", 1, 0)]
    assert status == {"never_cleaned": 1, "changed_since": 1, "open_failures": 1}


def test_pool_deduplicates_across_files(call):
    assert call("pool", "*.csv", "--no-per-file-folders")["clean_rows"] == 5


def test_poll_detects_modified_file(call, tmp_path):
    assert call("poll")["action"] == "baseline"
    assert call("poll")["action"] == "skip"
    write_files(tmp_path / "in", {"b.csv": make_order_file({}, {})})
    assert call("poll", "--no-per-file-folders")["summary"]["selected_files"] == 1
    assert read_latest_inputs(tmp_path) == ["b.csv"]


def test_stream_publish_and_archive(spark, call, tmp_path):
    assert call("stream", "--no-per-file-folders") == {"caught_up": True}
    assert (tmp_path / "out/clean_data_csv/batch_00000000/_SUCCESS").exists()
    published = call("publish")
    assert (
        published["version"],
        spark.read.parquet(published["location"]).count(),
    ) == (1, 6)
    archived = call("archive", "--started-at", "2026-01-09")
    assert archived == {"folder": "processed_20260109_000000", "files": 2}


def test_queries_run_on_captured_folder(spark, call, tmp_path):
    data_dir = call("capture")["data_dir"]
    for name in ("current_orders", "product_master"):
        assert main(["query", name, "--data", data_dir, "--output", str(tmp_path)]) == 0
    products_df = spark.read.parquet(f"{tmp_path}/results/product_master/*")
    assert collect_sorted_rows(products_df, "product_id", "order_lines") == [("P-1", 5)]
    assert spark.read.parquet(f"{tmp_path}/results/current_orders/*").count() == 5


def test_ping_runs_job_on_cluster(spark, capsys):
    assert main(["ping"]) == 0
    assert json.loads(capsys.readouterr().out) == {"counted_rows": 49_999}
