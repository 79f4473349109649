"""Test the watcher's state handling and change detection on a folder of synthetic files."""

import json

import pytest
from ordersieve.jobs.watcher import plan_poll
from ordersieve.sources.folder import CapturedFolder
from ordersieve.sources.watch_state import (
    import_state_from_json,
    load_state,
    save_state,
)
from tests.support import (
    snapshot_files,
    make_folder_tables,
    make_order_file,
    collect_sorted_rows,
    table,
)

ONE_ORDER = make_order_file({})
TWO_ORDERS = make_order_file({}, {"order_id": "SO-2"})


def make_captured_folder(spark, files: dict) -> CapturedFolder:
    tables = make_folder_tables(files)
    return CapturedFolder(*[table(spark, name, rows) for name, rows in tables.items()])


@pytest.mark.parametrize("damaged", ["*.json", "*.parquet"])
def test_load_state_returns_none_when_corrupt(spark, tmp_path, damaged):
    save_state(
        str(tmp_path), make_captured_folder(spark, {"a.csv": ONE_ORDER}).listing()
    )
    assert collect_sorted_rows(load_state(spark, str(tmp_path)).seen) == [("a.csv",)]
    for path in tmp_path.rglob(damaged):
        path.write_text("damaged on purpose")
    assert load_state(spark, str(tmp_path)) is None


@pytest.mark.parametrize("seen", [["a.csv", "b.csv"], {"a.csv": 1, "b.csv": 1}])
def test_imports_legacy_json_state(spark, tmp_path, seen):
    listing_df = make_captured_folder(
        spark, dict.fromkeys(["a.csv", "b.csv", "c.csv"], ONE_ORDER)
    ).listing()
    manifest = {"a.csv": {"mtime": 100.0, "ctime": 200.0, "size": 2}, "b.csv": 101.0}
    (tmp_path / ".manifest.json").write_text(json.dumps(manifest, indent=2))
    (tmp_path / ".seen.json").write_text(json.dumps(seen))
    files_before = snapshot_files(tmp_path)

    state = import_state_from_json(
        spark, f"{tmp_path}/.manifest.json", f"{tmp_path}/.seen.json"
    )
    pending_files = collect_sorted_rows(
        plan_poll(listing_df, state).files, "file_name", "cause"
    )
    assert pending_files == [("b.csv", "changed"), ("c.csv", "added")]
    assert snapshot_files(tmp_path) == files_before


def test_imports_manifest_too_large_for_single_json_value(spark, tmp_path):
    manifest = {f"{n}.csv": {"mtime": n, "note": "x" * 100_000} for n in range(1400)}
    (tmp_path / ".manifest.json").write_text(json.dumps(manifest))
    state = import_state_from_json(
        spark, f"{tmp_path}/.manifest.json", f"{tmp_path}/.seen.json"
    )
    assert collect_sorted_rows(state.manifest, "mtime") == [(n,) for n in range(1400)]


def test_import_returns_none_for_missing_or_malformed_manifest(spark, tmp_path):
    (tmp_path / "broken.json").write_text('{"a.csv": {"mti')
    for name in ("broken.json", "missing.json"):
        assert (
            import_state_from_json(spark, f"{tmp_path}/{name}", f"{tmp_path}/seen.json")
            is None
        )
