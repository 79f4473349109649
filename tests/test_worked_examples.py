"""Test each query on a small synthetic dataset against hand-computed expected results.

Unless overridden, rows use the valid ``make_order()`` defaults: order SO-1 for customer C-1,
ordered on 2026-01-05, with quantity 2 and sales 20.0, delivered in a.csv on 10 January.
Line numbers follow the order in which rows are listed.
"""

from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from ordersieve.catalog import find_query, query_names
from tests.support import (
    HEADER,
    SAMPLE_ROW_OVERRIDES,
    at,
    make_folder_tables,
    line,
    make_order,
    make_order_file,
    collect_sorted_rows,
    write_data_dir,
)

NAN = float("nan")

# These queries have no single exact result, so separate tests check them against stated bounds.
APPROXIMATE_QUERY_PREFIXES = (
    "approx_",
    "learn_",
    "audit_sample",
    "recover_foreign_files",
)


class Example(NamedTuple):
    query: str
    tables: dict
    columns: str
    expected: list[tuple]
    where: str = "true"


def named(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def feed(columns: str, *rows: tuple) -> dict:
    return {
        "order_rows": [make_order(**overrides) for overrides in named(columns, *rows)]
    }


LATER_DELIVERY = {"source_file": "b.csv", "arrived_at": at(11)}
DELIVERY_TABLES = {
    "order_rows": [
        make_order(sales=" $1,200.00 "),
        make_order(sales="1200", city=None),
        make_order(order_id="SO-2", sales="n/a", quantity="0"),
        make_order(order_id="SO-3", order_date="05/01/2026"),
        make_order(**LATER_DELIVERY, sales="30", quantity="2.5"),
        make_order(**LATER_DELIVERY, order_id="SO-2", sales="NaN"),
        make_order(**LATER_DELIVERY, discount="10%"),
        make_order(
            source_file="c.csv", arrived_at=at(20), order_id="SO-4", ship_date=" "
        ),
    ],
    "order_resends": [
        make_order(arrived_at=at(12), sales="7"),
        make_order(arrived_at=at(12), order_id="SO-5"),
        make_order(
            source_file="b.csv", arrived_at=at(10, 12), order_id="SO-2", sales="8"
        ),
    ],
    "compact_rows": named(
        "source_file id name amount",
        ("k.csv", " 07 ", "Ada", "5"),
        ("k.csv", "07", "Bo", "9"),
        ("k.csv", "", None, "1"),
    ),
    "watch_state": named("file_name", ("a.csv",), ("b.csv",)),
    "input_files": named("file_name", ("a.csv",)),
}

DELIVERY_EXAMPLES = [
    Example(
        "type_order_rows",
        DELIVERY_TABLES,
        "line_no order_date sales quantity discount",
        [
            (1, "2026-01-05", 1200, 2, 0.1),
            (2, "2026-01-05", 1200, 2, 0.1),
            (3, "2026-01-05", None, 0, 0.1),
            (4, None, 20, 2, 0.1),
            (5, "2026-01-05", 30, 2, 0.1),
            (6, "2026-01-05", NAN, 2, 0.1),
            (7, "2026-01-05", 20, 2, None),
            (8, "2026-01-05", 20, 2, 0.1),
        ],
    ),
    Example("valid_order_rows", DELIVERY_TABLES, "line_no", [(1,), (2,), (5,), (6,)]),
    Example(
        "quarantine_invalid_rows",
        DELIVERY_TABLES,
        "source_file order_id sales",
        [
            ("a.csv", "SO-2", None),
            ("a.csv", "SO-3", 20),
            ("b.csv", "SO-1", 20),
            ("c.csv", "SO-4", 20),
        ],
    ),
    Example(
        "reject_reasons",
        DELIVERY_TABLES,
        "line_no field reason raw_value",
        [
            (3, "quantity", "out_of_range", "0"),
            (3, "sales", "unreadable", "n/a"),
            (4, "order_date", "unreadable", "05/01/2026"),
            (7, "discount", "unreadable", "10%"),
            (8, "ship_date", "missing", " "),
        ],
    ),
    Example(
        "rule_failure_counts",
        DELIVERY_TABLES,
        "field reason sole_cause_rows failed_share",
        [
            ("discount", "unreadable", 1, 1 / 8),
            ("order_date", "unreadable", 1, 1 / 8),
            ("quantity", "out_of_range", 0, 1 / 8),
            ("sales", "unreadable", 0, 1 / 8),
            ("ship_date", "missing", 1, 1 / 8),
        ],
        where="failed_rows > 0",
    ),
    Example(
        "unreadable_value_shapes",
        DELIVERY_TABLES,
        "field shape occurrences",
        [
            ("discount", "99%", 1),
            ("order_date", "99/99/9999", 1),
            ("sales", "A/A", 1),
        ],
    ),
    Example(
        "column_profile",
        DELIVERY_TABLES,
        "",
        [
            ("city", 1, 0, 7, 0, 1, 8, 8, "Eastwick", 7),
            ("sales", 0, 0, 8, 1, 6, 2, 9, "20.0", 3),
            ("ship_date", 0, 1, 7, 0, 1, 10, 10, "2026-01-07", 7),
        ],
        where="field in ('city', 'sales', 'ship_date')",
    ),
    Example(
        "repair_rejected_rows",
        DELIVERY_TABLES,
        "line_no order_date discount repaired_fields",
        [
            (4, "2026-01-05", 0.1, ["order_date"]),
            (7, "2026-01-05", 0.1, ["discount"]),
        ],
    ),
    Example(
        "lossy_conversions",
        DELIVERY_TABLES,
        "line_no field loss",
        [
            (5, "quantity", "fraction_cut"),
            (6, "sales", "not_finite"),
        ],
    ),
    Example(
        "adapt_compact_rows",
        DELIVERY_TABLES,
        "line_no customer_id product_name postal_code",
        [
            (1, "CUST-07", "Item-Ada", "000000"),
            (2, "CUST-07", "Item-Bo", "000000"),
            (3, "CUST-", None, "000000"),
        ],
    ),
    Example(
        "pooled_order_rows",
        DELIVERY_TABLES,
        "source_file product_id sales",
        [
            ("c.csv", "P-1", "20.0"),
            ("k.csv", "PROD-", "1"),
            ("k.csv", "PROD-07", "5"),
            ("k.csv", "PROD-07", "9"),
        ],
        where="source_file >= 'c'",
    ),
    Example("compact_dedup_losses", DELIVERY_TABLES, "", [("k.csv", 1, 9, 1, 9)]),
    Example(
        "clean_order_rows",
        DELIVERY_TABLES,
        "source_file order_id city",
        [
            ("a.csv", "SO-1", "Eastwick"),
            ("b.csv", "SO-1", "Eastwick"),
            ("b.csv", "SO-2", "Eastwick"),
        ],
    ),
    Example(
        "duplicate_keys",
        DELIVERY_TABLES,
        "source_file order_id copies",
        [("a.csv", "SO-1", 2)],
    ),
    Example(
        "duplicate_rows_report",
        DELIVERY_TABLES,
        "source_file order_id city",
        [
            ("a.csv", "SO-1", None),
            ("a.csv", "SO-1", "Eastwick"),
        ],
    ),
    Example(
        "duplicate_key_conflicts",
        DELIVERY_TABLES,
        "order_id copies variants differing_fields",
        [
            ("SO-1", 2, 2, ["city"]),
        ],
    ),
    Example(
        "current_orders",
        DELIVERY_TABLES,
        "order_id line_no sales valid_rows",
        [
            ("SO-1", 5, 30, 3),
            ("SO-2", 6, NAN, 1),
        ],
    ),
    Example(
        "file_overlap_pairs", DELIVERY_TABLES, "", [("a.csv", "b.csv", 1, 2, 1, 0.5)]
    ),
    Example(
        "redelivery_families",
        DELIVERY_TABLES,
        "",
        [
            ("a.csv", "a.csv", 2, 2),
            ("b.csv", "a.csv", 2, 2),
            ("c.csv", "c.csv", 1, 0),
        ],
    ),
    Example(
        "file_quality_report",
        DELIVERY_TABLES,
        "",
        [
            ("file", "a.csv", 4, 2, 2, 2, 1),
            ("file", "b.csv", 3, 2, 0, 1, 2),
            ("file", "c.csv", 1, 0, 0, 1, 0),
            ("file", "k.csv", 3, 2, 2, 1, 1),
            ("run", None, 11, 6, 4, 5, 4),
        ],
    ),
    Example(
        "load_reconciliation",
        DELIVERY_TABLES,
        "",
        [
            ("a.csv", "invalid", 2, 20, 1),
            ("a.csv", "superseded", 2, 2400, 0),
            ("b.csv", "current", 2, 30, 1),
            ("b.csv", "invalid", 1, 20, 0),
            ("c.csv", "invalid", 1, 20, 0),
        ],
    ),
    Example(
        "upsert_resent_orders",
        DELIVERY_TABLES,
        "order_id sales outcome",
        [
            ("SO-1", 7, "updated"),
            ("SO-2", NAN, "kept"),
            ("SO-5", 20, "inserted"),
        ],
    ),
    Example(
        "replace_resent_files",
        DELIVERY_TABLES,
        "",
        [
            ("a.csv", "replaced", 1, 2, 0, 1),
            ("b.csv", "stale", 2, 2, 0, 0),
            ("c.csv", "untouched", 0, 0, 0, 0),
        ],
    ),
    Example(
        "purge_removed_files",
        DELIVERY_TABLES,
        "",
        [
            ("a.csv", False, 1, 1, 0),
            ("b.csv", True, 2, 0, 1),
        ],
    ),
    Example(
        "resend_changes",
        DELIVERY_TABLES,
        "arrived_at order_id change changed_fields",
        [
            (at(11), "SO-1", "insert", []),
            (at(11), "SO-2", "update", ["sales"]),
            (at(12), "SO-1", "update", ["city", "sales"]),
            (at(12), "SO-5", "insert", []),
        ],
    ),
    Example(
        "quarantine_resolution",
        DELIVERY_TABLES,
        "line_no resolution mended_at mended_by",
        [
            (3, "mended", at(10, 12), "b.csv"),
            (4, "no_key", None, None),
            (7, "covered", None, None),
            (8, "open", None, None),
        ],
    ),
    Example(
        "stream_route_rows",
        DELIVERY_TABLES,
        "route line_no",
        [
            *[("invalid", n) for n in (3, 4, 7, 8)],
            *[("valid", n) for n in (1, 2, 5, 6)],
        ],
    ),
    Example("stream_dedup_orders", DELIVERY_TABLES, "order_id", [("SO-1",), ("SO-2",)]),
    Example(
        "stream_current_orders",
        DELIVERY_TABLES,
        "order_id sales",
        [
            ("SO-1", 7),
            ("SO-2", NAN),
            ("SO-5", 20),
        ],
    ),
    Example(
        "stream_hourly_quality",
        DELIVERY_TABLES,
        "",
        [
            (at(10), 4, 2, 2, 0, 2400),
            (at(11), 3, 2, 1, 0, 30),
            (at(20), 1, 0, 1, 0, 0),
        ],
    ),
]

FOLDER_TABLES = {
    **make_folder_tables(
        {
            "a.csv": make_order_file(*SAMPLE_ROW_OVERRIDES),
            "web_1.csv": ["", "id,name,amount", "1,Ada,5", '2,"Quill, Bo"'],
            "web_2.csv": ["id,name,amount", "1,Ada,5", " ", '2,"Quill, Bo"'],
            "loud.csv": [f"{HEADER.upper()},Coupon", f"{line()},SAVE"],
            "x.csv": ["x,y", "1,TRUE,3", "2.5,false", ","],
            "empty.csv": [],
            "notes.txt": ["x"],
        }
    ),
    "watch_state": named(
        "file_name entry_json",
        ("a.csv", '{"mtime": 100, "ctime": 200, "size": 11}'),
        ("web_1.csv", "101.0"),
        ("web_2.csv", '{"mtime": 102, "ctime": 200, "size": 4}'),
        ("loud.csv", '{"mtime": 103, "ctime": 200, "size": 2}'),
        ("gone.csv", '{"mti'),
    ),
    "seen_files": named("file_name", ("a.csv",), ("web_1.csv",), ("loud.csv",)),
    "run_requests": named(
        "request_id requested_at file_list file_glob",
        (1, at(1), "/in/a.csv: :a.csv", "web*"),
        (2, at(2), " ", "/in/[w]eb_[!1].csv"),
        (3, at(3), "x.csv:gone.csv", None),
        (4, at(4), None, "none*"),
    ),
    "run_log": named(
        "run_id status reason input_paths generated_at_utc",
        (
            "20260101_000000",
            "FAILED",
            "Full\ndisk",
            ["/in/a.csv", "/in/x.csv"],
            at(1, 1),
        ),
        (
            "20260101_000000",
            "success",
            None,
            ["/in/x.csv"],
            at(1) + timedelta(seconds=2.5),
        ),
        ("20260102_000000", None, None, ["/in/a.csv", "/in/gone.csv"], None),
        ("20260102_000000", None, None, ["/in/a.csv", "/in/gone.csv"], None),
    ),
}
REPORT_COLUMNS = (
    "input_file rows_in_dataset valid_rows_before_dedup duplicate_rows_detected "
    "invalid_rows_detected final_rows_after_cleaning"
)
EXPECTED_REPORTS = [
    ("a.csv", 10, 6, 2, 4, 5),
    ("loud.csv", 1, 0, 0, 1, 0),
    ("web_1.csv", 2, 1, 0, 1, 1),
    ("web_2.csv", 2, 1, 0, 1, 1),
    ("x.csv", 3, 0, 0, 3, 0),
]

FOLDER_EXAMPLES = [
    Example("daily_full_run", FOLDER_TABLES, REPORT_COLUMNS, EXPECTED_REPORTS),
    Example("stream_file_arrivals", FOLDER_TABLES, REPORT_COLUMNS, EXPECTED_REPORTS),
    Example("run_summary", FOLDER_TABLES, "", [(5, 18, 8, 7, 10, 2)]),
    Example(
        "manual_glob_run",
        FOLDER_TABLES,
        "",
        [("20260331_093000", "success", 4, 2, 1, 2, 2)],
    ),
    Example(
        "rerun_after_stop",
        FOLDER_TABLES,
        "source_file order_id",
        [
            *[("a.csv", f"SO-{n}") for n in range(1, 6)],
            ("web_1.csv", "1"),
            ("web_2.csv", "1"),
        ],
    ),
    Example(
        "publish_curated_table",
        FOLDER_TABLES,
        "order_month clean_rows source_files orders",
        [
            ("2026-01", 5, 1, 5),
            ("2026-03", 2, 2, 1),
        ],
    ),
    Example(
        "archive_processed_inputs",
        FOLDER_TABLES,
        "file_name archived line_count char_count",
        [
            ("empty.csv", True, 0, 0),
            ("notes.txt", False, None, None),
            ("x.csv", True, 4, 21),
        ],
        where="file_name in ('empty.csv', 'notes.txt', 'x.csv')",
    ),
    Example(
        "select_run_inputs",
        FOLDER_TABLES,
        "",
        [
            (1, 1, "a.csv", "list", True),
            (1, 2, "a.csv", "list", True),
            (2, 1, "web_2.csv", "glob", True),
            (3, 1, "x.csv", "list", True),
            (3, 2, "gone.csv", "list", False),
            (4, 0, None, "glob", False),
        ],
    ),
    Example(
        "requested_runs",
        FOLDER_TABLES,
        "request_id status selected_files raw_rows clean_rows",
        [
            (1, "success", 2, 20, 10),
            (2, "success", 1, 2, 1),
            (3, "failed", 2, 0, 0),
            (4, "failed", 0, 0, 0),
        ],
    ),
    Example(
        "retry_failed_inputs",
        FOLDER_TABLES,
        "input_file failed_runs present rows_in_dataset",
        [
            ("a.csv", 2, True, 10),
            ("gone.csv", 1, False, None),
        ],
    ),
    Example(
        "run_health_by_day",
        FOLDER_TABLES,
        "",
        [
            ("2026-01-01", 2, 1, 1, 0, 1, 3600, "Full"),
            ("2026-01-02", 1, 0, 0, 1, 0, None, None),
        ],
    ),
    Example(
        "unprocessed_inputs",
        FOLDER_TABLES,
        "file_name state",
        [
            (f"{stem}.csv", "never_cleaned")
            for stem in ("a", "empty", "loud", "web_1", "web_2")
        ],
    ),
    Example(
        "scan_csv_folder",
        FOLDER_TABLES,
        "line_no header fields",
        [
            (14, ["id", "name", "amount"], ["1", "Ada", "5"]),
            (15, ["id", "name", "amount"], ["2", "Quill, Bo", None]),
            (23, ["x", "y"], ["1", "TRUE"]),
            (24, ["x", "y"], ["2.5", "false"]),
            (25, ["x", "y"], [None, None]),
        ],
        where="source_file in ('web_1.csv', 'x.csv')",
    ),
    Example(
        "conform_mixed_layouts",
        FOLDER_TABLES,
        "line_no order_id product_name sales",
        [
            (11, "SO-9", "Clay Pot", "20.0"),
            (15, "2", "Item-Quill, Bo", None),
            (21, None, None, None),
        ],
        where="line_no in (11, 15, 21)",
    ),
    Example(
        "recover_misread_files",
        FOLDER_TABLES,
        "source_file order_id",
        [("loud.csv", "SO-1")],
    ),
    Example(
        "layout_inventory",
        FOLDER_TABLES,
        "first_file layout files records",
        [
            ("a.csv", "full", 1, 10),
            ("loud.csv", "foreign", 1, 1),
            ("web_1.csv", "compact", 2, 4),
            ("x.csv", "foreign", 1, 3),
        ],
    ),
    Example(
        "malformed_records",
        FOLDER_TABLES,
        "line_no problem expected_fields found_fields",
        [
            (15, "too_short", 3, 2),
            (19, "too_short", 3, 2),
            (23, "too_long", 2, 3),
            (25, "all_empty", 2, 2),
        ],
    ),
    Example(
        "infer_column_types",
        FOLDER_TABLES,
        "column_name filled_values inferred_type",
        [
            ("amount", 1, "bigint"),
            ("id", 2, "bigint"),
            ("name", 2, "string"),
            ("x", 2, "double"),
            ("y", 2, "boolean"),
        ],
        where="source_file in ('web_1.csv', 'x.csv')",
    ),
    Example(
        "evolve_order_schema",
        FOLDER_TABLES,
        "",
        [
            ("coupon", False, 1, "loud.csv", 1, 11),
            ("order_id", True, 2, "a.csv", 11, 11),
        ],
        where="column_name = 'order_id' or not is_order_field",
    ),
    Example(
        "folder_coverage",
        FOLDER_TABLES,
        "file_name coverage skipped_lines records",
        [
            ("a.csv", "reported", 0, 10),
            ("empty.csv", "empty", 0, 0),
            ("loud.csv", "reported", 0, 1),
            ("notes.txt", "ignored_name", 0, 0),
            ("web_1.csv", "reported", 1, 2),
            ("web_2.csv", "reported", 1, 2),
            ("x.csv", "reported", 0, 3),
        ],
    ),
    Example(
        "identical_files",
        FOLDER_TABLES,
        "",
        [
            ("web_1.csv", "web_1.csv", 2, 2),
            ("web_2.csv", "web_1.csv", 2, 2),
        ],
    ),
    Example(
        "load_watch_state",
        FOLDER_TABLES,
        "",
        [
            ("a.csv", "current", 100, 200, 11),
            ("gone.csv", "unreadable", None, None, None),
            ("loud.csv", "current", 103, 200, 2),
            ("web_1.csv", "legacy", 101, None, None),
            ("web_2.csv", "current", 102, 200, 4),
        ],
    ),
    Example(
        "manifest_diff",
        FOLDER_TABLES,
        "file_name change",
        [
            ("a.csv", "unchanged"),
            ("empty.csv", "added"),
            ("gone.csv", "removed"),
            ("loud.csv", "unchanged"),
            ("web_1.csv", "changed"),
            ("web_2.csv", "added"),
            ("x.csv", "added"),
        ],
    ),
    Example(
        "watcher_work_set",
        FOLDER_TABLES,
        "",
        [
            ("empty.csv", "added", 0),
            ("web_1.csv", "changed", 4),
            ("web_2.csv", "added", 4),
            ("x.csv", "added", 4),
        ],
    ),
    Example(
        "watcher_triggered_run",
        FOLDER_TABLES,
        "input_file cause rows_in_dataset",
        [
            ("web_1.csv", "changed", 2),
            ("web_2.csv", "added", 2),
            ("x.csv", "added", 3),
        ],
    ),
]

ADDRESS_CHANGE_TABLES = feed(
    "order_id order_date city arrived_at",
    ("SO-0", "2026-01-01", "", at(10)),
    ("SO-1", "2026-01-02", "Ash", at(10)),
    ("SO-2", "2026-01-04", "Ash", at(10)),
    ("SO-3", "2026-01-03", "Ash", at(10)),
    ("SO-4", "2026-01-03", "Elm", at(25)),
    ("SO-5", "2026-01-05", "Ash", at(10)),
)
THREE_MONTH_TABLES = {
    **feed(
        "order_id arrived_at region sales",
        ("SO-1", at(10), "Coast", "10"),
        ("SO-2", at(10), "Coast", "NaN"),
        ("SO-3", at(10), "Hills", "5"),
        ("SO-3", at(11), None, "6"),
        ("SO-1", at(1, month=2), "Coast", "11"),
        ("SO-2", at(1, month=2), "Isles", "NaN"),
        ("SO-4", at(1, month=4), "Coast", "100"),
    ),
    "order_resends": [make_order(arrived_at=at(1, month=2), line_no=5, sales="12")],
}
POLL_TABLES = {
    "folder_polls": named(
        "polled_at file_name mtime ctime size",
        *[(at(day), "a", 1, 1, 10) for day in (1, 2, 3)],
        *[(at(day), "a", 1, 2, 10) for day in (4, 5)],
        *[(at(day), "b", 1, 1, 5) for day in (1, 2, 4)],
    )
}

STANDALONE_EXAMPLES = [
    Example(
        "file_change_events",
        POLL_TABLES,
        "",
        [
            (at(3), "b", "removed", 5, None),
            (at(4), "a", "changed", 10, 10),
            (at(4), "b", "added", None, 5),
            (at(5), "b", "removed", 5, None),
        ],
    ),
    Example(
        "watcher_poll_decisions",
        POLL_TABLES,
        "",
        [
            (at(1), "baseline", 2, 0, 0, 0, 0, 0),
            (at(2), "skip", 2, 0, 0, 0, 0, 0),
            (at(3), "full", 1, 0, 0, 1, 1, 10),
            (at(4), "incremental", 2, 1, 1, 0, 2, 15),
            (at(5), "full", 1, 0, 0, 1, 1, 10),
        ],
    ),
    Example(
        "stream_watch_state",
        POLL_TABLES,
        "",
        [
            ("a", at(1), at(5), 1, 2, 10, 5, 2, True),
            ("b", at(1), at(4), 1, 1, 5, 3, 1, False),
        ],
    ),
    Example(
        "quality_gate",
        feed(
            "source_file order_id",
            *[("ok", n) for n in ("1", "1", "2", "")],
            ("bad", "1"),
            ("bad", ""),
        ),
        "",
        [("bad", 2, 1, 0.5, "held", 0, 2), ("ok", 4, 1, 0.25, "published", 2, 1)],
    ),
    Example(
        "duplicates_by_input",
        feed(
            "source_file",
            *[("a b.csv",)] * 2,
            *[("a_b.csv",)] * 3,
            ("c",),
        ),
        "source_file report_key files_with_key duplicate_rows duplicate_keys",
        [
            ("a b.csv", "a_b", 2, 2, 1),
            ("a_b.csv", "a_b", 2, 3, 1),
            ("c", "c", 1, 0, 0),
        ],
    ),
    Example(
        "order_consistency_check",
        feed(
            "order_id customer_id order_date source_file",
            ("fine", "C-1", "2026-01-07", "a"),
            ("fine", "C-1", "2026-01-07", "b"),
            ("buyers", "C-1", "2026-01-05", "a"),
            ("buyers", "c-1", "2026-01-05", "b"),
            ("dates", "C-1", "2026-01-05", "a"),
            ("dates", "C-1", "2026-01-06", "a"),
            ("early", "C-1", "2026-01-08", "a"),
            ("early", "C-1", "2026-01-08", "a"),
        ),
        "",
        [("buyers", 2, 2, 1, 0, 2), ("dates", 2, 1, 2, 0, 1), ("early", 2, 1, 1, 2, 1)],
    ),
    Example(
        "unit_price_outliers",
        feed(
            "sales",
            *[(sales,) for sales in ("1.8", "2", "20", "40", "200", "202")],
        ),
        "unit_price median_price direction",
        [(0.9, 10, "low"), (101, 10, "high")],
    ),
    Example(
        "suspected_double_orders",
        feed(
            "order_id sales",
            ("B", "20"),
            ("B", "20"),
            ("a", "$20"),
            ("A", "20"),
            ("C", "21"),
        ),
        "orders first_order_id last_order_id excess_sales",
        [(3, "A", "a", 40)],
    ),
    Example(
        "field_dependency_check",
        feed(
            "postal_code city",
            ("1", "Ash"),
            ("1", "Ash"),
            ("1", "Elm"),
            ("2", "Oak"),
            ("2", ""),
        ),
        "",
        [("postal_code", "city", 4, 2, 1, 1, 0.25)],
        where="conflicting_rows > 0",
    ),
    Example(
        "restore_postal_codes",
        feed(
            "postal_code city",
            ("00123", "Ash"),
            ("123", "Ash"),
            ("123", "Ash"),
            ("123", "Elm"),
        ),
        "city postal_code affected_rows restored_code",
        [("Ash", "123", 2, "00123")],
    ),
    Example(
        "id_spelling_variants",
        feed("order_id", ("SO-1",), ("SO-1",), ("so-1\t",)),
        "",
        [
            ("order_id", "so-1\t", 1, "SO-1", 2),
        ],
    ),
    Example(
        "resend_changes",
        {
            **feed("order_id sales profit", ("SO-1", "NaN", "0"), ("SO-2", "1", "1")),
            "order_resends": [
                make_order(arrived_at=at(11), order_id="SO-2", sales="?"),
                make_order(arrived_at=at(11), sales="NaN", profit="-0"),
            ],
        },
        "order_id change",
        [("SO-2", "delete")],
    ),
    Example(
        "daily_quality_trend",
        feed(
            "arrived_at sales",
            (at(1), "1"),
            (at(1), "1"),
            (at(1), "?"),
            (at(2), "1"),
            (at(2), "?"),
            (at(9, 23), "?"),
            (at(17), "?"),
        ),
        "arrival_day raw_rows invalid_share prior_share alert",
        [
            ("2026-01-01", 3, 1 / 3, None, False),
            ("2026-01-02", 2, 1 / 2, 1 / 3, False),
            ("2026-01-09", 1, 1, 1 / 2, True),
            ("2026-01-17", 1, 1, None, False),
        ],
    ),
    Example(
        "late_arrival_report",
        feed(
            "order_id arrived_at",
            ("1", at(4)),
            ("2", at(8, 23)),
            ("2", at(30)),
            ("3", at(9)),
            ("4", at(5, month=2)),
        ),
        "",
        [("2026-01-05", 4, 1, 1, 1, 1, 3, 31)],
    ),
    Example(
        "feed_freshness",
        feed(
            "source_file arrived_at",
            ("web1", at(1)),
            ("web2", at(3)),
            ("pos1", at(1)),
            ("pos2", at(9)),
        ),
        "sender deliveries longest_gap_days silent_days overdue",
        [
            ("pos", 2, 8, 0, False),
            ("web", 2, 2, 6, True),
        ],
    ),
    Example(
        "value_drift_by_month",
        THREE_MONTH_TABLES,
        "",
        [
            ("category", "2026-02", 2, 4, 0, 0, 0),
            ("region", "2026-02", 2, 4, 0.5, 1, 2),
            ("segment", "2026-02", 2, 4, 0, 0, 0),
            ("ship_mode", "2026-02", 2, 4, 0, 0, 0),
        ],
    ),
    Example(
        "month_end_restatements",
        THREE_MONTH_TABLES,
        "",
        [
            ("2026-01", "2026-01", 3, 16, 3, 0),
            ("2026-02", "2026-01", 3, 18, 0, 1),
            ("2026-04", "2026-01", 4, 118, 1, 0),
        ],
    ),
    Example(
        "sales_rollup",
        feed(
            "order_id product_id region sales profit",
            ("1", "P-1", "Coast", "99", "9"),
            ("1", "P-1", "Coast", "10", "1"),
            ("1", "P-2", "", "NaN", "-3"),
            ("2", "P-1", "Coast", "5", "?"),
        ),
        "",
        [
            (0, None, None, None, 3, 2, 1, 6, 15, -2),
            (1, "2026-01", None, None, 3, 2, 1, 6, 15, -2),
            (2, "2026-01", "Coast", None, 2, 2, 1, 4, 15, 1),
            (2, "2026-01", "unknown", None, 1, 1, 1, 2, 0, -3),
            (3, "2026-01", "Coast", "Garden", 2, 2, 1, 4, 15, 1),
            (3, "2026-01", "unknown", "Garden", 1, 1, 1, 2, 0, -3),
        ],
    ),
    Example(
        "product_master",
        feed(
            "order_id category product_name",
            ("1", "Toys", "b"),
            ("1", "Toys", "b"),
            ("1", "Toys", "b"),
            ("2", "Yard", "a"),
            ("3", "Yard", ""),
            ("4", None, None),
        ),
        "product_name category order_lines category_conflicts",
        [("a", "Yard", 4, 1)],
    ),
    Example(
        "customer_address_history",
        ADDRESS_CHANGE_TABLES,
        "version city valid_from valid_to",
        [
            (1, "Ash", "2026-01-02", "2026-01-03"),
            (2, "Elm", "2026-01-03", "2026-01-04"),
            (3, "Ash", "2026-01-04", None),
        ],
    ),
    Example(
        "export_order_mart",
        ADDRESS_CHANGE_TABLES,
        "order_id address_version city category",
        [
            ("SO-0", None, None, "Garden"),
            ("SO-1", 1, "Ash", "Garden"),
            ("SO-2", 3, "Ash", "Garden"),
            ("SO-3", 2, "Elm", "Garden"),
            ("SO-4", 2, "Elm", "Garden"),
            ("SO-5", 3, "Ash", "Garden"),
        ],
    ),
    Example(
        "fill_missing_attributes",
        feed(
            "customer_id order_date city",
            ("C-1", "2026-01-03", ""),
            ("C-1", "2026-01-02", "Ash"),
            ("C-1", "2026-01-01", " "),
            ("C-2", "2026-01-04", None),
        ),
        "line_no city filled_fields",
        [(1, "Ash", 1), (2, "Ash", 0), (3, None, 0), (4, None, 0)],
    ),
    Example(
        "misspelled_customer_names",
        feed(
            "customer_name postal_code",
            ("Anna", "1"),
            ("ANNA", "1"),
            ("Ana", "1"),
            ("Nana", "1"),
            ("Anne", "2"),
        ),
        "",
        [("1", "ana", "anna", 1, 2), ("1", "ana", "nana", 1, 1)],
    ),
    Example(
        "customer_identity_clusters",
        feed(
            "customer_id customer_name postal_code",
            ("3", "Ada", "1"),
            ("2", "ADA", "1"),
            ("2", "Ada", "2"),
            ("1", "ada", "2"),
            ("4", "Ada", ""),
        ),
        "",
        [("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("4", "4", 1)],
    ),
]

EXAMPLES = DELIVERY_EXAMPLES + FOLDER_EXAMPLES + STANDALONE_EXAMPLES


def comparable(value):
    if isinstance(value, float):
        return pytest.approx(value, nan_ok=True)
    is_date_only = isinstance(value, date) and not isinstance(value, datetime)
    return value.isoformat() if is_date_only else value


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.query)
def test_query_returns_expected_rows(spark, tmp_path, example):
    result_df = find_query(example.query)(
        spark, write_data_dir(tmp_path, **example.tables)
    )
    rows = collect_sorted_rows(result_df.where(example.where), *example.columns.split())
    assert [tuple(map(comparable, row)) for row in rows] == example.expected


def test_every_exact_query_has_an_example():
    exact_queries = {
        name
        for name in query_names()
        if not name.startswith(APPROXIMATE_QUERY_PREFIXES)
    }
    assert {example.query for example in EXAMPLES} == exact_queries
