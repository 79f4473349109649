"""Streaming results must match batch results regardless of micro-batching, restarts and replays."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ordersieve.plans import quality_sql, streams, streams_sql
from ordersieve.schema import BUSINESS_KEY
from ordersieve.sinks.table import SnapshotTable
from ordersieve.sources.tables import stream_table
from ordersieve.streaming.arrivals import read_batch_reports
from ordersieve.streaming.orders import deduplicate_order_stream
from tests.support import (
    SAMPLE_ROW_OVERRIDES,
    make_arrow_table,
    assert_same_rows,
    at,
    make_folder_tables,
    delete_last_commit,
    make_order,
    make_order_file,
    read_json,
    collect_sorted_rows,
    run_sql,
    write_data_dir,
)

STREAMED_TABLES = ("order_rows", "order_resends", "folder_polls")


def run_with_restart(spark, query, source_dir: str, tmp_path: Path):
    """Stream a random half of the rows, delete that batch's commit, then restart with the rest."""
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "output"
    for batch_index in (0, 1):
        for name in STREAMED_TABLES:
            rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
            random.Random(5).shuffle(rows)
            part_file = feed_dir / f"{name}.parquet" / f"wave{batch_index}.parquet"
            part_file.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(make_arrow_table(name, rows[batch_index::2]), part_file)
        if batch_index:
            delete_last_commit(output_dir)
        result_df = query(spark, str(feed_dir), str(output_dir))
    return result_df


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_current_orders, streams_sql.STREAM_CURRENT_ORDERS),
        (streams.stream_hourly_quality, streams_sql.STREAM_HOURLY_QUALITY),
        (streams.stream_watch_state, streams_sql.STREAM_WATCH_STATE),
    ],
    ids=["current-orders", "hourly-quality", "listings"],
)
def test_stored_tables_do_not_depend_on_batching(spark, odd_dir, tmp_path, query, sql):
    assert_same_rows(
        run_with_restart(spark, query, odd_dir, tmp_path), run_sql(odd_dir, sql)
    )


def test_each_row_is_routed_and_counted_exactly_once(spark, odd_dir, tmp_path):
    routed_df = run_with_restart(spark, streams.stream_route_rows, odd_dir, tmp_path)
    assert_same_rows(routed_df, run_sql(odd_dir, streams_sql.STREAM_ROUTE_ROWS))
    reports = [read_json(path) for path in tmp_path.rglob("batch_reports/[0-9]*.json")]
    assert len(reports) == 2
    for route in ("valid", "invalid"):
        reported_count = sum(report[f"{route}_rows"] for report in reports)
        assert reported_count == routed_df.where(routed_df.route == route).count()


def test_each_order_line_is_emitted_exactly_once(spark, odd_dir, tmp_path):
    emitted_df = run_with_restart(spark, streams.stream_dedup_orders, odd_dir, tmp_path)
    valid_table = run_sql(odd_dir, quality_sql.VALID_ORDER_ROWS)
    assert collect_sorted_rows(emitted_df, *BUSINESS_KEY) == sorted(
        set(collect_sorted_rows(valid_table, *BUSINESS_KEY))
    )
    input_rows = set(map(repr, collect_sorted_rows(valid_table)))
    assert input_rows.issuperset(
        map(repr, collect_sorted_rows(emitted_df, *valid_table.schema.names))
    )


def test_hot_key_is_deduplicated_before_the_state_store(spark, tmp_path):
    input_rows = [make_order()] * 5000 + [make_order(order_id="SO-2")]
    data_dir = write_data_dir(tmp_path / "data", order_rows=input_rows)
    stream = deduplicate_order_stream(
        stream_table(spark, data_dir, "order_rows"), f"{tmp_path}/out"
    )
    stream.awaitTermination()
    (state,) = stream.lastProgress["stateOperators"]
    assert (
        state["numRowsUpdated"],
        state["customMetrics"]["numDroppedDuplicateRows"],
    ) == (2, 0)


def test_current_orders_table_is_up_to_date_after_small_batch(spark, tmp_path):
    initial_rows = [make_order(order_id=f"SO-{n}") for n in range(100)]
    changed_rows = [
        make_order(order_id=name, city="Moved", arrived_at=at(11))
        for name in ("SO-1", "SO-new")
    ]
    for batch_index, rows_by_table in enumerate(
        [{"order_rows": initial_rows}, {"order_resends": changed_rows}]
    ):
        for name in ("order_rows", "order_resends"):
            part_file = tmp_path / "feed" / f"{name}.parquet" / f"{batch_index}.parquet"
            part_file.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows_by_table.get(name, [])), part_file
            )
        streams.stream_current_orders(spark, f"{tmp_path}/feed", str(tmp_path))
    stored_df = SnapshotTable(spark, f"{tmp_path}/streams/current_orders").read()
    assert collect_sorted_rows(stored_df.groupBy("city").count()) == [
        ("Eastwick", 99),
        ("Moved", 2),
    ]


def test_each_file_arrival_is_reported_exactly_once(spark, tmp_path):
    files = {
        "_a.csv": make_order_file(*SAMPLE_ROW_OVERRIDES),
        "b.csv": make_order_file({}),
        "c.txt": make_order_file({}),
    }
    data_dir = write_data_dir(tmp_path / "data", **make_folder_tables(files))
    for _ in range(2):
        assert collect_sorted_rows(
            streams.stream_file_arrivals(spark, data_dir, str(tmp_path))
        ) == [
            ("batch_00000000", "_a.csv", 10, 6, 2, 4, 5, "SUCCESS"),
            ("batch_00000000", "b.csv", 1, 1, 0, 0, 1, "SUCCESS"),
        ]
