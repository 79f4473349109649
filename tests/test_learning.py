"""Evaluate the ML models on held-out rows."""

import math
import random
from statistics import fmean, median, mode

import pytest
from pyspark.sql.functions import col, crc32, when

from ordersieve.learning import category, profit
from ordersieve.learning.abnormal_files import rank_files_by_anomaly
from ordersieve.learning.header_mapping import propose_mappings
from ordersieve.operators.layouts import conform_by_mapping
from ordersieve.operators.validation import validate_rows, valid_rows
from ordersieve.plans import models
from ordersieve.plans.shared_sql import FOLDER_CTES, ORDERS_CTES
from ordersieve.schema import LINE_ID, ORDER_FIELDS
from ordersieve.sources.folder import read_input_text
from tests.support import (
    HEADER,
    assert_same_rows,
    make_folder_tables,
    make_order,
    orders,
    read_json,
    collect_sorted_rows,
    run_sql,
    table,
    write_data_dir,
)

HAS_PRODUCT_NAME = "product_name <> ''"
CATEGORY_TRAIN_FILTER = (
    "order_date < DATE '2026-03-01' AND coalesce(category <> '', false)"
)
PROFIT_TRAIN_FILTER = (
    "order_date < DATE '2026-03-01' AND coalesce(isfinite(profit), false)"
)


def current(data_dir: str, columns: str, condition: str) -> list[tuple]:
    sql = f"WITH {ORDERS_CTES} SELECT {columns} FROM latest WHERE {condition}"
    return collect_sorted_rows(run_sql(data_dir, sql))


def test_category_model_beats_majority_class_baseline(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.01")
    predictions = models.learn_missing_category(spark, data_dir, str(tmp_path))
    labeled = [
        row
        for row in collect_sorted_rows(predictions, "category", "predicted_category")
        if row[0]
    ]
    (majority_class,) = mode(
        current(data_dir, "category", f"{HAS_PRODUCT_NAME} AND {CATEGORY_TRAIN_FILTER}")
    )
    accuracy = fmean(actual == predicted for actual, predicted in labeled)
    assert accuracy > fmean(actual == majority_class for actual, _ in labeled) + 0.4

    model_dir = tmp_path / "models/category"
    assert read_json(model_dir / "evaluation.json")["accuracy"] == pytest.approx(
        accuracy
    )
    # Synthetic product names: one with known tokens and one entirely out of vocabulary.
    unseen_df = orders(
        spark, make_order(product_name="Brandnew Tent"), make_order(product_name="???")
    )
    saved_model = spark.read.parquet(f"{model_dir}/words")
    unseen_predictions = collect_sorted_rows(
        category.predict(saved_model, unseen_df), "line_no", "predicted_category"
    )
    assert unseen_predictions == [(1, "Camping"), (2, majority_class)]


def test_profit_model_beats_median_baseline(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.01")
    predictions = models.learn_missing_profit(spark, data_dir, str(tmp_path))
    pairs = collect_sorted_rows(predictions, "profit", "predicted_profit")
    labeled = [(actual, predicted) for actual, predicted in pairs if actual is not None]
    train_rows = current(
        data_dir, "profit", f"isfinite(sales) AND {PROFIT_TRAIN_FILTER}"
    )
    baseline = median(value for (value,) in train_rows)
    error = median(abs(actual - predicted) for actual, predicted in labeled)
    assert error < 0.6 * median(abs(actual - baseline) for actual, _ in labeled)

    model_dir = tmp_path / "models/profit"
    reported_error = read_json(model_dir / "evaluation.json")["median_absolute_error"]
    assert reported_error == pytest.approx(error, rel=0.05)
    valid_df = valid_rows(
        orders(
            spark,
            make_order(profit="1"),
            make_order(profit="1e9"),
            make_order(category="New"),
        )
    )
    saved_model = profit.load_model(spark, str(model_dir))
    first, second, third = collect_sorted_rows(
        profit.predict(saved_model, valid_df), "line_no", "predicted_profit"
    )
    assert first[1] == second[1] and math.isfinite(third[1])


def test_every_held_out_edge_case_row_gets_a_prediction(
    spark, odd_dir, large_data_paths
):
    line_id_columns = ", ".join(LINE_ID)
    category_predictions = models.learn_missing_category(spark, odd_dir)
    held_out = current(
        odd_dir,
        line_id_columns,
        f"{HAS_PRODUCT_NAME} AND NOT ({CATEGORY_TRAIN_FILTER})",
    )
    assert collect_sorted_rows(category_predictions, *LINE_ID) == held_out
    train_categories = set(
        current(odd_dir, "category", f"{HAS_PRODUCT_NAME} AND {CATEGORY_TRAIN_FILTER}")
    )
    assert train_categories.issuperset(
        collect_sorted_rows(category_predictions, "predicted_category")
    )

    profit_predictions = models.learn_missing_profit(spark, odd_dir)
    held_out = current(
        odd_dir, line_id_columns, f"isfinite(sales) AND NOT ({PROFIT_TRAIN_FILTER})"
    )
    assert collect_sorted_rows(profit_predictions, *LINE_ID) == held_out
    assert all(
        math.isfinite(value)
        for (value,) in collect_sorted_rows(profit_predictions, "predicted_profit")
    )


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    valid_df = valid_rows(orders(spark, make_order(order_date="2026-03-01")))
    category_predictions = category.train_category_model(
        valid_df, models.TRAIN_BEFORE, f"{tmp_path}/category"
    )
    profit_predictions = profit.train_profit_model(
        valid_df, models.TRAIN_BEFORE, f"{tmp_path}/profit"
    )
    assert collect_sorted_rows(category_predictions, "predicted_category") == [(None,)]
    assert collect_sorted_rows(profit_predictions, "predicted_profit") == [(None,)]


def test_injected_anomalies_rank_first_with_correct_reason(spark, tmp_path):
    rng = random.Random(11)

    def make_file_rows(name: str, num_rows: int = 0, **overrides) -> list[dict]:
        base_rows = [
            {
                "order_id": f"SO-{n}",
                "sales": f"{rng.uniform(5, 200):.2f}" if rng.random() > 0.1 else "",
                "quantity": str(rng.randint(1, 4)),
            }
            for n in range(num_rows or rng.randint(30, 60))
        ]
        return [
            make_order(source_file=name, **{**row, **overrides}) for row in base_rows
        ]

    rows = [row for n in range(40) for row in make_file_rows(f"{n}.csv")]
    rows += make_file_rows("size", 2000) + make_file_rows(
        "rejections", ship_date="soon"
    )
    rows += make_file_rows("duplicates", order_id="SO-1") + make_file_rows(
        "sales", sales="95000"
    )
    ranking_df = rank_files_by_anomaly(
        validate_rows(orders(spark, *rows)), str(tmp_path)
    )
    ranked = collect_sorted_rows(ranking_df, "rank", "source_file", "main_reason")
    assert [rank for rank, _, _ in ranked] == list(range(1, 45))
    assert all(name == reason for _, name, reason in ranked[:4])


def test_infers_column_mappings_for_masked_headers(spark, test_data, tmp_path):
    lines_df, files_df = read_input_text(spark, str(test_data / "sf0.01"))
    is_header = col("line_text") == HEADER
    is_masked = is_header & (crc32("source_file") % 4 == 0)
    masked_header = ",".join(f"held_out_{field}" for field in ORDER_FIELDS)
    masked_text = when(is_masked, masked_header).otherwise(col("line_text"))

    proposals_df = propose_mappings(
        lines_df.withColumn("line_text", masked_text), files_df, str(tmp_path)
    )
    held_out_df = proposals_df.where(col("column_name").startswith("held_out_"))
    pairs = collect_sorted_rows(held_out_df, "column_name", "proposed_field")
    num_correct = sum(name == f"held_out_{field}" for name, field in pairs)
    num_proposed = sum(field is not None for _, field in pairs)
    assert len(pairs) >= 100
    assert num_correct > 0.95 * num_proposed and num_correct > 0.7 * len(pairs)


def test_recovers_orders_from_file_with_masked_header(spark, test_data, tmp_path):
    data_dir = test_data / "sf0.01"
    line_counts_sql = f"""SELECT count(*), source_file FROM csv_lines
        GROUP BY source_file HAVING arg_min(line_text, line_no) = '{HEADER}'"""
    _, masked_file = collect_sorted_rows(run_sql(data_dir, line_counts_sql))[-1]
    lines = run_sql(data_dir, "FROM csv_lines").to_pylist()
    for row in lines:
        if (row["source_file"], row["line_text"]) == (masked_file, HEADER):
            row["line_text"] = ",".join(f"column{n}" for n in range(len(ORDER_FIELDS)))
    listing = run_sql(data_dir, "FROM input_files").to_pylist()

    masked_dir = write_data_dir(tmp_path, csv_lines=lines, input_files=listing)
    recovered_df = models.recover_foreign_files(spark, masked_dir)
    expected_sql = f"""WITH {FOLDER_CTES} SELECT * EXCLUDE (is_valid) FROM judged_records
        WHERE is_valid AND source_file = '{masked_file}'"""
    expected = run_sql(data_dir, expected_sql)
    assert expected.num_rows > 100
    assert_same_rows(recovered_df.where(col("source_file") == masked_file), expected)


def test_applies_manually_corrected_mapping(spark, both_paths):
    files = {
        "a.csv": ["", "sum;ref;ref2", '"1;5";SO-1;X', "2"],
        "unmapped.csv": ["ref", "SO-2"],
    }
    lines_df = table(spark, "csv_lines", make_folder_tables(files)["csv_lines"])
    field_by_position = {1: "sales", 2: "order_id", 3: "order_id", 4: None, 9: "city"}
    mapping_df = spark.createDataFrame(
        [("a.csv", *column) for column in field_by_position.items()],
        ["source_file", "position", "field"],
    )
    records = collect_sorted_rows(
        conform_by_mapping(lines_df, mapping_df), *LINE_ID, "order_id", "sales", "city"
    )
    assert records == [("a.csv", 3, "SO-1", "1;5", None), ("a.csv", 4, None, "2", None)]


def test_recovers_nothing_from_non_order_files(spark, odd_dir):
    assert models.recover_foreign_files(spark, odd_dir).isEmpty()


@pytest.mark.parametrize(
    "query", [models.learn_abnormal_files, models.learn_header_mapping]
)
def test_rankings_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, query):
    values = [
        value for row in collect_sorted_rows(query(spark, odd_dir)) for value in row
    ]
    assert values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )
    assert query(spark, empty_dir).isEmpty()
