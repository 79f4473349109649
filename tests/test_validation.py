"""Test schema conformance, validation and deduplication of tables with named columns."""

from pyspark.sql.functions import desc

from ordersieve.operators.dedup import clean_rows, split_duplicates
from ordersieve.operators.layouts import conform_table
from ordersieve.operators.rejects import explain_rejects
from ordersieve.operators.validation import (
    ORDER_RULES,
    ValidationRule,
    validate_rows,
    valid_rows,
)
from ordersieve.schema import LINE_ID, ORDER_FIELDS
from tests.support import make_order, orders, collect_sorted_rows


def test_conform_table_adds_drops_and_reorders_columns(spark):
    df = spark.createDataFrame(
        [(5, "x", "SO-1")], "sales int, note string, order_id string"
    )
    conformed_df = conform_table(df)
    assert conformed_df.columns == [*ORDER_FIELDS, "source_file"]
    populated_fields = {
        name: value for name, value in conformed_df.first().asDict().items() if value
    }
    assert populated_fields == {
        "order_id": "SO-1",
        "sales": "5",
        "source_file": "unknown.csv",
    }


def test_compact_layout_conforms_to_valid_orders(spark):
    df = spark.createDataFrame(
        [(" 07 ", "Ada", "$5")], "ID string, Name string, amount string"
    )
    valid_df = valid_rows(conform_table(df))
    fields = "order_id", "customer_id", "product_name", "sales", "postal_code"
    assert collect_sorted_rows(valid_df, *fields) == [
        ("07", "CUST-07", "Item-Ada", 5.0, "000000")
    ]


def test_validation_rule_boundary_values(spark):
    valid_cases = [
        {"sales": "0"},
        {"sales": "NaN"},
        {"sales": "Infinity"},
        {"discount": "0"},
        {"discount": "1"},
        {"quantity": "1.9"},
        {"profit": None},
        {"ship_date": "2020-01-01"},
        {"order_id": "\t"},
    ]
    invalid_cases = [
        {"sales": "-0.01"},
        {"discount": "NaN"},
        {"discount": "1.01"},
        {"quantity": "0.9"},
        {"ship_date": None},
        {"order_id": "  "},
        {"product_id": None},
    ]
    validated_df = validate_rows(
        orders(
            spark,
            *[make_order(**overrides) for overrides in valid_cases + invalid_cases]
        )
    )
    is_valid_flags = [
        is_valid
        for _, is_valid in collect_sorted_rows(validated_df, "line_no", "is_valid")
    ]
    assert is_valid_flags == [True] * len(valid_cases) + [False] * len(invalid_cases)


def test_supports_custom_validation_rules(spark):
    rules = (
        *ORDER_RULES,
        ValidationRule("city"),
        ValidationRule("profit", lambda profit: profit >= 0),
    )
    raw_df = orders(spark, make_order(), make_order(city=" "), make_order(profit="-1"))
    assert collect_sorted_rows(valid_rows(raw_df, rules), "line_no") == [(1,)]
    assert collect_sorted_rows(
        explain_rejects(raw_df, rules), "line_no", "field", "reason"
    ) == [
        (2, "city", "missing"),
        (3, "profit", "out_of_range"),
    ]


def test_dedup_keeps_first_valid_line_regardless_of_row_order(spark):
    raw_df = orders(
        spark,
        make_order(sales="x"),
        make_order(sales="9", city=None),
        make_order(sales="1"),
        make_order(),
    )
    for input_df in (
        raw_df,
        raw_df.repartition(3).sortWithinPartitions(desc("line_no")),
    ):
        assert collect_sorted_rows(
            clean_rows(valid_rows(input_df)), "line_no", "city"
        ) == [(2, None)]


def test_deduplicates_per_file_unless_scope_is_widened(spark, both_paths):
    valid_df = valid_rows(
        orders(
            spark,
            make_order(),
            make_order(source_file="b.csv"),
            make_order(quantity="0"),
        )
    )
    clean_df, duplicates_df = split_duplicates(valid_df)
    assert (
        collect_sorted_rows(clean_df, "line_no"),
        collect_sorted_rows(duplicates_df),
    ) == ([(1,), (2,)], [])
    clean_df, duplicates_df = split_duplicates(valid_df, scope=(), order=LINE_ID)
    assert collect_sorted_rows(clean_df, "line_no") == [(1,)]
    assert collect_sorted_rows(duplicates_df, "line_no", "is_clean") == [
        (1, True),
        (2, False),
    ]
