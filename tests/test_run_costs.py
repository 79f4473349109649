"""Check that work shared by a run's outputs is computed only once, using synthetic orders."""

from pathlib import Path

import pytest
from ordersieve.operators.dedup import split_duplicates
from ordersieve.operators.validation import valid_rows
from tests.support import make_order, orders, get_physical_plan, collect_sorted_rows


def test_split_duplicates_outputs_do_not_reshuffle_on_large_data(
    spark, large_data_paths
):
    valid_df = valid_rows(
        orders(spark, *[make_order(order_id=order_id) for order_id in "aab"])
    )
    clean_df, duplicates_df = split_duplicates(valid_df)
    assert collect_sorted_rows(clean_df, "order_id") == [("a",), ("b",)]
    assert collect_sorted_rows(duplicates_df, "order_id", "is_clean") == [
        ("a", False),
        ("a", True),
    ]
    assert not any(
        "hashpartitioning" in get_physical_plan(df) for df in (clean_df, duplicates_df)
    )
