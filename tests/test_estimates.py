"""Test approximate aggregates and samples against error bounds, as they have no exact result."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import rand

from ordersieve.operators.estimates import AMOUNT_FIELDS, QUANTILES
from ordersieve.operators.profiling import sample_for_audit
from ordersieve.plans import quality, reports
from ordersieve.plans.shared_sql import ORDERS_CTES
from ordersieve.schema import BUSINESS_KEY, LINE_ID, ORDER_FIELDS
from tests.support import make_order, orders, collect_sorted_rows, run_sql


@pytest.fixture(params=["generated", "odd", "empty"])
def data_dir(request, test_data, odd_dir, empty_dir, large_data_paths) -> str:
    data_dirs = {
        "generated": str(test_data / "sf0.01"),
        "odd": odd_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def read_order_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the raw ``order_rows`` table or the typed ``valid`` CTE with DuckDB."""
    return run_sql(
        data_dir, f"WITH {ORDERS_CTES} SELECT * FROM {table_name}"
    ).to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list, all=[])
    for row in read_order_rows(data_dir, "valid"):
        rows_by_period["all"].append(row)
        rows_by_period[f"{row['arrived_at']:%Y-%m}"].append(row)

    actual = collect_sorted_rows(reports.approx_distinct_keys(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (name, len(rows)) for name, rows in rows_by_period.items()
    )
    for period, _, *estimates in actual:
        key_fields = BUSINESS_KEY, ["order_id"], ["customer_id"], ["product_id"]
        for fields, estimate in zip(key_fields, estimates, strict=True):
            exact = len(
                {
                    tuple(row[field] for field in fields)
                    for row in rows_by_period[period]
                }
            )
            assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_order_rows(data_dir, "valid"):
        for field in AMOUNT_FIELDS:
            if row[field] is not None and math.isfinite(row[field]):
                groups[row["category"] or "unknown", field].append(row[field])

    actual = collect_sorted_rows(reports.approx_amount_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for category, field, count, *estimates in actual:
        values = sorted(groups[category, field])
        tolerance = 0.005 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_all_hot_keys_are_detected_with_counts_within_tolerance(spark, data_dir):
    rows = read_order_rows(data_dir, "order_rows")
    exact_counts = Counter(("source_file", row["source_file"]) for row in rows)
    for field in ("order_id", "customer_id", "product_id"):
        exact_counts.update(
            (field, text) for row in rows if (text := (row[field] or "").strip(" "))
        )

    actual = collect_sorted_rows(reports.approx_hot_keys(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key in exact_counts if exact_counts[key] >= 0.01 * len(rows)
    }
    for field, value, estimate, total in actual:
        assert total == len(rows)
        assert exact_counts[field, value] >= 0.005 * total
        assert abs(estimate - exact_counts[field, value]) <= 0.002 * total


def test_audit_samples_up_to_five_unmodified_rows_per_stratum(spark, data_dir):
    valid_line_ids = {
        (row["source_file"], row["line_no"])
        for row in read_order_rows(data_dir, "valid")
    }
    strata = defaultdict(dict)
    for row in read_order_rows(data_dir, "order_rows"):
        validity = (
            "valid"
            if (row["source_file"], row["line_no"]) in valid_line_ids
            else "invalid"
        )
        strata[row["source_file"], validity][row["line_no"]] = [
            row[f] for f in ORDER_FIELDS
        ]

    actual = collect_sorted_rows(quality.audit_sample(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (*stratum, sample_rank, len(lines))
        for stratum, lines in strata.items()
        for sample_rank in range(1, min(5, len(lines)) + 1)
    )
    for source_file, validity, _, _, line_no, *fields in actual:
        assert strata[source_file, validity].pop(line_no) == fields


def test_audit_sample_is_uniform_and_deterministic_per_seed(spark):
    rows = [
        make_order(source_file=f"{n}.csv", line_no=line)
        for n in range(400)
        for line in range(10)
    ]
    raw_df = orders(spark, *rows)
    sample = collect_sorted_rows(sample_for_audit(raw_df, seed=1), *LINE_ID)
    assert (
        collect_sorted_rows(sample_for_audit(raw_df.orderBy(rand(0)), seed=1), *LINE_ID)
        == sample
    )
    assert collect_sorted_rows(sample_for_audit(raw_df, seed=2), *LINE_ID) != sample
    # Each line is sampled from half of the 400 files on average, with a standard deviation of 10.
    sample_counts = Counter(line_no for _, line_no in sample)
    assert all(160 < sample_counts[line_no] < 240 for line_no in range(10))
