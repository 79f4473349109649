"""Test source mixing against a reference that iteratively redistributes excess budget."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from ordersieve.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from ordersieve.llm.queries import MIX_CONFIG
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_redistributes_excess_budget_from_capped_source(spark):
    rows = [(1, "w " * 10, "a"), (2, "w " * 60, "b"), (3, "w " * 130, "c")]
    plan = plan_mix(documents(spark, rows), **MIX_CONFIG)
    # Splitting 300 words 3:1:2 gives source a 150, but it is capped at 20; the other 280 split 1:2.
    assert collect_sorted_rows(plan, "source", "target") == [
        ("a", 20),
        ("b", pytest.approx(280 / 3)),
        ("c", pytest.approx(560 / 3)),
    ]
    assert_no_python_udfs(plan)


def test_integer_copy_counts_approximate_source_targets(spark, both_paths):
    rng = random.Random(1)
    sources = ["B", "a", "b10", "b2", "", "\uffff", "😀", None]
    doc_sources = rng.choices(sources, [1, 30, 2, 5, 3, 8, 20, 10], k=20_000)
    rows = [
        (n, "w " * rng.randint(0, 9), source) for n, source in enumerate(doc_sources)
    ]
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets = compute_expected_targets(sizes)

    columns = "doc_id", "source", "size", "source_size", "target", "copies"
    plan = collect_sorted_rows(plan_mix(documents(spark, rows), **MIX_CONFIG), *columns)
    for _, source, size, source_size, target, copies in plan:
        assert source_size == sizes[source] and abs(target - targets[source]) < 1e-6
        assert abs(copies - target / source_size) < 1 and copies <= 2
        sampled_sizes[source] += size * copies
    assert sampled_sizes == pytest.approx(targets, rel=0.04)
    repartitioned_plan = plan_mix(
        documents(spark, rows[::-1]).repartition(3), **MIX_CONFIG
    )
    assert collect_sorted_rows(repartitioned_plan, *columns) == plan


def test_mix_replicates_rows_as_planned_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(n, "x" * (1 + n % 3), "abc"[n % 3]) for n in range(60)])
    )
    options = {
        "weights": named_weights({"a": 3, "b": 1}),
        "size": length("text"),
        "scale": 0.75,
    }
    plan = plan_mix(docs, **options).toArrow()
    assert set(collect_sorted_rows(plan, "source", "rate")) == {
        ("a", 3.375),
        ("b", 0.5625),
        ("c", 0),
    }
    assert_conflicting_columns_preserved(plan, "size")
    mixed = mix_sources(docs, **options).toArrow()
    expected = [
        (n,)
        for n, copies in collect_sorted_rows(plan, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert (collect_sorted_rows(mixed, "doc_id"), mixed.column_names) == (
        expected,
        docs.columns,
    )
    assert_conflicting_columns_preserved(mixed)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, "", "empty"),
        (None, "w " * 300_000),
        (3, "w"),
        (3, "w"),
    ]
    plan = plan_mix(documents(spark, rows), cyclic_weights([1]), scale=9, max_repeats=3)
    assert collect_sorted_rows(
        plan, "doc_id", "size", "source_size", "target", "copies"
    ) == [
        (None, 300_000, 300_002, 900_006, 3),
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 1, 300_002, 900_006, 3),
        (3, 1, 300_002, 900_006, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(mix_sources(documents(spark, []), **MIX_CONFIG), "doc_id")
        == []
    )


@pytest.mark.parametrize("weights", [[], [-1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        cyclic_weights(weights)
