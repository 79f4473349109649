"""Test winnowing-based line deduplication against a brute-force sliding window search."""

import random

import pytest

from ordersieve.llm.line_runs import drop_repeated_runs
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_line_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank_indices) - width + 1):
            indices = non_blank_indices[start : start + width]
            content = tuple(lines[index].strip() for index in indices)
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        remaining = [line for index, line in enumerate(lines) if index not in removed]
        result.append((doc_id, "\n".join(remaining), sorted(removed)))
    return result


def test_removes_repeated_line_runs(spark):
    texts = ["a b c d", "x a b c d y", "a b z c d", "e f g h e f g"]
    docs = documents(
        spark, [(n, text.replace(" ", "\n")) for n, text in enumerate(texts)]
    )
    cleaned = drop_repeated_runs(docs)
    assert collect_sorted_rows(cleaned, "doc_id", "text", "n_removed_lines") == [
        (0, "a\nb\nc\nd", 0),
        (1, "x\ny", 4),
        (2, "a\nb\nz\nc\nd", 0),
        (3, "e\nf\ng\nh", 3),
    ]
    assert_no_python_udfs(cleaned)


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_matches_brute_force_on_random_lines(spark, large_data_paths, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "c", "d", "e", "", " \t"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(-40, 40)
    ]
    cleaned = drop_repeated_runs(documents(spark, rows[::-1]), min_lines)
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "removed_lines"
    ) == brute_force_line_dedup(rows, min_lines)


def test_handles_edge_case_rows_and_hot_key(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(50_000)))
    unchanged_rows = [(1, None), (2, ""), (3, run), (3, run), (4, long_text)]
    hot_key_rows = [(n, f"{run}\nown {n}") for n in range(10, 2000)]
    rows = [
        (None, f"{run}\nend"),
        *unchanged_rows,
        (5, f"start\n{long_text}"),
        *hot_key_rows,
    ]
    cleaned = drop_repeated_runs(
        with_conflicting_columns(documents(spark, rows))
    ).toArrow()
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (None, "end"),
        *unchanged_rows,
        (5, "start"),
        *[(n, f"own {n}") for n, _ in hot_key_rows],
    ]
    assert_conflicting_columns_preserved(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(drop_repeated_runs(documents(spark, [])), "removed_lines")
        == []
    )
