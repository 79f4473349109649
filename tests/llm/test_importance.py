"""Test importance resampling on synthetic text and low-quality variants of it."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordersieve.llm.importance import (
    ImportanceModel,
    fit_importance_model,
    hashed_ngrams,
    resample,
    add_importance_weights,
)
from ordersieve.llm.queries import fit_importance_from_labels
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(120)]
PUNCTUATION_HEAVY_DOCS = [
    (200 + n, generate_text(-n, 150).replace(" ", "!! ")) for n in range(10)
]
REPETITIVE_DOCS = [
    (300 + n, " ".join(sorted(generate_text(-n, 10).split() * 15))) for n in range(10)
]
CORPUS = CLEAN_DOCS + PUNCTUATION_HEAVY_DOCS + REPETITIVE_DOCS


@pytest.fixture(scope="module")
def model(spark):
    return fit_importance_model(
        documents(spark, CLEAN_DOCS[:60]), documents(spark, CORPUS), buckets=4096
    )


def test_log_weight_equals_target_to_raw_log_likelihood_ratio(spark, model):
    buckets = [
        row.tolist()
        for row in hashed_ngrams(pa.array(dict(CORPUS).values()), 4096).rows()
    ]
    target, raw = (
        Counter(b for row in rows for b in row) for rows in (buckets[:60], buckets)
    )
    smoothing = 10 * 4096 / (target.total() + 10 * 4096)

    def log_likelihood(row: list[int], counts: Counter) -> float:
        count_weight = (1 - smoothing) / counts.total()
        return sum(math.log(count_weight * counts[b] + smoothing / 4096) for b in row)

    expected = [
        log_likelihood(row, target) - log_likelihood(row, raw) for row in buckets
    ]
    actual = collect_sorted_rows(
        add_importance_weights(documents(spark, CORPUS), model), "doc_id", "log_weight"
    )
    assert [weight for _, weight in actual] == pytest.approx(expected, abs=1e-4)


def test_hashes_one_case_insensitive_unigram_and_bigram_per_token():
    first, empty, second = hashed_ngrams(
        pa.array(["Één, twee", "", "één , TWEE"]), 1 << 16
    ).rows()
    assert (
        len(set(first)) == 6 and len(empty) == 0 and first.tolist() == second.tolist()
    )


def test_filter_keeps_unseen_clean_text_and_rejects_low_quality_text(spark, model):
    resampled = resample(documents(spark, CORPUS), model)
    assert collect_sorted_rows(resampled.where("kept"), "doc_id", "text") == CLEAN_DOCS


def test_target_excludes_high_quality_toxic_documents(spark):
    docs = documents(spark, CORPUS)
    rows = [(0, 1, 0), (1, 1, None), (2, 1, 1), (3, None, 0), (200, 0, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    expected = fit_importance_model(documents(spark, CLEAN_DOCS[:2]), docs)
    assert np.array_equal(
        fit_importance_from_labels(docs, labels).log_ratios, expected.log_ratios
    )


def test_selects_top_k_gumbel_keys_regardless_of_partitioning(spark, model):
    docs = documents(spark, CORPUS)
    resampled = collect_sorted_rows(
        resample(docs, model, k=25), "gumbel_key", "kept", "doc_id"
    )
    assert [kept for _, kept, _ in resampled] == [False] * 115 + [True] * 25
    repartitioned = resample(docs.repartition(3), model, k=25)
    assert (
        collect_sorted_rows(repartitioned, "gumbel_key", "kept", "doc_id") == resampled
    )


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.zeros(4096)
    log_ratios[hashed_ngrams(pa.array(["heavy"]), 4096).values[0]] = math.log(3)
    docs = documents(spark, [(n, ["light", "heavy"][n % 2]) for n in range(40_000)])
    sampled = resample(
        docs, ImportanceModel(log_ratios), k=1000, per_ngrams=None
    ).where("kept")
    assert dict(collect_sorted_rows(sampled.groupBy("text").count()))[
        "heavy"
    ] == pytest.approx(750, abs=45)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, CLEAN_DOCS[0][1]),
        (5, generate_text(5, 200_000)),
    ]
    resampled = resample(
        with_conflicting_columns(documents(spark, rows)), model, k=99
    ).toArrow()
    assert collect_sorted_rows(resampled, "doc_id", "n_ngrams", "kept") == [
        (None, 300, True),
        (1, 0, False),
        (2, 0, False),
        (3, 0, False),
        (5, 400_000, True),
    ]
    assert_conflicting_columns_preserved(resampled, "kept")


def test_duplicate_rows_tie_and_are_selected_together(spark, model):
    resampled = resample(
        documents(spark, [CLEAN_DOCS[0], CLEAN_DOCS[0], PUNCTUATION_HEAVY_DOCS[0]]),
        model,
        k=1,
    )
    assert collect_sorted_rows(resampled, "doc_id", "kept") == [
        (0, True),
        (0, True),
        (200, False),
    ]


def test_empty_target_keeps_all_rows_and_empty_input_returns_none(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, CORPUS)
    assert resample(docs, fit_importance_model(empty_df, docs)).where(
        "kept"
    ).count() == len(CORPUS)
    assert (
        collect_sorted_rows(
            resample(empty_df, fit_importance_model(empty_df, empty_df)), "kept"
        )
        == []
    )
