"""Test language identification on synthetic languages."""

import numpy as np
import pytest

from ordersieve.llm.language import (
    sum_trigram_vectors,
    fit_language_model,
    identify_languages,
    letter_vectors,
    extract_trigrams,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# The first two languages share an alphabet and differ only in letter order.
SYLLABLES = {
    "fwd": "ta ke ri mo su",
    "rev": "at ek ir om us",
    "cyr": "жа ко ли ду",
    "han": "山 川 木 人",
}


def corpus(seeds: range, num_words: int) -> list[tuple]:
    texts = [
        (generate_text(n, num_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in seeds
    ]
    return [(n, text, None, lang) for n, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, None, "fwd"),
        (1, "123", None, "digits"),
        (2, "zzz", None, None),
    ]
    return fit_language_model(documents(spark, corpus(range(10), 100) + invalid_rows))


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    def rotate_vector(letter: str, shift: int) -> np.ndarray:
        packed_bits = letter_vectors(np.array([ord(letter)], np.uint64), 512)
        return np.roll(
            1 - 2 * np.unpackbits(packed_bits.view(np.uint8)).astype(int), 64 * shift
        )

    normalized = f" ab ab é {generate_text(1, 80)} "
    trigrams = zip(normalized, normalized[1:], normalized[2:], strict=False)
    expected = sum(
        rotate_vector(a, 2) * rotate_vector(b, 1) * rotate_vector(c, 0)
        for a, b, c in trigrams
    )
    assert np.array_equal(
        sum_trigram_vectors(
            extract_trigrams(f"AB, ab 12\nÉ {generate_text(1, 80)}."), 512
        ),
        expected,
    )


def test_distinct_trigram_vectors_are_nearly_orthogonal():
    trigrams = np.unique(extract_trigrams(generate_text(1, 300)))
    vectors = np.array(
        [sum_trigram_vectors(trigrams[i : i + 1], 2048) for i in range(len(trigrams))]
    )
    assert np.abs(np.triu(vectors @ vectors.T / 2048, 1)).max() < 0.12


def test_identifies_language_of_unseen_short_texts(spark, model):
    predictions = identify_languages(
        documents(spark, corpus(range(100, 150), 8)), model
    )
    rows = collect_sorted_rows(predictions, "lang", "lang_pred", "score")
    assert model.languages == sorted(SYLLABLES)
    assert all(
        lang == lang_pred and 0.2 < score <= 1 for lang, lang_pred, score in rows
    )


def test_handles_edge_case_rows(spark, model):
    mixed_text = f"{generate_text(1, 50_000, SYLLABLES['fwd'])} {generate_text(1, 150_000, SYLLABLES['cyr'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? ½"),
        (None, "山川"),
        (None, "山川"),
        (5, mixed_text),
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).toArrow()
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == [
        (None, "han"),
        (None, "han"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (5, "cyr"),
    ]
    for lang, score in collect_sorted_rows(predictions, "lang_pred", "score"):
        assert (score == 0) == (lang == "und")
    assert_conflicting_columns_preserved(predictions, "score")


def test_breaks_ties_by_language_sort_order(spark):
    docs = documents(
        spark, [(1, "same words", None, "b"), (2, "same words", None, "a")]
    )
    predictions = identify_languages(docs, fit_language_model(docs))
    assert (
        collect_sorted_rows(predictions, "lang_pred", "score")
        == [("a", pytest.approx(1))] * 2
    )


def test_handles_empty_training_data_and_empty_input(spark):
    empty_df = documents(spark, [])
    empty_model = fit_language_model(empty_df)
    assert (
        collect_sorted_rows(identify_languages(empty_df, empty_model), "lang_pred")
        == []
    )
    predictions = identify_languages(documents(spark, [(1, "words")]), empty_model)
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [("und", 0)]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="More than 3"):
        fit_language_model(documents(spark, corpus(range(1), 5)), max_languages=3)
