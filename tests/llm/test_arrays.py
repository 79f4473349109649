"""Test vectorized text hashing against pure Python reference implementations."""

import re
import string

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersieve.llm.arrays import rolling_hashes, word_hashes
from tests.llm.support import split_words

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(st.text("ab \n\té😀\x00!,\u00a0", max_size=40), max_size=6)


def assert_no_hash_collisions(hashes, expected: list[list]) -> None:
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    items = [item for row in expected for item in row]
    pairs = set(zip(hashes.values.tolist(), items, strict=True))
    assert len(pairs) == len(set(items)) == len(set(hashes.values.tolist()))


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_hashes_match_only_for_equal_words(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert_no_hash_collisions(
        word_hashes(sliced), [split_words(text) for text in texts]
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_hashes_can_split_punctuation(texts):
    punct = re.escape(string.punctuation)
    expected = [re.findall(rf"[{punct}]+|[^ \n\t{punct}]+", text) for text in texts]
    assert_no_hash_collisions(word_hashes(pa.array(texts, pa.string()), True), expected)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_rolling_hashes_do_not_cross_text_boundaries(texts, width, include_short_texts):
    def build_windows(words: list[str]) -> list[tuple]:
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        return windows or [tuple(words)] * (include_short_texts and bool(words))

    hashes = rolling_hashes(
        word_hashes(pa.array(texts, pa.string())), width, include_short_texts
    )
    assert_no_hash_collisions(
        hashes, [build_windows(split_words(text)) for text in texts]
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = ["x" * n + "y" + "x" * (40 - n) for n in range(41)]
    words += ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    assert_no_hash_collisions(word_hashes(pa.array([" ".join(words)])), [words])
