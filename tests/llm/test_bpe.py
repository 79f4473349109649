"""Test BPE encoding and decoding against the tokenizers library."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordersieve.llm.bpe import BpeCodec, MergeTable, decode_documents, encode_documents
from ordersieve.llm.vocabulary import (
    CachingWordEncoder,
    library_encoder,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aAÉß'.,!1 \n\u0301", "ing", "'s", "<|endoftext|>"]
)
FRAGMENTS = EDGE_CASE_FRAGMENTS | st.text(max_size=3)


@cache
def loaded(name: str) -> tuple:
    definition = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return (
        Tokenizer.from_str(definition),
        BpeCodec(definition),
        library_encoder(definition),
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    a, b, bb, ab, abb = range(5)
    merges = MergeTable([(b, b), (a, b), (a, bb)], [bb, ab, abb])
    assert merges.by_scan([a, b, b, b, a, b]) == [abb, b, ab]
    assert merges.by_scan([]) == []


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from([64, 68, 72, 77, 81, 83]), max_size=60))
def test_heap_merge_matches_scan_merge(token_ids):
    merges = loaded(WORD_BPE)[1].merges
    assert merges.by_heap(token_ids) == merges.by_scan(token_ids)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@HYPOTHESIS_SETTINGS
@given(texts=st.lists(st.lists(FRAGMENTS, max_size=15).map("".join), max_size=4))
def test_codec_matches_library_on_arbitrary_text(name, texts):
    tokenizer, codec, cached_encoder = loaded(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encode in (codec.encode, cached_encoder):
        ids = encode(pa.array(texts, pa.string()))
        assert ids.to_arrow().to_pylist() == expected
    decoded = [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert codec.decode(ids).to_pylist() == decoded


def test_word_cache_is_used_only_when_tokenizer_ignores_whitespace():
    assert isinstance(loaded(WORD_BPE)[1].encode, CachingWordEncoder)
    assert not isinstance(loaded(BYTE_BPE)[1].encode, CachingWordEncoder)


def test_full_cache_evicts_only_unused_words():
    misses = []
    encoder = CachingWordEncoder(
        lambda word: misses.append(word) or list(word.encode()), capacity=8
    )
    for word in [*"bcdefghijklmnopqrstuvwxyz", "b"]:
        assert (
            bytes(encoder(pa.array([f"A, {word}"])).values.tolist())
            == f"a,{word}".encode()
        )
    assert (misses.count("a"), misses.count("b")) == (1, 2)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_edge_case_rows_match_library(spark, name):
    long_word = generate_text(1, 20_000).replace(" ", "")
    texts = [None, *EDGE_CASE_TEXTS, generate_text(2, 100_000), long_word]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    encoded = encode_documents(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(name),
        True,
    )
    assert get_physical_plan(encoded).count(") ArrowEvalPython") == 1

    tokenizer = loaded(name)[0]
    encoded = encoded.toArrow()
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert collect_sorted_rows(encoded, "doc_id", "text", "ids", "decoded") == [
        (*row, token_ids, tokenizer.decode(token_ids, skip_special_tokens=False))
        for row, token_ids in zip(rows, expected_ids, strict=True)
    ]
    assert_conflicting_columns_preserved(encoded, "ids")


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path(BYTE_BPE)
    encoded = encode_documents(documents(spark, enumerate(EDGE_CASE_TEXTS)), path)
    decoded = collect_sorted_rows(decode_documents(encoded, path), "doc_id", "decoded")
    assert decoded == list(enumerate(EDGE_CASE_TEXTS))


def test_null_and_unknown_ids_are_skipped(spark):
    ids = spark.createDataFrame(
        [(None,), ([],), ([0, None, -5, 10**6, 1],)], "ids array<int>"
    )
    decoded = decode_documents(ids, resolve_tokenizer_path(WORD_BPE))
    assert collect_sorted_rows(decoded, "decoded") == [("",), ("",), ('! "',)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            encode_documents(documents(spark, []), resolve_tokenizer_path(WORD_BPE)),
            "ids",
        )
        == []
    )


def test_unsupported_tokenizer_feature_fails_fast(spark, tmp_path):
    spec = json.loads(
        Path(resolve_tokenizer_path(WORD_BPE)).read_text(encoding="utf-8")
    )
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        encode_documents(documents(spark, []), f"{tmp_path}/other.json")
