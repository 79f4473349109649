"""Round-trip and corruption tests for the rANS codec and the token store."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ordersieve.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from ordersieve.llm.token_store import read_token_store, write_token_store
from ordersieve.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"


def skewed_ids(count: int) -> tuple[np.ndarray, FrequencyTable]:
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    return ids, FrequencyTable.from_counts(np.bincount(ids, minlength=70_000))


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 513, 70_001, 2_500_000])
def test_block_round_trips_with_full_and_range_decoding(count):
    ids, table = skewed_ids(count)
    block = encode_block(ids, table)
    assert np.array_equal(decode_block(block, table), ids)
    for start, stop in [(0, 0), (count // 3, count // 2), (count * 9 // 10, count)]:
        assert np.array_equal(decode_block(block, table, start, stop), ids[start:stop])


def test_large_block_size_is_within_five_percent_of_entropy():
    ids, table = skewed_ids(2_000_000)
    probs = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy_bytes = -(probs * np.log2(probs)).sum() * len(ids) / 8
    assert entropy_bytes < len(encode_block(ids, table)) < 1.05 * entropy_bytes


@pytest.mark.parametrize("counts", [[0, 5], [10**15, 1]], ids=["only-id", "rarest-id"])
def test_extreme_frequencies_round_trip(counts):
    table = FrequencyTable.from_counts(np.array(counts))
    ids = np.ones(1000, int)
    assert np.array_equal(decode_block(encode_block(ids, table), table), ids)


def test_encode_rejects_zero_frequency_id():
    with pytest.raises(ValueError, match="no slot"):
        encode_block(np.array([0]), FrequencyTable.from_counts(np.array([0, 5])))


def test_corruption_is_detected_and_isolated_to_one_segment():
    ids, table = skewed_ids(2_500_000)
    # Flip one bit in the encoded words of the first segment.
    corrupted = bytearray(encode_block(ids, table))
    corrupted[200_000] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(corrupted), table)
    assert np.array_equal(
        decode_block(bytes(corrupted), table, 1 << 20), ids[1 << 20 :]
    )


def test_decode_rejects_truncated_block_and_mismatched_table():
    ids, table = skewed_ids(1000)
    block = encode_block(ids, table)
    for payload, decode_table in [
        (block[:-4], table),
        (block[:9], table),
        (block, skewed_ids(9)[1]),
    ]:
        with pytest.raises(CorruptBlockError):
            decode_block(payload, decode_table)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_store_matches_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, large_data_paths, name
):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 40) for n in range(60)),
        generate_text(0, 60_000),
    ]
    rows = [(3 * n - 20, text) for n, text in enumerate(texts)]
    rows = [rows[0], *rows[:9], *rows[8:], (None, "no id")]
    path = f"{tmp_path}/store [1]"
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    docs_df = with_conflicting_columns(documents(spark, rows[::-1])).repartition(3)
    manifest = write_token_store(
        docs_df, path, resolve_tokenizer_path(name), end_id=1, block_tokens=300
    )

    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    offsets = list(accumulate(map(len, ids), initial=0))
    expected = [
        (offsets[n], rows[n][0], len(tokens), tokens) for n, tokens in enumerate(ids)
    ]
    columns = "start", "doc_id", "n_tokens", "ids"
    assert collect_sorted_rows(read_token_store(spark, path), *columns) == expected
    assert manifest["n_tokens"] == offsets[-1]

    range_df = read_token_store(
        spark, path, range(offsets[20] + 1, offsets[40]), as_bytes=True
    )
    assert [
        (start, zlib.crc32(packed))
        for start, packed in collect_sorted_rows(range_df, "start", "ids")
    ] == [(offsets[n], zlib.crc32(np.array(ids[n], "<u4"))) for n in range(20, 40)]


def test_store_rejects_overwrite_and_detects_missing_files(spark, tmp_path):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    write_token_store(
        docs_df, str(tmp_path), resolve_tokenizer_path(WORD_BPE), end_id=70_000
    )
    stored_rows = collect_sorted_rows(read_token_store(spark, str(tmp_path)), "ids")
    assert [ids[-1] for (ids,) in stored_rows] == [70_000] * 2
    with pytest.raises(AnalysisException, match="exists"):
        write_token_store(
            docs_df, str(tmp_path), resolve_tokenizer_path(WORD_BPE), end_id=1
        )
    for part_file in tmp_path.glob("blocks/*.parquet"):
        part_file.unlink()
    with pytest.raises(ValueError, match="0 of its 4 tokens"):
        read_token_store(spark, str(tmp_path))


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE), end_id=1
    )
    assert (
        collect_sorted_rows(read_token_store(spark, str(tmp_path)), "doc_id", "ids")
        == []
    )
