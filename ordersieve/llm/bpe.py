"""Byte-pair encoding (BPE) using a contiguous array of merge ranks, and the matching decoder.

A word is represented as a list of token ids plus a parallel list with the merge rank of each
adjacent pair. Each step scans for the lowest rank, merges that pair and updates the two adjacent
ranks. For words of typical length this is faster than more complex data structures.

Only normalisation and pre-tokenization are delegated to the ``tokenizers`` library, because they
depend on the version of its Unicode tables. The merges are never passed to it.
"""

import heapq
import json
import re
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from tokenizers import Tokenizer

from ordersieve.llm.arrays import Ragged
from ordersieve.llm.corpus import pack, unpack_row, text_or_empty
from ordersieve.llm.vocabulary import (
    make_batch_encoder,
    pre_tokenize,
    broadcast_tokenizer,
)
from ordersieve.llm.workers import configure_workers

# Repeated linear scans are quadratic, so longer pre-tokens use a heap to find the lowest rank.
_MAX_LINEAR_SCAN_LENGTH = 256

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize the full text into ``ids`` and, if ``decode`` is set, add the ``decoded`` text.

    The ids match those of the ``tokenizers`` library without truncation, padding or added special
    tokens; a special token that appears literally in a text maps to its id. A null or empty text
    has no ids and decodes to an empty string. Rows are encoded independently, including duplicates,
    and only ``text`` is read, so nulls in other columns pass through. Existing columns with the
    output names are overwritten, and empty input gives empty output.
    """
    definition = _broadcast_definition(docs, tokenizer_path)
    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    field_names = ["ids", "decoded"] if decode else ["ids"]

    @arrow_udf(schema)
    def encode_udf(texts: pa.Array) -> pa.Array:
        codec = _get_codec(definition.value)
        ids = codec.encode(texts)
        columns = [ids.to_arrow(), codec.decode(ids)] if decode else [ids.to_arrow()]
        return pa.StructArray.from_arrays(columns, field_names)

    encoded_df = pack(docs, tokens=encode_udf(text_or_empty()))
    return unpack_row(encoded_df, **{name: col("tokens")[name] for name in field_names})


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` column, keeping special tokens.

    As in ``tokenizers``, tokens are joined with spaces if the tokenizer has no decoder. Null and
    unknown ids are skipped, and a null array decodes to an empty string.
    """
    definition = _broadcast_definition(encoded_df, tokenizer_path)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        return _get_codec(definition.value).decode(
            Ragged.of_lengths(flat_ids, ids.value_lengths())
        )

    return encoded_df.withColumn("decoded", decode_udf(coalesce("ids", array())))


class MergeTable:
    """BPE merge rules: token id pairs in rank order, and the id each pair merges into."""

    def __init__(self, pairs: list[tuple[int, int]], merged_ids: list[int]):
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._results = merged_ids
        self._never = len(merged_ids)

    def apply(self, ids: list[int]) -> list[int]:
        """Apply merges until none match, lowest rank first and leftmost first on ties."""
        return (
            self.by_scan(ids)
            if len(ids) <= _MAX_LINEAR_SCAN_LENGTH
            else self.by_heap(ids)
        )

    def by_scan(self, ids: list[int]) -> list[int]:
        get_rank = self._ranks.get
        no_merge_rank = self._never
        ids = list(ids)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != no_merge_rank:
            i = ranks.index(min_rank)
            ids[i] = self._results[min_rank]
            del ids[i + 1], ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank((ids[i - 1], ids[i]), no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank((ids[i], ids[i + 1]), no_merge_rank)
        return ids

    def by_heap(self, ids: list[int]) -> list[int]:
        # None is the sentinel at both ends and the tombstone for tokens merged into their left one.
        nodes = [None, *ids, None]
        prev_idx = list(range(-1, len(nodes)))
        next_idx = list(range(1, len(nodes) + 1))

        def get_rank(pos: int) -> int | None:
            return self._ranks.get((nodes[pos], nodes[next_idx[pos]]))

        heap = [
            (rank, i) for i in range(1, len(ids)) if (rank := get_rank(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            min_rank, i = heapq.heappop(heap)
            if get_rank(i) != min_rank:
                continue
            nodes[i], nodes[next_idx[i]] = self._results[min_rank], None
            next_idx[i] = next_idx[next_idx[i]]
            prev_idx[next_idx[i]] = i
            for pos in (prev_idx[i], i):
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))
        return [token_id for token_id in nodes if token_id is not None]


class BpeCodec:
    """Batch encoder and decoder for one tokenizer definition. Rejects unsupported features."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _check_supported(spec)
        model = spec["model"]
        self._vocabulary = vocabulary = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            [(vocabulary[left], vocabulary[right]) for left, right in pairs],
            [vocabulary[left + right] for left, right in pairs],
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_regex or '(?!)'})")

        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._splitter = Tokenizer.from_str(json.dumps({**spec, "model": empty_model}))
        self.encode = make_batch_encoder(
            self._splitter, self._encode_text, self._encode_pre_token
        )

        self._decodes_bytes = spec["decoder"] is not None
        self._spellings = self._spell_tokens()

    def decode(self, ids: Ragged) -> pa.StringArray:
        is_known = (ids.values >= 0) & (ids.values < len(self._spellings))
        if not is_known.all():
            ids = ids.where(is_known)
        offsets = pa.array(ids.offsets, pa.int32())
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids.values))
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
            else:
                for pre_token in pre_tokenize(self._splitter, segment):
                    ids += self._encode_pre_token(pre_token)
        return ids

    def _encode_pre_token(self, pre_token: str) -> list[int]:
        char_ids = map(
            self._vocabulary.get, [*pre_token[:-1], pre_token[-1] + self._word_end]
        )
        return self.merges.apply(
            [char_id for char_id in char_ids if char_id is not None]
        )

    def _spell_tokens(self) -> pa.BinaryArray:
        char_to_byte = _byte_alphabet()
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._decodes_bytes
                else token.encode()
            )
            for token, token_id in self._vocabulary.items()
            if token not in self._added
        }
        id_to_bytes.update(
            {token_id: token.encode() for token, token_id in self._added.items()}
        )
        return pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> BpeCodec:
    """Return a codec cached per worker, so that its word cache is reused across tasks."""
    return BpeCodec(definition)


def _broadcast_definition(df: DataFrame, tokenizer_path: str):
    configure_workers(df.sparkSession)
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    _check_supported(json.loads(definition.value))
    return definition


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in spec["added_tokens"])
    ]
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"a {model['type']} model")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"The tokenizer needs what is not supported: {', '.join(unsupported)}"
        )


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes: visible Latin-1 as is, the rest starting at U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return visible | {chr(0x100 + index): byte for index, byte in enumerate(remapped)}
