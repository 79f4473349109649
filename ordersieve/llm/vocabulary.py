"""Load tokenizers in the ``tokenizers`` JSON format and use them to encode batches of text."""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ordersieve.llm.arrays import Ragged

EncodeFunction = Callable[[str], list[int]]

# A simple word is a sequence of these letters, optionally followed by this punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = "!#$%&*,.:;?"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer JSON, whose size scales with the vocabulary, not the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize ``text`` and split it into the pre-tokens that the model encodes independently."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text] if text else []
    return [
        pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


def make_batch_encoder(
    tokenizer: Tokenizer, encode_text: EncodeFunction, encode_pre_token: EncodeFunction
) -> Callable[[pa.Array], Ragged]:
    """Build a batch encoder that works per word if that gives the same ids, otherwise per text."""
    normalization_map = {
        ord(letter): "".join(pre_tokenize(tokenizer, letter)) for letter in _LETTERS
    }
    if not _supports_word_encoding(tokenizer, normalization_map):
        return lambda texts: Ragged.of_lists(
            list(map(encode_text, texts.to_pylist())), np.int32
        )

    def encode_word(word: str) -> list[int]:
        # Fast path: letter-only words can skip the normalizer and pre-tokenizer, which are slower
        # than the merges.
        if word and not word.strip(_LETTERS):
            return encode_pre_token(word.translate(normalization_map))
        return encode_text(word)

    return CachingWordEncoder(encode_word)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    """Return a ``tokenizers``-backed encoder that adds no special tokens, cached per worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    return make_batch_encoder(
        tokenizer,
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        lambda pre_token: [token.id for token in model.tokenize(pre_token)],
    )


class CachingWordEncoder:
    """Batch encoder with a word-level cache, for tokenizers that ignore whitespace and case.

    For these tokenizers, a text's ids are the concatenation of its words' ids, and "Word," encodes
    as "word" followed by ",". When the cache exceeds ``capacity`` entries, the least recently used
    half is evicted.
    """

    def __init__(self, encode: EncodeFunction, capacity: int = 1_000_000):
        self._encode = encode
        self._capacity = capacity
        self._known = pa.schema(
            {"piece": pa.string(), "ids": pa.binary()}
        ).empty_table()
        self._last_used = np.zeros(0, np.int64)
        self._batches = 0

    def __call__(self, texts: pa.Array) -> Ragged:
        ids = self._encode_batch(texts)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain ~100 MB.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode_batch(self, texts: pa.Array) -> Ragged:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        stripped_words = pc.ascii_rtrim(words, _PUNCTUATION)
        is_simple_word = pc.equal(pc.utf8_ltrim(stripped_words, _LETTERS), "")
        prefixes = pc.if_else(is_simple_word, pc.utf8_lower(stripped_words), words)
        suffixes = pc.if_else(is_simple_word, pc.utf8_ltrim(words, _LETTERS), "")

        pieces = pa.concat_arrays([prefixes, suffixes]).dictionary_encode()
        piece_ids = self._look_up(pieces.dictionary).take(pieces.indices)
        word_ids = pc.binary_join_element_wise(
            piece_ids[: len(words)], piece_ids[len(words) :], b""
        )
        ids = Ragged.of_bytes(word_ids.take(dict_encoded.indices), np.int32)
        return Ragged(ids.values, ids.offsets[word_lists.offsets.to_numpy()])

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``pieces`` as bytes, encoding any cache misses."""
        while (
            len(self._known) > self._capacity
            or self._known.nbytes > 64 * self._capacity
        ):
            most_recent = np.argsort(-self._last_used, kind="stable")[
                : len(self._known) // 2
            ]
            self._known, self._last_used = (
                self._known.take(most_recent),
                self._last_used[most_recent],
            )

        # Build the hash table from the batch's pieces, which is cheaper than from the whole cache.
        batch_indices = (
            pc.index_in(self._known["piece"], pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = Ragged.of_lists(list(map(self._encode, misses.to_pylist())), np.int32)
        new_entries = pa.table({"piece": misses, "ids": ids.to_arrow_bytes()})
        self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()

        self._batches += 1
        self._last_used = np.pad(self._last_used, (0, len(misses)))
        self._last_used[cache_indices] = self._batches
        return self._known["ids"].take(cache_indices).combine_chunks()


def _supports_word_encoding(
    tokenizer: Tokenizer, normalization_map: dict[int, str]
) -> bool:
    """Probe whether the tokenizer drops whitespace, ignores case and splits off punctuation."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        token.split() != [token] or not token.strip(_LETTERS + _PUNCTUATION)
        for token in added_tokens
    ):
        return False

    def splits_into(text: str, *parts: str) -> bool:
        expected = [
            pre_token for part in parts for pre_token in pre_tokenize(tokenizer, part)
        ]
        return pre_tokenize(tokenizer, text) == expected

    words = ["a", "b", "1", "2", ".", ",", "'s", "c"]
    return (
        pre_tokenize(tokenizer, _LETTERS)
        == [_LETTERS.lower().translate(normalization_map)]
        and all(
            splits_into(f"a{punct}", "a", punct)
            for punct in [*_PUNCTUATION, _PUNCTUATION]
        )
        and all(
            splits_into(sep + sep.join(words) + sep, *words)
            for sep in [*" \t\n\v\f\r", "  "]
        )
    )
