"""Language identification using hyperdimensional trigram profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016. Each letter
has a fixed random vector of +1 and -1. A trigram's vector is the element-wise product of its letter
vectors, each rotated by its position. A text's profile is the sum over its trigrams, and a
language's prototype is the sum over its texts. Vectors are bit-packed, so the product is an XOR,
and they are derived from a hash of the code point, so any script works without a fixed alphabet.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from ordersieve.llm.arrays import splitmix64
from ordersieve.llm.corpus import pack, unpack_row, text_or_empty
from ordersieve.llm.workers import configure_workers
from ordersieve.operators.frames import distinct_values

UNDETERMINED = "und"

_SEPARATOR_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21

# Number of trigram vectors unpacked at a time, small enough to fit in the CPU cache.
_VECTOR_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their prototype vectors, one L2-normalised row per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_model(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguageModel:
    """Fit a prototype vector for each ``lang`` from all of its texts.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows count each time. Raises
    ValueError for more than ``max_languages`` languages, since every task holds the whole model.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")
    configure_workers(docs.sparkSession)
    labelled_df = docs.select(col("lang").cast("string").alias("lang"), "text").dropna()
    languages = distinct_values(docs.select("lang").dropna(), "lang", max_languages)
    lang_to_row = {str(language): row for row, language in enumerate(languages)}

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            trigrams_by_row = defaultdict(list)
            for language, text in zip(
                *(c.to_pylist() for c in batch.columns), strict=True
            ):
                trigrams_by_row[lang_to_row[language]].append(extract_trigrams(text))
            for row, trigram_arrays in trigrams_by_row.items():
                sums[row] += sum_trigram_vectors(
                    np.concatenate(trigram_arrays), dimensions
                )
        for row, values in sums.items():
            flat_indices = row * dimensions + np.arange(dimensions)
            yield pa.record_batch({"cell": flat_indices, "value": values})

    partial_sums_df = labelled_df.mapInArrow(
        aggregate_partition, "cell long, value long"
    )
    cell_totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = np.zeros((len(languages), dimensions))
    sums.flat[cell_totals["cell"].to_numpy()] = cell_totals["value"].to_numpy()
    fitted_languages = [
        language for language, row in lang_to_row.items() if sums[row].any()
    ]
    sums = sums[[lang_to_row[language] for language in fitted_languages]]
    return LanguageModel(
        fitted_languages, sums / np.linalg.norm(sums, axis=1, keepdims=True)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the nearest prototype's language as ``lang_pred`` and its cosine similarity as ``score``.

    Only ``text`` is read, without truncation, so duplicate rows get the same prediction and nulls
    in other columns pass through. Negative similarities are clipped to 0, and ties go to the
    language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model has no languages. Existing columns with the output names are overwritten,
    and empty input gives empty output.
    """
    configure_workers(docs.sparkSession)

    @arrow_udf("language string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        predictions = [_nearest_language(text, model) for text in texts.to_pylist()]
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
        )

    predictions_df = pack(docs, guess=predict_udf(text_or_empty()))
    return unpack_row(
        predictions_df, lang_pred=col("guess.language"), score=col("guess.score")
    )


def extract_trigrams(text: str) -> np.ndarray:
    """Return lowercase trigrams packed into integers; each run of non-letters is one separator."""
    letters = _letter_table()[np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")]
    is_letter = letters != _SEPARATOR_CODE_POINT
    letters = letters[is_letter | np.append(True, is_letter[:-1])].astype(np.uint64)
    return (
        letters[:-2] << _CODE_POINT_BITS | letters[1:-1]
    ) << _CODE_POINT_BITS | letters[2:]


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a row of pseudorandom 64-bit words per letter, where a set bit represents -1."""
    word_indices = np.arange(dimensions // 64, dtype=np.uint64)
    return splitmix64(splitmix64(code_points)[:, None] + word_indices)


def sum_trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the exact integer sum of the trigrams' vectors."""
    unique_trigrams, counts = np.unique(trigrams, return_counts=True)
    shifts = np.arange(3, dtype=np.uint64)[:, None] * _CODE_POINT_BITS
    alphabet, letter_indices = np.unique(
        unique_trigrams >> shifts & 2**_CODE_POINT_BITS - 1, return_inverse=True
    )
    vectors = letter_vectors(alphabet, dimensions)
    last, middle, first = letter_indices.reshape(3, -1)
    trigram_vectors = (
        np.roll(vectors, 2, axis=1)[first]
        ^ np.roll(vectors, 1, axis=1)[middle]
        ^ vectors[last]
    )

    weights = counts.astype(np.float32 if len(trigrams) < 2**24 else np.float64)
    negative_counts = np.zeros(dimensions, weights.dtype)
    for start in range(0, len(trigram_vectors), _VECTOR_BATCH_SIZE):
        bits = np.unpackbits(
            trigram_vectors[start : start + _VECTOR_BATCH_SIZE].view(np.uint8), axis=1
        )
        negative_counts += weights[start : start + _VECTOR_BATCH_SIZE] @ bits.astype(
            weights.dtype
        )
    return len(trigrams) - 2 * negative_counts.astype(np.int64)


def _nearest_language(text: str, model: LanguageModel) -> tuple[str, float]:
    trigrams = extract_trigrams(text)
    if not len(trigrams) or not model.languages:
        return UNDETERMINED, 0.0
    profile = sum_trigram_vectors(trigrams, model.prototypes.shape[1]).astype(
        np.float64
    )
    similarities = model.prototypes @ profile / np.linalg.norm(profile)
    best_index = int(similarities.argmax())
    return model.languages[best_index], min(
        max(float(similarities[best_index]), 0.0), 1.0
    )


@cache
def _letter_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if c.isalpha() else _SEPARATOR_CODE_POINT
            for c in characters
        ),
        np.uint32,
    )
