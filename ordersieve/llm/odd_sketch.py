"""MinHash signatures of text shingles, with LSH band keys and odd sketches derived from them.

Based on Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches", 2014. Each MinHash sample flips one bit in a bitmap. XORing two bitmaps cancels the
samples they share, so the remaining set bits estimate how many samples differ. For similar texts,
the 64-byte sketch is almost as accurate as the full 1 KB signature.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordersieve.llm.arrays import Ragged, splitmix64, rolling_hashes, word_hashes

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

# At Jaccard similarity 0.8, two texts share no band with probability (1 - 0.8**6)**42 = 3e-6.
NUM_BANDS = 42
_SAMPLES_PER_BAND = 6

# At Jaccard similarity 0.8, the probability of underestimating by this margin is below 1e-6.
ESTIMATE_MARGIN = 0.18

_SALTS = splitmix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))
_MULTIPLIERS = (_SALTS >> 32).astype(np.uint32) | 1


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing."""
    shingles = rolling_hashes(
        word_hashes(pc.ascii_lower(texts)), shingle_words, whole_if_shorter=True
    )
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)


def minhash_samples(shingles: Ragged) -> np.ndarray:
    """Return one MinHash signature per set, hashing each permutation's minimum with its own salt."""
    elements = (shingles.values >> 32).astype(np.uint32) | 1
    non_empty = shingles.lengths > 0
    starts = shingles.offsets[:-1][non_empty]
    min_hashes = np.zeros((len(non_empty), NUM_PERMUTATIONS), np.uint64)
    permuted = np.empty_like(elements)
    for i, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(elements, multiplier, out=permuted)
        min_hashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
    return splitmix64(min_hashes + _SALTS)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """Return one row of LSH band keys per set; keys differ across bands because the samples do."""
    bands = samples[:, : NUM_BANDS * _SAMPLES_PER_BAND].reshape(
        -1, NUM_BANDS, _SAMPLES_PER_BAND
    )
    return bands.sum(axis=2).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return one bitmap per set as 64-bit words; a bit is 1 if an odd number of samples hash to it."""
    bit_indices = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    )
    return np.packbits(parities).view(np.int64).reshape(-1, SKETCH_BITS // 64)


def estimate_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the pairwise Jaccard similarity between the ``left`` and ``right`` sketches."""
    hamming_distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, right.T, strict=True):
        hamming_distances += np.bitwise_count(
            (left_words[:, None] ^ right_words).view(np.uint64)
        )
    parity_bias = np.maximum(1 - 2 * np.arange(SKETCH_BITS + 1) / SKETCH_BITS, 1e-9)
    return np.maximum(
        1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0
    )[hamming_distances]
