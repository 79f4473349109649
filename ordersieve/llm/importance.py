"""Select documents that resemble a target corpus using importance resampling (DSIR).

Based on Xie et al., "Data Selection for Language Models via Importance Resampling", 2023. Two
bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on the target corpus and one on
the raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    try_divide,
    when,
)

from ordersieve.llm.arrays import Ragged, splitmix64, word_hashes
from ordersieve.llm.corpus import pack, deterministic_uniform, unpack_row, text_or_empty
from ordersieve.llm.workers import count_id_frequencies, configure_workers
from ordersieve.operators.ordered import number_rows
from ordersieve.workspace import checkpoint_with_metrics

# Log ratios are summed in fixed point at this resolution, so weights do not depend on batching.
_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray


def fit_importance_model(
    target_df: DataFrame,
    raw_df: DataFrame,
    buckets: int = 1 << 16,
    smoothing: float = 10.0,
) -> ImportanceModel:
    """Fit the model from the n-gram counts of all target and raw documents.

    Both distributions are smoothed with the same proportion of the uniform distribution, equivalent
    to ``smoothing`` target n-grams per bucket. Buckets with too few observations therefore have a
    ratio near 1, as do all buckets if either corpus has no words.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    featurize = partial(hashed_ngrams, buckets=buckets)
    target_counts = count_id_frequencies(
        target_df.select(text_or_empty().alias("text")), featurize, buckets
    )
    raw_counts = count_id_frequencies(
        raw_df.select(text_or_empty().alias("text")), featurize, buckets
    )
    if not raw_counts.any():
        return ImportanceModel(np.zeros(buckets))
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return ImportanceModel(
        np.log((target_counts + smoothing) / (expected_counts + smoothing))
    )


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_ngrams`` and ``log_weight``; the weight is null for texts without words."""
    configure_workers(docs.sparkSession)
    quantized_ratios = np.round(model.log_ratios / _RESOLUTION).astype(np.int64)

    @arrow_udf("n_ngrams long, steps long")
    def sum_log_ratios_udf(texts: pa.Array) -> pa.Array:
        ngrams = hashed_ngrams(texts, len(quantized_ratios))
        sums = Ragged(quantized_ratios[ngrams.values], ngrams.offsets).sums()
        return pa.StructArray.from_arrays([ngrams.lengths, sums], ["n_ngrams", "steps"])

    # Marked nondeterministic so that a filter on the weight does not evaluate the UDF twice.
    scored_df = pack(
        docs, sums=sum_log_ratios_udf.asNondeterministic()(text_or_empty())
    )
    n_ngrams = col("sums.n_ngrams")
    log_weight = when(n_ngrams > 0, col("sums.steps") * _RESOLUTION)
    return unpack_row(scored_df, n_ngrams=n_ngrams, log_weight=log_weight)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    min_ratio: float = 0.8,
    per_ngrams: int | None = 256,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents, adding ``n_ngrams``, ``log_weight``, ``gumbel_key`` and ``kept``.

    Log weights scale with text length, so for sampling they are normalised to a length of
    ``per_ngrams`` n-grams. Pass None to disable length normalisation.

    Without ``k``, sampling acts as a quality filter: the sample size is the number of documents
    whose geometric mean target-to-raw n-gram likelihood ratio is at least ``min_ratio``. The exact
    k-th key is found by a distributed sort of the keys only, and the weights are then recomputed to
    avoid shuffling the texts.

    Null, empty and other texts without words have no weight and are never kept; if fewer than ``k``
    documents have a weight, all of those are kept. Very long texts are not truncated. Rows with the
    same id and text get the same key, even if the id is null, and all ties with the k-th key are
    kept. Other columns pass through unless they share a name with an output column, and empty input
    gives empty output.
    """
    gumbel_noise = -log(-log(deterministic_uniform("resample", seed)))
    scale = 1 if per_ngrams is None else try_divide(lit(per_ngrams), "n_ngrams")
    keyed_df = add_importance_weights(docs, model).withColumn(
        "gumbel_key", col("log_weight") * scale + gumbel_noise
    )
    meets_min_ratio = col("log_weight") >= col("n_ngrams") * math.log(min_ratio)
    keys_df, metrics = checkpoint_with_metrics(
        keyed_df.select(
            (-col("gumbel_key")).alias("descending"), meets_min_ratio.alias("plausible")
        ),
        weighed=count("descending"),
        plausible=count_if("plausible"),
    )
    k = metrics["plausible"] if k is None else min(k, metrics["weighed"])
    if k <= 0:
        return keyed_df.withColumn("kept", lit(False))

    key_counts_df = (
        keys_df.where("descending is not null").groupBy("descending").count()
    )
    ranked_df = number_rows(key_counts_df, [], ["descending"], copies="count")
    cutoff_key = (
        -ranked_df.where(col("position") >= k).agg(F.min("descending")).first()[0]
    )
    return keyed_df.withColumn(
        "kept", coalesce(col("gumbel_key") >= cutoff_key, lit(False))
    )


def hashed_ngrams(texts: pa.Array, buckets: int) -> Ragged:
    """Return the hash buckets of each lowercased token and of the bigram ending at that token.

    Tokens are words and runs of punctuation. A bigram is hashed by the difference of its token
    hashes, which maps all bigrams of a repeated token to one bucket: each is rare on its own, but
    together they are a signal for repetitive text.
    """
    tokens = word_hashes(pc.utf8_lower(texts), split_punctuation=True)
    prev_hashes = np.roll(tokens.values, 1)
    prev_hashes[tokens.offsets[:-1][tokens.lengths > 0]] = 0
    hashes = np.stack(
        [tokens.values, splitmix64(tokens.values - prev_hashes)], axis=1
    ).ravel()
    return Ragged(
        ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64), 2 * tokens.offsets
    )
