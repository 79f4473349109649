"""Queries that run each operator with production settings on all documents in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    sha2,
    size,
)

from ordersieve.llm.bpe import encode_documents
from ordersieve.llm.corpus import read_corpus_table
from ordersieve.llm.exact_dedup import deduplicate_files
from ordersieve.llm.importance import ImportanceModel, fit_importance_model, resample
from ordersieve.llm.joins import join_wide_rows
from ordersieve.llm.language import fit_language_model, identify_languages
from ordersieve.llm.line_runs import drop_repeated_runs
from ordersieve.llm.mixing import plan_mix, cyclic_weights
from ordersieve.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from ordersieve.llm.quality_rules import apply_quality_rules
from ordersieve.llm.token_store import read_token_store, write_token_store
from ordersieve.llm.vocabulary import resolve_tokenizer_path
from ordersieve.storage import escape_glob
from ordersieve.workspace import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Source weights cycle through 3, 1, 2. The budget is 150% of the corpus, with upsampling capped at 2x.
MIX_CONFIG = {"weights": cyclic_weights([3, 1, 2]), "scale": 1.5, "max_repeats": 2}


def fit_importance_from_labels(docs: DataFrame, labels: DataFrame) -> ImportanceModel:
    """Fit an importance model using documents labelled ``quality = 1`` as the target distribution.

    Labels with ``toxic = 1`` are excluded; that column may be null or missing. This slightly
    downweights toxic text, but a few abusive words are not enough to reject a document.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    if "toxic" in labels.columns:
        labels = labels.where("toxic is distinct from 1")
    target_ids_df = labels.where("quality = 1").select(doc_id)
    return fit_importance_model(
        join_wide_rows(
            docs.select(doc_id, "text"), target_ids_df, "doc_id", "left_semi"
        ),
        docs,
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document towards those labelled high quality, and flag whether it is sampled."""
    docs = _read_documents(spark, data_dir)
    model = fit_importance_from_labels(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return resample(docs, model).select(
        "doc_id", "n_ngrams", "log_weight", "gumbel_key", "kept"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, read it back and return each document's offset and checksum."""
    docs = _read_documents(spark, data_dir)
    store_dir = new_work_dir(spark, "tokens")
    write_token_store(
        docs, store_dir, resolve_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    tokens_df = read_token_store(spark, store_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out))
    )
    held_out = coalesce(is_held_out, lit(False)).alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    # Use a glob pattern, because a streaming file source rejects a plain path to a single file.
    decisions_df = deduplicate_files(
        spark, f"{escape_glob(data_dir)}/{{documents.parquet}}"
    )
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return decisions_df.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    encoded_df = encode_documents(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE),
        decode=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, by word-bigram Jaccard similarity >= 0.8."""
    clusters_df = cluster_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return clusters_df.select("doc_id", "n_shingles", "component_id", is_kept)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's target."""
    plan_df = plan_mix(_read_documents(spark, data_dir), **MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of three or more lines removed."""
    cleaned_df = drop_repeated_runs(_read_documents(spark, data_dir))
    return cleaned_df.select("doc_id", "n_removed_lines", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using its source as the host."""
    return apply_quality_rules(
        _read_documents(spark, data_dir), host=col("source")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
