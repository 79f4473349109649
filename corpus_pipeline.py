"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` and takes the previous stage's full output.
Every stage but the last returns rows of ``docs`` unmodified, preserving all columns regardless of
name. Texts are never truncated, nulls in columns that a stage does not use pass through, and an
empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from ordersieve.llm.bpe import encode_documents
from ordersieve.llm.corpus import pack, read_corpus_table, unpack_row
from ordersieve.llm.exact_dedup import drop_exact_duplicates
from ordersieve.llm.importance import resample
from ordersieve.llm.mixing import mix_sources
from ordersieve.llm.near_dedup import drop_near_duplicates
from ordersieve.llm.queries import (
    MIX_CONFIG,
    TOKENIZER_FILE,
    fit_importance_from_labels,
)
from ordersieve.llm.vocabulary import resolve_tokenizer_path
from ordersieve.sinks.datasets import save_table
from ordersieve.workspace import new_work_dir, scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those marked good in ``labels``.

    Texts that are null or have no words are dropped. Duplicate rows are kept or dropped together,
    and rows with a null id are scored like any other. If no document is labeled good, every
    document that contains words is kept.
    """
    model = fit_importance_from_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    resampled_df = resample(pack(docs, doc_id=col("doc_id"), text=col("text")), model)
    return unpack_row(resampled_df.where("kept"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest.

    Ties go to the lowest id, nulls last. Null and blank texts count as duplicates of each other,
    and identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id (nulls last) in each cluster.

    Documents are linked at 80% similarity over five-word shingles. Identical rows collapse to one.
    Texts that are null or have no words match nothing and are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that each source's word count approaches its target.

    A null source is treated as its own source, a null text counts as zero words, and duplicate
    rows are sampled the same number of times.
    """
    return mix_sources(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, the token count and a hash of the decoded text.

    Every row is encoded, including duplicates, and a null or empty text yields no ids. Existing
    ``ids``, ``n_tokens`` and ``decoded_sha256`` columns are overwritten; ``decoded`` is dropped.
    """
    encoded_df = encode_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), decode=True
    )
    derived_cols = {
        "n_tokens": size("ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(derived_cols).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor never
    recomputes an earlier stage. Intermediate tables are cleaned up. The final table remains, along
    with the operators' checkpoints and the input copy that exact deduplication streams from.
    """
    *upstream_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return save_table(
            last_stage(spark, docs, sf_dir), new_work_dir(spark, "corpus")
        )
