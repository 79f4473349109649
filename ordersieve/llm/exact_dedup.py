"""Streaming exact deduplication with state that never expires.

Two texts are duplicates if they are identical after removing ASCII whitespace. For each digest of
a normalised text, Spark's on-disk state store holds the id and locator (file path and row index) of
the first document seen, but not its text. When a later document has the same digest, both texts are
fetched by locator and compared byte by byte, so a hash collision never drops a document.

Each micro-batch adds its documents to a ledger table. A store is a directory containing that
``ledger`` and the streaming checkpoint ``progress``, which includes the state. Source files must
not be moved or modified.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    first,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ordersieve.llm.corpus import WHITESPACE_PATTERN, text_or_empty
from ordersieve.llm.joins import (
    join_wide_rows,
    join_skewed_groups,
    build_star_partitions,
)
from ordersieve.session import batched_listing, settings
from ordersieve.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS, create_empty_df
from ordersieve.storage import Storage, escape_glob
from ordersieve.streaming.runner import start, use_rocksdb_state_store
from ordersieve.workspace import checkpoint, checkpoint_with_metrics, new_work_dir

_UNLOAD_STATE_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_LEDGER_SCHEMA = (
    f"doc_id long, digest binary, n_chars int, locator {_LOCATOR_TYPE}, first_id long, "
    f"first_locator {_LOCATOR_TYPE}, is_copy boolean, colliding_text string, batch long"
)


class SourceChangedError(RuntimeError):
    """Raised when a digest match cannot be verified because its source row no longer exists."""


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def start_deduplication(
    spark: SparkSession,
    source: str,
    store_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    hash_func: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Stream the Parquet documents in ``source``, a directory or glob, into ``store_dir``.

    The stream resumes from its checkpoint. With a ``trigger_interval`` such as ``"1 minute"`` it
    keeps running; without one it stops after processing the available files. Each batch re-reads
    every earlier file in which it has a digest match, so prefer large batches. A cheaper
    ``hash_func`` gives the same result.
    """
    reader = spark.readStream.schema(_DOCUMENT_SCHEMA).options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    incoming_df = reader.parquet(source).select(
        hash_func(_normalised_text()).cast("binary").alias("digest"),
        "doc_id",
        length(text_or_empty()).alias("n_chars"),
        _locator().alias("locator"),
    )
    # Both branches below reuse this shuffle, so each text is read and hashed only once.
    incoming_df = incoming_df.select(
        "digest", _dedup_sort_key().alias("document")
    ).repartition("document")

    # Order by batch timestamp first, so that later batches never replace an existing state entry.
    entry = struct(current_timestamp().alias("seen_at"), "document")
    # Partial aggregation combines duplicates within a task before they reach the state partition.
    by_digest = incoming_df.withColumn("entry", entry).groupBy("digest")
    state_df = by_digest.agg(F.min("entry").alias("first"), count("*").alias("seen"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _build_ledger_rows(checkpoint(batch_df)).write.mode("overwrite").parquet(
            f"{store_dir}/ledger/batch={batch_id}"
        )

    union_df = incoming_df.unionByName(state_df, allowMissingColumns=True)
    # With a single batch, executors need not keep the state store loaded while other jobs run.
    is_single_batch = not trigger_interval and not files_per_batch
    with use_rocksdb_state_store(spark), settings(
        spark, {_UNLOAD_STATE_SETTING: str(is_single_batch).lower()}
    ):
        return start(
            union_df.writeStream.outputMode("update").foreachBatch(write_batch),
            store_dir,
            trigger_interval,
        )


def read_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per ingested document, with its ``batch`` and its digest's first occurrence.

    ``is_copy`` is true if the text was verified byte by byte as a duplicate of ``first_id``. In the
    rare case of a hash collision, the full normalised text is stored in ``colliding_text``.
    """
    if not Storage(spark).exists(f"{store_dir}/ledger"):
        return create_empty_df(spark, _LEDGER_SCHEMA)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(f"{escape_glob(store_dir)}/ledger")


def read_decisions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, digest and locator per document.

    Exactly one row is kept per duplicate group: the one with the most code points before whitespace
    removal, with ties broken by lowest id (nulls last) and then by file and row. Fully identical
    rows are therefore treated like any other duplicates. Null, empty and blank texts form a single
    group, and very long texts are compared in full. Other columns are not read. The result is empty
    if no documents have been ingested.
    """
    ledger_df = read_ledger(spark, store_dir).withColumn(
        "original", struct("first_locator", "colliding_text")
    )
    groups_df = ledger_df.groupBy("original").agg(
        F.min(_dedup_sort_key()).alias("best"), count("*").alias("holders")
    )
    joined_df = join_skewed_groups(
        ledger_df, groups_df.where("holders > 1"), "original", "locator", "left"
    )
    is_unique = col("holders").isNull()
    return joined_df.select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("best.doc_id")).alias("keep_id"),
        coalesce("holders", lit(1)).alias("group_size"),
        (is_unique | (col("best.locator") == col("locator"))).alias("kept"),
        "digest",
        "locator",
    )


def deduplicate_files(spark: SparkSession, source: str) -> DataFrame:
    """Stream the files into a new store in the shared work directory and return its decisions."""
    store_dir = new_work_dir(spark, "exact-dedup")
    start_deduplication(spark, source, store_dir).awaitTermination()
    return read_decisions(spark, store_dir)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``read_decisions`` keeps, preserving all columns regardless of name.

    Locators refer to files, so the input is first staged in the shared work directory.
    """
    spark = docs.sparkSession
    safe_names = [
        name.lower() if name.lower() in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    renamed_df = docs.toDF(*safe_names)
    staging_dir = new_work_dir(spark, "documents")
    renamed_df.write.parquet(staging_dir)
    duplicates_df = (
        deduplicate_files(spark, escape_glob(staging_dir))
        .where("not kept")
        .select("locator")
    )
    staged_df = spark.read.schema(renamed_df.schema).parquet(escape_glob(staging_dir))
    deduped_df = join_wide_rows(
        staged_df.withColumn("locator", _locator()),
        duplicates_df,
        "locator",
        "left_anti",
    )
    return deduped_df.select(*safe_names).toDF(*docs.columns)


def _normalised_text() -> Column:
    return regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "")


def _locator() -> Column:
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


def _dedup_sort_key() -> Column:
    return struct(
        (-col("n_chars")).alias("shortness"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        "locator",
    )


def _build_ledger_rows(batch_df: DataFrame) -> DataFrame:
    """Build ledger rows from a micro-batch of new documents and the state entries they updated."""
    incoming_df = batch_df.where("seen is null").select("digest", "document")
    state_df = batch_df.where("seen > 1").select(
        "digest", col("first.document").alias("first"), col("seen").alias("holders")
    )
    first_doc = coalesce("first", "document")
    joined_df = checkpoint(
        join_skewed_groups(incoming_df, state_df, "digest", "document", "left").select(
            "digest",
            "document.doc_id",
            "document.locator",
            (-col("document.shortness")).alias("n_chars"),
            first_doc["doc_id"].alias("first_id"),
            first_doc["locator"].alias("first_locator"),
        )
    )
    is_candidate = col("locator") != col("first_locator")
    pairs_df = joined_df.where(is_candidate).selectExpr(
        "first_locator as hub", "locator as member"
    )
    verified_df = join_wide_rows(
        joined_df, _find_hash_collisions(pairs_df), "locator", "left"
    )
    return verified_df.withColumn(
        "is_copy", is_candidate & col("colliding_text").isNull()
    )


def _find_hash_collisions(pairs_df: DataFrame) -> DataFrame:
    """Return the candidate duplicates (``member``) whose text differs from that of their ``hub``."""
    spark = pairs_df.sparkSession
    members_df, expected_metrics = checkpoint_with_metrics(
        build_star_partitions(pairs_df), count=count("*")
    )
    # Safe to collect: there are never more file paths than the stream has already listed.
    files = [row.file for row in members_df.select("member.file").distinct().collect()]
    if not files:
        return create_empty_df(spark, f"locator {_LOCATOR_TYPE}, colliding_text string")
    with batched_listing(spark):
        source_df = spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            *[escape_glob(unquote(f)) for f in files]
        )
    texts_df = join_wide_rows(
        source_df.select(_locator().alias("member"), "text"), members_df, "member"
    )
    text = col("text")
    hub_window = Window.partitionBy("hub", "slice")
    hub_text = first(when(col("member") == col("hub"), text), ignorenulls=True).over(
        hub_window
    )
    compared_df, actual_metrics = checkpoint_with_metrics(
        texts_df.withColumn("text", _normalised_text()).select(
            col("member").alias("locator"),
            when(text != hub_text, text).alias("colliding_text"),
        ),
        count=count("*"),
    )
    if actual_metrics != expected_metrics:
        raise SourceChangedError(
            "A document is no longer in the file and row where it was read"
        )
    return compared_df.where("colliding_text is not null")
