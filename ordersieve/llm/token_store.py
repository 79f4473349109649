"""Store a tokenized corpus as one compressed sequence of token ids, ordered by document id.

Directory layout:

    blocks/        one Parquet row per block of whole documents: its ``shard``, its ``first_token``
                   offset within the shard, the ``doc_ids``, their ``lengths``, and the ``payload``
                   encoded with ``ordersieve.llm.rans``
    shards/        one Parquet row per shard with its global token offset
    manifest.json  the frequency table and totals; written last to mark the store as complete

Parquet is only a container for the blocks. It lets Spark commit them on any file system, split the
files across readers and retry tasks after an executor is lost.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from ordersieve.llm.arrays import Ragged, prefix_sums
from ordersieve.llm.corpus import text_or_empty
from ordersieve.llm.rans import FrequencyTable, decode_block, encode_block
from ordersieve.llm.vocabulary import library_encoder, broadcast_tokenizer
from ordersieve.llm.workers import count_id_frequencies, configure_workers
from ordersieve.storage import Storage, escape_glob
from ordersieve.workspace import scratch_tables

FORMAT = "interleaved-rans-1"

_BLOCK_SCHEMA = (
    "shard int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "payload binary"
)
_SHARD_SCHEMA = "shard int, tokens_before long"

# Keep row groups small: readers load a whole row group, which by default has at least 100 rows.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> dict:
    """Tokenize each document, append ``end_id``, and write the token ids to a new ``path``.

    Each text is encoded once with the ``tokenizers`` library, without special tokens. The frequency
    table is computed over all documents. Returns the manifest.

    A null or empty text is stored as just ``end_id``. Documents are never split, so a block can
    exceed ``block_tokens``. No rows are dropped: duplicate document ids are ordered by a hash of
    their tokens, and null ids sort last. Other columns are ignored. Empty input produces a store
    with no blocks.
    """
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    spark = docs_df.sparkSession
    configure_workers(spark)
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_path)
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json.value).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)

    @arrow_udf("binary")
    def tokenize(texts: pa.Array) -> pa.Array:
        ids = library_encoder(tokenizer_json.value)(texts)
        terminated_ids = np.insert(ids.values.astype(id_dtype), ids.offsets[1:], end_id)
        return Ragged.of_lengths(terminated_ids, ids.lengths + 1).to_arrow_bytes()

    with scratch_tables(spark) as store:
        doc_id = col("doc_id").cast("long").alias("doc_id")
        tokenized_df = store(
            docs_df.select(doc_id, tokenize(text_or_empty()).alias("ids"))
        )
        read_ids = partial(Ragged.of_bytes, dtype=id_dtype)
        counts = count_id_frequencies(tokenized_df.select("ids"), read_ids, vocab_size)
        table = FrequencyTable.from_counts(counts)
        blocks_df = _encode_shards(tokenized_df, read_ids, table, block_tokens)
        blocks_df.write.options(**_BLOCK_WRITE_OPTIONS).parquet(f"{path}/blocks")
    _shard_offsets(
        _read_store_table(spark, path, "blocks", _BLOCK_SCHEMA)
    ).write.parquet(f"{path}/shards")

    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "n_tokens": int(counts.sum()),
        "frequencies": table.frequencies.tolist(),
    }
    Storage(spark).write_json(f"{path}/manifest.json", manifest, overwrite=False)
    return manifest


def read_token_store(
    spark: SparkSession,
    path: str,
    token_range: range | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``token_range`` is given, only the documents that overlap it are decoded, starting from the
    nearest checkpoint. ``as_bytes`` returns the ids as packed little-endian unsigned 32-bit
    integers instead of an array. The read fails if a block is corrupt or missing.
    """
    configure_workers(spark)
    manifest = Storage(spark).read_json(f"{path}/manifest.json")
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} has the unknown format {manifest['format']}")
    blocks_df = _read_store_table(spark, path, "blocks", _BLOCK_SCHEMA)
    stored_tokens = blocks_df.agg(F.sum("n_tokens")).first()[0] or 0
    if stored_tokens != manifest["n_tokens"]:
        raise ValueError(
            f"{path} holds {stored_tokens} of its {manifest['n_tokens']} tokens"
        )
    read_range = range(stored_tokens) if token_range is None else token_range
    frequencies = np.array(manifest["frequencies"], np.uint32)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(frequencies)
        for batch in batches:
            for start, doc_ids, lengths, payload in zip(*batch.columns, strict=True):
                offsets = prefix_sums(lengths.values.to_numpy())
                global_offsets = start.as_py() + offsets
                first = np.searchsorted(
                    global_offsets[1:], read_range.start, side="right"
                )
                last = np.searchsorted(global_offsets[:-1], read_range.stop)
                values = decode_block(
                    payload.as_py(), table, int(offsets[first]), int(offsets[last])
                )
                ids = Ragged(
                    values.view("<i4"), offsets[first : last + 1] - offsets[first]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[first:last],
                        "start": global_offsets[first:last],
                        "n_tokens": ids.lengths,
                        "ids": ids.to_arrow_bytes() if as_bytes else ids.to_arrow(),
                    }
                )

    start = col("tokens_before") + col("first_token")
    end = start + col("n_tokens")
    return (
        # Safe to broadcast: there is one shard per write task, regardless of the document count.
        blocks_df.join(
            broadcast(_read_store_table(spark, path, "shards", _SHARD_SCHEMA)), "shard"
        )
        .where(
            greatest(start, lit(read_range.start)) < least(end, lit(read_range.stop))
        )
        .select(start.alias("start"), "doc_ids", "lengths", "payload")
        .mapInArrow(
            decode,
            f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}",
        )
    )


def _read_store_table(
    spark: SparkSession, path: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{escape_glob(path)}/{table_name}")


def _encode_shards(
    tokenized_df: DataFrame, read_ids, table: FrequencyTable, block_tokens: int
):
    """Sort documents into one shard per partition and compress each shard block by block."""

    def iter_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shards = batch["shard"].to_pylist()
            doc_ids = batch["doc_id"].to_pylist()
            yield from zip(shards, doc_ids, read_ids(batch["ids"]).rows(), strict=True)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for block in _group_into_blocks(iter_documents(batches), block_tokens):
            shards, doc_ids, token_arrays = zip(*block, strict=True)
            ids = np.concatenate(token_arrays)
            yield pa.record_batch(
                {
                    "shard": pa.array(shards[:1], pa.int32()),
                    "first_token": [token_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [[len(tokens) for tokens in token_arrays]],
                    "payload": [encode_block(ids, table)],
                }
            )
            token_offset += len(ids)

    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("ids")
    sharded_df = tokenized_df.orderBy(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    return sharded_df.mapInArrow(encode, _BLOCK_SCHEMA)


def _group_into_blocks(
    documents: Iterable[tuple], block_tokens: int
) -> Iterator[list[tuple]]:
    block, n_tokens = [], 0
    for shard, doc_id, ids in documents:
        if block and n_tokens + len(ids) > block_tokens:
            yield block
            block, n_tokens = [], 0
        block.append((shard, doc_id, ids))
        n_tokens += len(ids)
    if block:
        yield block


def _shard_offsets(blocks_df: DataFrame) -> DataFrame:
    sizes_df = blocks_df.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return sizes_df.select(
        "shard", (running_total - col("n_tokens")).alias("tokens_before")
    )
