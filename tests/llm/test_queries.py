"""Test the queries on generated tables against reference SQL, the tokenizers library and labels."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from ordersieve.llm import queries, queries_sql
from ordersieve.llm.corpus import read_corpus_table
from ordersieve.llm.importance import resample
from ordersieve.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import split_words
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def corpus(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library_ids(corpus, library) -> dict[int, list[int]]:
    texts = collect_sorted_rows(corpus, "doc_id", "text")
    return {
        n: library.encode(text or "", add_special_tokens=False).ids for n, text in texts
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_COPIES),
        (queries.near_copies, queries_sql.NEAR_COPIES),
        (queries.repeated_line_runs, queries_sql.REPEATED_LINE_RUNS),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
    ],
    ids=["exact-copies", "near-copies", "line-runs", "quality-verdicts"],
)
def test_query_matches_reference_sql(spark, data_dir, corpus, query, sql):
    with duckdb.connect() as connection:
        expected = connection.register("documents", corpus).sql(sql).to_arrow_table()
    result = query(spark, data_dir)
    assert result.dtypes == spark.createDataFrame(expected.slice(0, 1)).dtypes
    assert_same_rows(result, expected)


def test_stored_tokens(spark, data_dir, library_ids):
    offsets = accumulate((len(ids) + 1 for ids in library_ids.values()), initial=0)
    assert collect_sorted_rows(queries.stored_tokens(spark, data_dir)) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        for (doc_id, ids), offset in zip(library_ids.items(), offsets, strict=False)
    ]


def test_bpe_round_trip(spark, data_dir, library, library_ids):
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for doc_id, ids in library_ids.items()
    ]


def test_identifies_language_of_held_out_documents(spark, data_dir, corpus):
    labels = dict(collect_sorted_rows(corpus, "doc_id", "lang"))
    predictions = collect_sorted_rows(queries.document_languages(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    assert (
        np.mean([labels[n] == lang for n, held_out, lang, _ in predictions if held_out])
        > 0.97
    )


def test_resampling_agrees_with_held_out_labels(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    resampled = resample(
        docs, queries.fit_importance_from_labels(docs, labels.where("doc_id % 3 > 0"))
    )
    held_out = resampled.join(labels.where("doc_id % 3 = 0"), "doc_id").groupBy(
        "quality"
    )
    retention_rates = dict(
        collect_sorted_rows(held_out.agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.05


def test_resampling_returns_one_row_per_document(spark, data_dir, corpus):
    rows = collect_sorted_rows(
        queries.quality_resampling(spark, data_dir), "doc_id", "kept"
    )
    assert [(doc_id,) for doc_id, _ in rows] == collect_sorted_rows(corpus, "doc_id")
    assert 0.8 < np.mean([kept for _, kept in rows]) < 0.9


def test_source_mix_upsamples_corpus_by_about_50_percent(spark, data_dir, corpus):
    mixed = queries.source_mix(spark, data_dir).toArrow()
    sizes = [
        (doc_id, len(split_words(text)))
        for doc_id, text in collect_sorted_rows(corpus, "doc_id", "text")
    ]
    assert collect_sorted_rows(mixed, "doc_id", "size") == sizes
    budget = 1.5 * sum(size for _, size in sizes)
    assert sum(
        dict(collect_sorted_rows(mixed, "source", "target")).values()
    ) == pytest.approx(budget)
    assert sum(mixed["taken"].to_pylist()) == pytest.approx(budget, rel=0.05)
    assert all(
        sampled_size in (0, size, 2 * size)
        for size, sampled_size in collect_sorted_rows(mixed, "size", "taken")
    )
