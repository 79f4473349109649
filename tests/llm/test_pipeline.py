"""Test the pipeline end to end on synthetic documents that exercise every stage."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from ordersieve.llm.queries import TOKENIZER_FILE
from ordersieve.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CLEAN = [
    (None, generate_text("no id", 200), None),
    *[(n, generate_text(n, 200), "abc"[n % 3]) for n in range(90)],
    (90, generate_text("long", 20_000), "b"),
]
LOW_QUALITY = [(n, generate_text(n, 600).replace(" ", " | ")) for n in range(102, 108)]
REJECTED = [(100, None), (101, ""), *LOW_QUALITY]
EXACT_DUPLICATES = [CLEAN[1], (200, CLEAN[2][1].replace(" ", "\n"), "a")]
NEAR_DUPLICATES = [(300, f"{CLEAN[3][1]} take", "a"), (301, CLEAN[3][1].upper(), "b")]


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [*[(n, 1) for n in range(60)], (0, 1), (None, 1), (61, None), (102, 0)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def count_ids(rows: list[tuple]) -> Counter:
    return Counter(row[0] for row in rows)


def test_chained_stages_produce_expected_output(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, CLEAN + REJECTED + EXACT_DUPLICATES + NEAR_DUPLICATES
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.toArrow())

    filtered, exact_deduped, near_deduped, mixed, encoded = (
        count_ids(collect_sorted_rows(r, "doc_id")) for r in results
    )
    assert filtered == count_ids(CLEAN + EXACT_DUPLICATES + NEAR_DUPLICATES)
    assert exact_deduped == count_ids(CLEAN + NEAR_DUPLICATES)
    assert near_deduped == count_ids(CLEAN)
    assert (
        set(mixed) <= set(near_deduped)
        and set(mixed.values()) == {1, 2}
        and encoded == mixed
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    expected = {
        n: tokenizer.encode(text, add_special_tokens=False).ids for n, text, _ in CLEAN
    }
    for doc_id, ids, n_tokens in collect_sorted_rows(
        results[-1], "doc_id", "ids", "n_tokens"
    ):
        assert (ids, n_tokens) == (expected[doc_id], len(expected[doc_id]))
    assert_conflicting_columns_preserved(results[-2])
    assert_conflicting_columns_preserved(results[-1], "ids")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])), "ids"
        )
        == []
    )
