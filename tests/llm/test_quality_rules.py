"""Test the quality rules on synthetic pages."""

import random
from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from ordersieve.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    text_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def compute_expected_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_unique_text(seed, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def test_text_metrics_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "é😀\t",
        "<#>",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n // 3)) for n in range(300)),
    ]
    metrics_df = documents(spark, enumerate(texts)).withColumn(
        "m", text_metrics(col("text"))
    )
    expected = [(n, *compute_expected_metrics(text)) for n, text in enumerate(texts)]
    assert collect_sorted_rows(metrics_df.select("doc_id", "m.*")) == expected


def test_boilerplate_line_must_exceed_both_per_host_thresholds(spark, large_data_paths):
    def build_pages(
        host: str | None, with_footer: int, without_footer: int = 0
    ) -> list[tuple]:
        footers = [
            f"\n Page\t{n}  of {'NEWS' if n % 2 else 'news'}\r"
            for n in range(with_footer)
        ]
        suffixes = footers + [""] * without_footer
        return [
            (n, generate_unique_text(f"{host}{n}", 60) + suffix, host)
            for n, suffix in enumerate(suffixes)
        ]

    rows = (
        build_pages("over", 4)
        + build_pages(None, 4)
        + build_pages("at", 3)
        + build_pages("large", 4, without_footer=36)
    )
    thresholds = QualityThresholds(max_line_documents=3, max_line_share=0.1)
    result = apply_quality_rules(documents(spark, rows), col("source"), thresholds)
    columns = "source", "doc_id", "text", "n_removed_words"
    changed_rows = collect_sorted_rows(result.where("n_removed_lines > 0"), *columns)
    assert changed_rows == [
        (h, n, generate_unique_text(f"{h}{n}", 60), 4)
        for h in (None, "over")
        for n in range(4)
    ]
    assert_no_python_udfs(result)


def test_rules_reject_documents_just_past_thresholds(spark):
    boilerplate = generate_unique_text("menu", 40)
    repeated_phrase = generate_unique_text("refrain", 15)
    texts = [
        *(f"{boilerplate}\n{generate_unique_text(n, 40)}" for n in range(5)),
        f"{boilerplate}\n{generate_unique_text(5, 39)}",
        generate_unique_text(6, 50),
        generate_unique_text(7, 49),
        f"{repeated_phrase} {generate_unique_text(8, 30)} {repeated_phrase}",
        f"{repeated_phrase} {generate_unique_text(9, 29)} {repeated_phrase}",
    ]
    result = apply_quality_rules(documents(spark, enumerate(texts)), col("source"))
    assert collect_sorted_rows(
        result.where("not kept"), "doc_id", "base_failed", "depleted"
    ) == [
        (5, False, True),
        (7, True, False),
        (9, True, False),
    ]


def test_handles_edge_case_rows_and_duplicates(spark):
    duplicate_text = generate_unique_text("copied", 60)
    long_text = generate_unique_text("long", 100_000).replace("a ", "a\n")
    rows = [(None, duplicate_text), (1, None), (2, ""), *[(3, duplicate_text)] * 20]
    rows += [(4, long_text), (5, "la " * 100_000)]
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows)), col("source")
    ).toArrow()
    assert collect_sorted_rows(result, "doc_id", "text") == rows
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_repeat_words", "kept"
    ) == [
        (None, 60, 0, True),
        (1, 0, 0, False),
        (2, 0, 0, False),
        *[(3, 60, 0, True)] * 20,
        (4, 100_000, 0, True),
        (5, 100_000, 100_000, False),
    ]
    assert_conflicting_columns_preserved(result, "kept")


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            apply_quality_rules(documents(spark, []), col("source")), "kept"
        )
        == []
    )


def test_skewed_duplicates_are_cleaned_and_balanced_across_partitions(
    spark, large_data_paths
):
    bodies = {
        n: " ".join(random_words(n if n % 3 else "copied", 2)) for n in range(18_000)
    }
    docs = documents(
        spark, [(n, f"{body}\nsubscribe now", "host") for n, body in bodies.items()]
    )
    result = apply_quality_rules(docs, col("source"))
    actual = result.select(
        "doc_id", "text", spark_partition_id().alias("task")
    ).toArrow()
    assert dict(collect_sorted_rows(actual, "doc_id", "text")) == bodies and len(
        actual
    ) == len(bodies)
    assert (
        max(Counter(collect_sorted_rows(actual, "task")).values())
        < 1.4 * len(bodies) / 8
    )
