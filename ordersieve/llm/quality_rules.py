"""Quality rules: per-document text metrics and boilerplate detection by per-host line frequency.

Uses only built-in Spark functions. Lines are counted by hash, which keeps the text out of those
shuffles.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordersieve.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    pack,
    unpack_row,
    text_or_empty,
    remove_lines,
)
from ordersieve.llm.joins import join_wide_rows, join_skewed_groups
from ordersieve.operators.frames import pool
from ordersieve.workspace import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    # A line is boilerplate if its document frequency within a host exceeds both this count and share.
    max_line_documents: int = 5
    max_line_share: float = 0.001
    # A document fails if its original text has too few words, or too many in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A document is flagged as depleted if more than this percentage of its words is boilerplate.
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and evaluate the quality rules for each document.

    ``host`` is an expression such as ``col("source")`` or ``try_parse_url("url", lit("HOST"))``.
    Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace; blank
    lines are never boilerplate. Identical texts count as one document, so duplicates do not cause
    each other's lines to be flagged as boilerplate. A value equal to a threshold passes.

    Adds the ``text_metrics`` fields for the original text, ``base_failed`` (too short or too
    repetitive), ``n_removed_lines``, ``n_removed_words``, ``depleted`` and ``kept`` (neither failed
    nor depleted), overwriting input columns with the same names. Null or empty text is left
    unchanged, has all-zero metrics and fails; long texts are not truncated. A null host is treated
    as a regular host, ids are used only to distribute duplicate texts across tasks, and empty input
    gives empty output.
    """
    page_key = struct(
        xxhash64(host).alias("host"), xxhash64(text_or_empty()).alias("text")
    )
    boilerplate_df = _find_boilerplate(
        docs.select(page_key.alias("page"), _hashed_lines().alias("lines")), thresholds
    )
    metrics_df = pack(
        docs,
        page=page_key,
        doc_id=col("doc_id"),
        measures=text_metrics(text_or_empty()),
    )
    joined_df = join_wide_rows(
        metrics_df, boilerplate_df, "page", "left", spread_by="doc_id"
    )

    metrics = {
        name: col("measures")[name]
        for name in joined_df.schema["measures"].dataType.names
    }
    n_words = metrics["n_words"]
    n_removed_words = coalesce("removed_words", lit(0))
    is_repetitive = (
        100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    is_depleted = 100 * n_removed_words > thresholds.max_removed_percent * n_words
    return unpack_row(
        joined_df,
        text=remove_lines(col("row.text"), col("removed")),
        **metrics,
        base_failed=base_failed,
        n_removed_lines=size(coalesce("removed", array())).cast("long"),
        n_removed_words=n_removed_words,
        depleted=is_depleted,
        kept=~base_failed & ~is_depleted,
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of count metrics for a non-null text.

    The fields are ``n_words``; ``word_chars``, the number of code points in those words;
    ``n_symbols``; ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    and ``n_repeat_words``, the number of words covered by a trigram that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _repeated_ngram_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_metrics)


def _repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorts all trigrams within the row by hash, then sorts the few that share a hash by text.
    """

    def encode_trigram(last_word: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(words[pos], words[pos + 1], last_word), 32).bitwiseOR(
            pos
        )

    def decode_trigram(encoded: Column) -> Column:
        pos = encoded.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            array_join(F.slice(words, pos + 1, 3), " ").alias("text"), pos.alias("at")
        )

    trigrams = transform(F.slice(words, 3, size(words)), encode_trigram)
    candidates = _filter_adjacent_duplicates(
        trigrams, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    decoded = transform(candidates, decode_trigram)
    repeated = _filter_adjacent_duplicates(decoded, lambda a, b: a["text"] == b["text"])
    word_positions = transform(repeated["at"], lambda pos: sequence(pos, pos + 2))
    return size(array_distinct(flatten(word_positions)))


def _filter_adjacent_duplicates(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the items that match another item, assuming matches are adjacent after sorting."""

    def find_duplicates(sorted_items: Column) -> Column:
        # Spark interprets lambdas node by node, so keep the one that runs on every item small.
        successors = F.slice(sorted_items, 2, size(sorted_items))
        match_indices = transform(
            successors, lambda item, i: when(is_match(item, sorted_items[i]), i)
        )
        index_pairs = transform(
            array_compact(match_indices), lambda i: sequence(i, i + 1)
        )
        return transform(
            array_distinct(flatten(index_pairs)), lambda i: sorted_items[i]
        )

    return bind_once(sort_array(items), find_duplicates)


def _hashed_lines() -> Column:
    """Return the ``number``, normalised ``hash`` and count of ``words`` for each non-blank line."""
    text = regexp_replace(lower(text_or_empty()), "[0-9]+", "0")
    lines = split(regexp_replace(text, r"[\t\x0B\f\r]", " "), "\n")

    def build_line_struct(words: Column, line_number: Column) -> Column:
        line_hash = xxhash64(array_join(words, " "))
        n_words = size(words)
        fields = (
            line_number.alias("number"),
            line_hash.alias("hash"),
            n_words.alias("words"),
        )
        return when(n_words > 0, struct(*fields))

    tokenized_lines = transform(lines, lambda line: array_remove(split(line, " "), ""))
    return array_compact(transform(tokenized_lines, build_line_struct))


def _find_boilerplate(pages_df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return one row per ``page`` that contains boilerplate.

    Each row has the boilerplate line numbers (``removed``), their word count (``removed_words``)
    and the number of input rows for that page (``holders``).
    """
    pages_df = checkpoint(
        pages_df.groupBy("page", "lines").agg(F.count("*").alias("copies"))
    )
    line_key = struct("page.host", "hash")
    lines_df = pages_df.select("page", "copies", inline("lines")).withColumn(
        "line", line_key
    )
    candidates_df = checkpoint(
        pages_df.select(
            "page.host", explode(array_distinct("lines.hash")).alias("hash")
        )
        .groupBy("host", "hash")
        .agg(F.count("*").alias("line_pages"))
        .where(col("line_pages") > thresholds.max_line_documents)
    )
    host_counts_df = (
        pool(pages_df.select("page.*"), candidates_df)
        .groupBy("host")
        .agg(F.count("text").alias("host_pages"), F.count("hash").alias("holders"))
    )
    boilerplate_df = (
        join_skewed_groups(
            candidates_df, host_counts_df.where("holders > 0"), "host", spread_by="hash"
        )
        .where(col("line_pages") > thresholds.max_line_share * col("host_pages"))
        .select(
            struct("host", "hash").alias("line"), col("line_pages").alias("holders")
        )
    )
    return (
        join_skewed_groups(lines_df, boilerplate_df, "line", spread_by="page")
        .groupBy("page", col("copies").alias("holders"))
        .agg(
            collect_list("number").alias("removed"),
            F.sum("words").alias("removed_words"),
        )
    )
