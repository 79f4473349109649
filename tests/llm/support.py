"""Synthetic documents and assertion helpers for the text operator tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_physical_plan

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)

# Column names the operators use internally, plus one that requires escaping.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "slice",
    "slices",
    "holders",
    "hub",
    "member",
    "node",
    "locator",
    "lines",
    "page",
    "origin",
    "draw",
    "weight",
    "size",
    "kept",
    "ids",
    "score",
    "_metadata",
    "a.`b",
)

# Common edge cases: non-Latin scripts, accents, unusual whitespace and special tokens.
EDGE_CASE_TEXTS = [
    "",
    " \t\n\v\f\r ",
    "Hello, World! It's 2026; they'LL PAY $1,234.50...",
    "ÉCOLE École e\u0301cole Straße ÿ ΟΔΟΣ İstanbul J\u030c ǅ",
    "no\u00a0break\u2003em\u0085next\u200bzero\x1cfile\x00null",
    "漢字とかな 한국어 😀👩\u200d👩\u200d👧 ½ ٣",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>!! <|endoftext",
    "\u0301 leading mark, !! ... word?! a.b.c'd 'tis",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source, lang) tuples; the last two are optional."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(
    result: pa.Table, *overwritten_columns: str
) -> None:
    for name in set(CONFLICTING_COLUMNS) - set(overwritten_columns):
        assert set(result[name].to_pylist()) == {"mine"}, name


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))


def random_words(seed, count: int) -> list[str]:
    """Generate random seven-letter words. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def generate_text(seed, count: int, syllables: str = "ta ke ri mo su na li po") -> str:
    """Generate `count` words in a synthetic language defined by `syllables`."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(count)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
