"""Tests for splitting CSV lines into fields. All data is synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ordersieve.functions.csv_text import split_fields


def split(spark, lines: list[str], separator: str = ",") -> list[list[str]]:
    df = spark.createDataFrame(pa.table({"line": lines}))
    return [row[0] for row in df.select(split_fields(col("line"), separator)).collect()]


@pytest.mark.parametrize("separator", [",", ";", "|"])
@pytest.mark.parametrize("escaped_quote", ['\\"', '""'])
def test_serialized_fields_round_trip(spark, separator, escaped_quote):
    rng = random.Random(7)

    def serialize_field(field: str) -> str:
        needs_quotes = separator in field or '"' in field or rng.random() < 0.2
        return '"' + field.replace('"', escaped_quote) + '"' if needs_quotes else field

    def random_field() -> str:
        return "".join(rng.choices('ab ,;|"\té😀', k=rng.randrange(5)))

    records = [[random_field() for _ in range(rng.randrange(1, 6))] for _ in range(500)]
    lines = [separator.join(map(serialize_field, record)) for record in records]
    assert split(spark, lines, separator) == records


def test_malformed_quote_is_literal_and_does_not_affect_other_fields(spark):
    lines = ['5" nail,b', '"open,b', 'a,"b"c,d', ",,"]
    assert split(spark, lines) == [
        ['5" nail', "b"],
        ['"open', "b"],
        ["a", '"b"c', "d"],
        [""] * 3,
    ]


def test_very_long_field_is_not_truncated(spark):
    text = 'pot, 12" ' * 50_000
    escaped = text.replace('"', '\\"')
    assert split(spark, [f'a,"{escaped}",b']) == [["a", text, "b"]]
