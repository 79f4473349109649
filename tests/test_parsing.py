"""Test date and number parsing. Inputs are synthetic, and many are deliberately malformed."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from ordersieve.functions import parsing
from ordersieve.functions.times import format_run_id, parse_run_id
from ordersieve.session import settings
from tests.support import at, collect_sorted_rows

DAY = date(2026, 1, 5)

CASES = {
    parsing.parse_date: {
        "2026-01-05": DAY,
        "2024-02-29": date(2024, 2, 29),
        "2026-02-30": None,
        "2026-1-5": None,
        "2026-01-05 10:00": None,
        "20260105": None,
        "2026-01": None,
        "2026-01-05\n": None,
        "": None,
    },
    parsing.parse_date_leniently: {
        "05/01/2026": DAY,
        "2026/01/05": DAY,
        "20260105": DAY,
        "2026-1-5": DAY,
        "2026-01-05 at noon": DAY,
        "2026-01-05T10:00": None,
        "30/02/2026": None,
        "5/1/2026": None,
    },
    parsing.parse_double: {
        "0.1": 0.1,
        "+.5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "1d": 1.0,
        "\t2f ": 2.0,
        "nAn": math.nan,
        "-Inf": -math.inf,
        "infinity": math.inf,
        "10%": None,
        "0x1p3": None,
        "1_0": None,
        ".": None,
    },
    parsing.parse_money: {
        "$1,234.50": 1234.5,
        "12,50": 1250.0,
        "$ 3": 3.0,
        "-$4": -4.0,
        "€5": None,
        "$": None,
    },
    parsing.parse_int: {
        "2": 2,
        "2.5": 2,
        "-2.9": -2,
        ".5": 0,
        "5.": 5,
        "+7": 7,
        "007": 7,
        "1e3": None,
        "NaN": None,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "1d": None,
        "٣": None,
    },
    parsing.parse_percentage: {
        "10%": 0.1,
        "7.5%": 0.075,
        "10 %": None,
        ".5%": None,
        "10": None,
    },
    parsing.written_shape: {"31/01/2026": "99/99/9999", "EUR 4,5": "A 9,9", "é1": "é9"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parser_returns_value_or_null(spark, parse, ansi):
    expected = {**CASES[parse], None: None}
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = dict(
            collect_sorted_rows(
                input_df.select("text", parse(col("text")).alias("value"))
            )
        )
    assert {text: repr(value) for text, value in parsed.items()} == {
        text: repr(value) for text, value in expected.items()
    }


def test_run_ids_use_utc_regardless_of_session_time_zone(spark):
    start = at(5, 23)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        result_df = spark.range(1).select(
            format_run_id(lit(start)).alias("run_id"),
            parse_run_id(lit("20260105_230000")).alias("start"),
            parse_run_id(lit("20260105_250000")).alias("no_such_hour"),
        )
        assert collect_sorted_rows(result_df) == [("20260105_230000", start, None)]
