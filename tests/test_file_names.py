"""Tests for glob matching and file name sanitization. All file names are synthetic."""

from fnmatch import fnmatchcase

from pyspark.sql.functions import array, col

from ordersieve.functions.file_names import (
    matches_glob,
    per_file_folder_name,
    report_key,
)
from tests.support import collect_sorted_rows

NAMES = [
    "a.csv",
    "a.CSV",
    "a b.csv",
    "a_b.csv",
    "ab.csv",
    "b.csv",
    ".a.csv",
    "a+b(1).csv",
    "[a].csv",
    "é😀.csv",
    "a.csv.tmp",
    "a-b.csv",
    "]",
    "^",
    "!",
    "no_dot",
    "a\nb.csv",
]
PATTERNS = [
    "*",
    "*.csv",
    ".*",
    "?.csv",
    "a?b.csv",
    "??.csv",
    "[ab].csv",
    "[!a].csv",
    "[a-b]*",
    "[b-a]*",
    "[[]a].csv",
    "a+b(1).csv",
    "[]]",
    "[!]]",
    "[^]",
    "[!",
    "a[-]b.csv",
    "a[ -]b.csv",
    "**.tmp",
    "",
]


def names(spark):
    return spark.createDataFrame([(name,) for name in NAMES], "name string")


def test_glob_matching_follows_shell_semantics(spark):
    matches = array(*[matches_glob(col("name"), pattern) for pattern in PATTERNS])
    for name, match_flags in collect_sorted_rows(
        names(spark).select("name", matches.alias("found"))
    ):
        for pattern, matched in zip(PATTERNS, match_flags, strict=True):
            is_visible = pattern.startswith(".") or not name.startswith(".")
            assert matched == (is_visible and fnmatchcase(name, pattern)), (
                name,
                pattern,
            )


def test_report_keys_are_sanitized_but_may_collide(spark):
    keys = dict(
        collect_sorted_rows(
            names(spark).select("name", report_key("name").alias("key"))
        )
    )
    assert keys["a b.csv"] == keys["a_b.csv"] == "a_b"
    assert (keys["é😀.csv"], keys["a.csv.tmp"], keys["no_dot"]) == (
        "__",
        "a_csv",
        "no_dot",
    )


def test_per_file_folder_names_are_unique(spark):
    folder_col = per_file_folder_name(col("name")).alias("folder")
    folders = dict(collect_sorted_rows(names(spark).select("name", folder_col)))
    assert len(set(folders.values())) == len(NAMES)
    assert folders["a_b.csv"] == "a_b"
