"""Column expressions for matching and normalizing input file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    rlike,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)

INPUT_PATTERN = "*.csv"

# A bracketed character class, one or more asterisks, or any single character.
_GLOB_TOKEN = r"(?s)\[!?+.[^\]]*]|\*+|."


def is_input_name(file_name: Column) -> Column:
    """Return whether a full-folder run reads the file: it matches ``*.csv`` and is not hidden."""
    return file_name.endswith(".csv") & ~file_name.startswith(".")


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def uri_to_path(uri: Column | str) -> Column:
    """Decode a percent-encoded Spark file URI, preserving plus signs, which Spark leaves as is."""
    without_empty_host = replace(uri, lit(":///"), lit(":/"))
    return url_decode(replace(without_empty_host, lit("+"), lit("%2B")))


def report_key(file_name: Column | str) -> Column:
    """Strip a file name's extension and sanitize the rest for use as a report or folder name.

    Keys can collide: ``a b.csv`` and ``a_b.csv`` both map to ``a_b``.
    """
    return regexp_replace(
        regexp_replace(file_name, r"\.[^.]*\z", ""), r"[^A-Za-z0-9_-]", "_"
    )


def per_file_folder_name(file_name: Column) -> Column:
    """Return the report key, appending a hash of the file name if the key alone is ambiguous."""
    key = report_key(file_name)
    key_with_hash = concat_ws(".", key, lower(F.hex(xxhash64(file_name))))
    return when(file_name.rlike(r"^[A-Za-z0-9_-]+\.csv\z"), key).otherwise(
        key_with_hash
    )


def matches_glob(file_name: Column, pattern: str) -> Column:
    """Return whether a file name matches a glob pattern; see ``glob_to_regex``."""
    return rlike(file_name, glob_to_regex(lit(pattern)))


def glob_to_regex(pattern: Column) -> Column:
    """Convert a glob pattern to a regex, supporting ``*``, ``?``, ``[a-z]`` and ``[!a-z]``.

    Matching is case-sensitive, and dotfiles match only patterns that start with a dot.
    """
    regex_parts = transform(
        regexp_extract_all(pattern, lit(_GLOB_TOKEN), 0), _glob_token_to_regex
    )
    dotfile_guard = when(pattern.startswith("."), "").otherwise(r"(?!\.)")
    return format_string(r"(?s)^%s%s\z", dotfile_guard, array_join(regex_parts, ""))


def _glob_token_to_regex(token: Column) -> Column:
    def to_char_range(item: Column) -> Column:
        low = left(item, lit(1))
        high = right(item, lit(1))
        return when(
            low <= high,
            concat_ws("-", _escape_code_point(low), _escape_code_point(high)),
        )

    char_class = regexp_extract(token, r"(?s)^\[!?+(.*)]\z", 1)
    ranges = transform(
        regexp_extract_all(char_class, lit("(?s).(?:-.)?"), 0), to_char_range
    )
    ranges = array_join(ranges, "")
    is_negated = token.startswith("[!")
    return (
        when(token.startswith("*"), ".*")
        .when(token == "?", ".")
        .when(length(token) == 1, _escape_code_point(token))
        .when(ranges == "", when(is_negated, ".").otherwise("(?!)"))
        .otherwise(format_string("[%s%s]", when(is_negated, "^").otherwise(""), ranges))
    )


def _escape_code_point(character: Column) -> Column:
    return format_string(r"\x{%x}", F.ascii(character))
