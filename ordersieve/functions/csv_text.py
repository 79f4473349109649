"""Split CSV lines whose field count is not known in advance."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Contents of a double-quoted field: plain text, escaped characters or doubled quotes.
_QUOTED_TEXT = r'(?:[^"\\]++|\\.|"")*+'


def has_content(line: Column) -> Column:
    """Return whether a line contains anything other than ASCII whitespace."""
    # Fast path: most lines start with a visible character, so the comparison skips the regex.
    return (line >= "!") | line.rlike(r"\S")


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into an array of fields, keeping empty fields as ``''``.

    A double-quoted field may contain the separator, as well as backslash-escaped or doubled
    quotes. Unlike ``from_csv``, this needs no schema, so one query plan handles every layout.
    """
    plain_split = split(line, re.escape(separator))
    return when(line.contains('"'), _split_with_quotes(line, separator)).otherwise(
        plain_split
    )


def _split_with_quotes(line: Column, separator: str) -> Column:
    sep_regex = re.escape(separator)
    # A quote opens a field only if its closing quote is followed by a separator or end of line.
    opening_quote = rf'"(?={_QUOTED_TEXT}"(?:{sep_regex}|\z))'
    # Capture the quoted text after an opening quote, otherwise everything up to the next separator.
    field_regex = (
        rf'(?s){sep_regex}(?:{opening_quote})?((?<="){_QUOTED_TEXT}|[^{sep_regex}]*+)'
    )
    escaped_fields = regexp_extract_all(concat(lit(separator), line), lit(field_regex))

    # Lines never contain a newline, so join on one to unescape all fields at once.
    joined_fields = array_join(escaped_fields, "\n")
    for escaped_quote in ('""', '\\"'):
        joined_fields = replace(joined_fields, lit(escaped_quote), lit('"'))
    return split(joined_fields, "\n")
