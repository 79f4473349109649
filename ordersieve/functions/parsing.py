"""Parse dates and numbers from string columns.

Unparseable values become null regardless of the session's ANSI mode. Each cast is guarded by a
regex because Spark's casts accept more than order files allow (hexadecimal doubles, dates without
a day), and because a failed cast incurs the cost of an exception.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

DECIMAL_NOTATION = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DOUBLE = rf"(?i)^\s*+(?:[+-]?(?:{DECIMAL_NOTATION}[df]?|inf(?:inity)?)|nan)\s*+\z"
_DECIMAL_WITH_INTEGER_PART = r"^\s*+[+-]?\d++\.?\d*+\s*+\z"
_FRACTION_ONLY = r"^\s*+[+-]?\.\d++\s*+\z"
_PERCENTAGE = r"^\d++(?:\.\d++)?%\z"

# Other date formats used by upstream sources, each mapped to its year-month-day replacement.
_ALTERNATE_DATE_FORMATS = {
    r"^(\d\d)/(\d\d)/(\d{4})\z": "$3-$2-$1",
    r"^(\d{4})/(\d\d)/(\d\d)\z": "$1-$2-$3",
    r"^(\d{4})(\d\d)(\d\d)\z": "$1-$2-$3",
    r"^(\d{4})-(\d\d?)-(\d\d?)\z": "$1-$2-$3",
    r"(?s)^(\d{4})-(\d\d)-(\d\d) .*": "$1-$2-$3",
}


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_date_leniently(text: Column) -> Column:
    """Parse a valid calendar date in any format that upstream sources are known to use."""
    normalized = coalesce(
        *[
            when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
            for pattern, replacement in _ALTERNATE_DATE_FORMATS.items()
        ]
    )
    return regexp_replace(normalized, "^0000-.*", "").try_cast("date")


def parse_double(text: Column) -> Column:
    """Parse a double in decimal or scientific notation, including NaN and infinity."""
    return when(text.rlike(_DOUBLE), text.try_cast("double"))


def parse_money(text: Column) -> Column:
    """Parse a double after removing all dollar signs and commas."""
    return parse_double(replace(replace(text, lit("$")), lit(",")))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with no exponent, truncating any fraction (``2.5`` becomes 2)."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(_DECIMAL_WITH_INTEGER_PART), integer_part).when(
        text.rlike(_FRACTION_ONLY), 0
    )


def parse_percentage(text: Column) -> Column:
    """Parse a percentage such as ``7.5%`` into a fraction."""
    percent = substring_index(text, "%", 1).try_cast("double")
    return when(text.rlike(_PERCENTAGE), percent / 100)


def written_shape(text: Column) -> Column:
    """Return a format mask, with ``9`` per ASCII digit and one ``A`` per run of ASCII letters."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "A"), "[0-9]", "9")
