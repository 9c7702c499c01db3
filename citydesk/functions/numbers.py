"""Strict parsing and formatting of numeric strings.

Spark's casts accept `NaN`, `5d` and surrounding whitespace, so every parser validates the format
before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    isnull,
    lit,
    nanvl,
    regexp_extract,
    when,
)

from citydesk.functions.text import empty_as_null, null_unless_matches

_DOLLARS_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"
_DECIMAL_PATTERN = rf"[+-]?{_DOLLARS_PATTERN}(?:[eE][+-]?\d++)?"
_IDENTIFIER_PATTERN = r"\d{1,18}"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def nan_as_null(number: Column | str) -> Column:
    return nanvl(number, lit(None))


def _to_finite_double(numeric_text: Column) -> Column:
    number = numeric_text.try_cast("double")
    return when(is_finite(number), number)


def parse_number(text: Column | str) -> Column:
    """Parse a finite number with optional sign and exponent, returning null if invalid."""
    return _to_finite_double(null_unless_matches(text, _DECIMAL_PATTERN))


def parse_measure(text: Column | str) -> Column:
    """Parse a spreadsheet cell like `parse_number`, but allow surrounding whitespace."""
    numeric_text = regexp_extract(
        text, rf"\A{_WHITESPACE_PATTERN}({_DECIMAL_PATTERN}){_WHITESPACE_PATTERN}\z", 1
    )
    return _to_finite_double(empty_as_null(numeric_text))


def parse_identifier(text: Column | str) -> Column:
    """Parse an ID of 1 to 18 digits as a bigint, returning null if invalid."""
    return null_unless_matches(text, _IDENTIFIER_PATTERN).try_cast("bigint")


def parse_cost(text: Column | str) -> Column:
    """Parse a dollar amount consisting of digits and an optional decimal point.

    Values with signs, exponents or thousands separators return null.
    """
    return null_unless_matches(text, _DOLLARS_PATTERN).try_cast("double")


def format_cost(text: Column | str) -> Column:
    """Format a cost like `1,234,568`, rounded half-even; `0` if null and `Unknown` if invalid."""
    numeric_text = null_unless_matches(text, _DOLLARS_PATTERN)
    return coalesce(
        format_number(numeric_text.try_cast("decimal(38, 18)"), 0),
        format_number(numeric_text.try_cast("double"), 0),
        when(isnull(text), "0").otherwise("Unknown"),
    )
