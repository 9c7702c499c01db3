"""Trimming, case conversion and key normalization for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    rlike,
    substr,
    substring,
    upper,
    when,
)

# Characters with the Unicode White_Space property. Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder displayed when a column is missing from the source schema.
NOT_AVAILABLE = "Not Available"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_key(text: Column | str) -> Column:
    """Trim and lowercase text for use as a comparison key."""
    return lower(strip(text))


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null."""
    column = col(text) if isinstance(text, str) else text
    return when(column.rlike(rf"\A(?:{pattern})\z"), column)


def fill_null(text: Column | str, default: str) -> Column:
    """Replace null with `default`, leaving empty strings unchanged."""
    return coalesce(text, lit(default))


def title_case(text: Column | str) -> Column:
    """Capitalize every sequence of letters: `o'farrell 3RD` becomes `O'Farrell 3Rd`.

    `initcap` treats only spaces as word boundaries. For text with other boundaries, a temporary
    space is inserted before each letter sequence and removed afterwards.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    titled = regexp_replace(initcap(spaced), r" (?=\p{L})", "")
    return when(rlike(text, lit(r"[^ \p{L}]\p{L}")), titled).otherwise(initcap(text))


def humanize_code(code: Column | str) -> Column:
    """Convert a snake_case code to sentence case: `loose_GARBAGE` becomes `Loose garbage`."""
    words = replace(code, lit("_"), lit(" "))
    return concat(upper(substring(words, 1, 1)), lower(substr(words, lit(2))))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any column is null."""
    return concat(*(lit(part) if isinstance(part, str) else part for part in parts))
