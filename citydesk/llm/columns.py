"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Estimated broadcast size of a document key, including row overhead.
DOCUMENT_KEY_BYTES = 64


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies and orders documents even when ids are null or duplicated.

    Keys sort by id (nulls last), then by text hash. Rows that match on both share a key.
    """
    return struct(
        isnull(id_column).alias("lacks_id"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once per row.

    Spark would otherwise inline the expression at every use, including inside higher-order array
    functions, where it would be re-evaluated for every element.
    """
    return transform(array(value), body)[0]


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing downstream filters and joins from recomputing it."""
    return df.withColumn(name, explode(array(value)))
