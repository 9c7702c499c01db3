"""Semi join against an allowlist too large to broadcast, using a Bloom filter to reduce shuffle.

A Bloom filter of the allowlist is small enough to broadcast. It drops most non-matching rows at the
scan, and an exact join then removes the false positives. Spark only injects its own runtime Bloom
filter when the list comes directly from a filtered scan of a few megabytes.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from citydesk.operators.frames import unique_column_name
from citydesk.operators.joins import hint_shuffle_join
from citydesk.storage import scratch_table

# These settings give a false positive rate of about 0.5%.
BITS_PER_KEY = 16
_N_HASHES = 5

# Maximum filter size in 64-bit words. The false positive rate rises beyond 8 million keys.
MAX_WORDS = 1 << 21


def _word_and_mask(keys: Sequence[str], n_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. All its bits share a word, so one lookup suffices."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(_N_HASHES)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, pos) for pos in positions),
    )
    return shiftrightunsigned(key_hash, 32) % n_words, mask


def apply_bloom_filter(
    df: DataFrame, allowlist: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose `keys` are in the materialised `allowlist`, plus some false positives."""
    n_words = min(math.ceil((allowlist.count() + 1) * BITS_PER_KEY / 64), MAX_WORDS)
    word_index, mask = _word_and_mask(keys, n_words)
    index_column = unique_column_name(df, "word_no")
    word_column = unique_column_name(df, "word")
    bloom_filter = allowlist.groupBy(word_index.alias(index_column)).agg(
        bit_or(mask).alias(word_column)
    )
    might_contain = (word_index == col(index_column)) & (
        col(word_column).bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def filter_by_allowlist(
    df: DataFrame, allowlist: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose `keys` are in an allowlist of any size, preserving duplicates in `df`.

    Keys that contain a null never match.
    """
    cast_keys = (col(key).try_cast(df.schema[key].dataType) for key in keys)
    allowed_keys = scratch_table(allowlist.select(*cast_keys).dropna())
    return apply_bloom_filter(df, allowed_keys, keys).join(
        hint_shuffle_join(allowed_keys), list(keys), "left_semi"
    )
