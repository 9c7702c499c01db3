"""Word, character and repetition counts for a text, computed as one native column expression."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from citydesk.llm.columns import WORD_PATTERN, let, extract_words

# Regex for each character count. None overlaps `_PLAIN_TEXT_PATTERN`, which is stripped first.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_punctuation": r"\p{P}",
    "n_digits": r"[0-9]",
}
_PLAIN_TEXT_PATTERN = "[a-z ]+"

# The prefilter packs each n-gram into one integer: its hash in the high bits and its start
# position in this many low bits.
_START_BITS = 30


def _candidate_ngram_starts(words: Column, ngram_size: int) -> Column:
    """Return the start positions of n-grams that share a hash with another n-gram."""

    def build_sorted_keys(hashes: Column) -> Column:
        def pack_key(first_hash: Column, start: Column) -> Column:
            shifted_hashes = (
                shiftleft(hashes[start + i], i) for i in range(1, ngram_size)
            )
            ngram_hash = reduce(
                lambda a, b: a.bitwiseXOR(b), shifted_hashes, first_hash
            )
            return ngram_hash.bitwiseAND(-1 << _START_BITS) + start

        n_ngrams = greatest(size(hashes) - ngram_size + 1, lit(0))
        return sort_array(transform(F.slice(hashes, 1, n_ngrams), pack_key))

    def keep_duplicates(keys: Column) -> Column:
        def matches_neighbor(key: Column, index: Column) -> Column:
            prev_diff, next_diff = (
                key.bitwiseXOR(get(keys, index + offset)) for offset in (-1, 1)
            )
            return (shiftright(prev_diff, _START_BITS) == 0) | (
                shiftright(next_diff, _START_BITS) == 0
            )

        return F.filter(keys, matches_neighbor)

    candidates = let(
        let(transform(words, lambda word: xxhash64(word)), build_sorted_keys),
        keep_duplicates,
    )
    return transform(
        candidates, lambda key: key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
    )


def _repeated_ngram_starts(words: Column, starts: Column, ngram_size: int) -> Column:
    """Return the sorted start positions of repeated n-grams. Sorting makes duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        text = concat_ws(" ", *(words[start + i] for i in range(ngram_size)))
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def matches_neighbor(ngram: Column, index: Column) -> Column:
            prev_text = get(ngrams, index - 1).text
            next_text = get(ngrams, index + 1).text
            return ngram.text.eqNullSafe(prev_text) | ngram.text.eqNullSafe(next_text)

        return F.filter(ngrams, matches_neighbor)["start"]

    return sort_array(
        let(sort_array(transform(starts, build_ngram)), find_duplicate_starts)
    )


def _count_covered_words(starts: Column, ngram_size: int) -> Column:
    """Count the words covered by the n-grams at the sorted `starts`, counting overlaps once."""
    word_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(ngram_size)),
    )
    return aggregate(
        word_counts, lit(0).cast("bigint"), lambda total, n_words: total + n_words
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count words in repeated n-grams: prefilter by hash, then compare text, both in O(n log n)."""
    repeated_starts = _repeated_ngram_starts(
        words, _candidate_ngram_starts(words, ngram_size), ngram_size
    )
    return let(repeated_starts, lambda starts: _count_covered_words(starts, ngram_size))


def compute_text_metrics(text: Column, repeat_window: int | None = None) -> Column:
    """Return a struct of word, line and character counts.

    The fields are `n_words`, `word_chars`, `n_lines`, `n_dup_lines` and the keys of
    `CHARACTER_CLASSES`. Only lines containing a word are counted, and a line is a duplicate if it
    equals an earlier one. If `repeat_window` is set, the struct also has `n_repeat_words`: the
    number of words covered by n-grams of that size that occur more than once in the text.
    """

    def build_metrics(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(concat_ws("", parts.words)),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
        }
        counts |= {
            name: regexp_count(parts.marks, lit(pattern))
            for name, pattern in CHARACTER_CLASSES.items()
        }
        if repeat_window:
            counts["n_repeat_words"] = _count_repeated_words(parts.words, repeat_window)
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    parts = struct(
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, _PLAIN_TEXT_PATTERN, "").alias("marks"),
    )
    return let(parts, build_metrics)
