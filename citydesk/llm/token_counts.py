"""Cached token counting, so each distinct text is encoded once per tokenizer version.

The cache is a Parquet table of (`content` digest, `n_tokens`), partitioned by tokenizer digest.
Cache misses are detected from digests alone; texts are never grouped or sorted.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    regexp_replace,
    sha2,
    trim,
    unhex,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citydesk.errors import InputError
from citydesk.llm.columns import sanitize_text, with_computed_column
from citydesk.llm.workers import BoundedCache, WorkerSingleton
from citydesk.operators.frames import unique_column_name
from citydesk.operators.joins import join_summary, hint_lookup_join, hint_shuffle_join
from citydesk.storage import Folder, scratch_table

CACHE_SCHEMA = "content binary, n_tokens bigint"

# Tokenizer library for each file extension.
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Normalizers that process each word independently, and pre-tokenizers that discard whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _supports_per_word_counting(config: dict) -> bool:
    """Return whether a text's token count is guaranteed to equal the sum of its per-word counts."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and any(step in _WORD_SPLITTERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            char.isspace()
            for token in config["added_tokens"]
            for char in token["content"]
        )
    )


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file and the library that loads it."""

    library: str
    content: bytes
    ignores_spacing: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        if (library := _LIBRARIES.get(Path(path).suffix)) is None:
            raise InputError(f"{path} is neither a .json nor a .model tokenizer")
        content = Path(path).read_bytes()
        per_word = library == "tokenizers" and _supports_per_word_counting(
            json.loads(content)
        )
        return cls(library, content, per_word)

    def digest(self) -> str:
        """Return a hash of the file contents and the tokenizer library's name and version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def normalized(self, text: Column) -> Column:
        """Collapse and trim ASCII whitespace if this tokenizer ignores spacing."""
        return (
            trim(regexp_replace(text, _IRREGULAR_WHITESPACE, " "))
            if self.ignores_spacing
            else text
        )


def _build_token_counter(
    library: str, content: bytes, per_word: bool
) -> Callable[[str], int]:
    if library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    if not per_word:
        return count
    word_cache = BoundedCache(count)
    return lambda text: sum(map(word_cache.__getitem__, text.split(" ")))


def _token_count_column(
    spark: SparkSession, tokenizer: TokenizerFile, text: Column
) -> Column:
    library = tokenizer.library
    per_word = tokenizer.ignores_spacing
    counter = WorkerSingleton(
        spark,
        tokenizer.content,
        lambda content: _build_token_counter(library, content, per_word),
    )

    @arrow_udf("bigint")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        count = counter.get()
        return pa.array([count(text.as_py()) for text in texts], pa.int64())

    return count_batch_tokens(text)


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if not Folder(spark, cache_path).has(""):
        return spark.createDataFrame([], CACHE_SCHEMA).limit(0)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)


def _content_digest(normalized: Column) -> Column:
    return unhex(sha2(normalized, 256))


def _append_cache_misses(
    texts: DataFrame, tokenizer: TokenizerFile, cache_path: str
) -> None:
    """Tokenize one representative row (`carrier`) per uncached digest and append the counts."""
    spark = texts.sparkSession
    texts = with_computed_column(texts, "content", _content_digest(col("text")))
    texts = texts.withColumn("carrier", xxhash64("id", "content"))
    representative_keys = scratch_table(
        texts.groupBy("content")
        .agg(F.min("carrier").alias("carrier"))
        .join(
            hint_shuffle_join(_read_cached_counts(spark, cache_path)),
            "content",
            "left_anti",
        )
        .select("carrier")
    )
    if representative_keys.isEmpty():
        return
    misses = texts.join(
        hint_lookup_join(representative_keys, row_bytes=16), "carrier", "left_semi"
    )
    counts = misses.select(
        "content", _token_count_column(spark, tokenizer, col("text")).alias("n_tokens")
    )
    counts.distinct().write.mode("append").parquet(cache_path)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, encoded without adding special tokens.

    The tokenizer is a `tokenizers` (.json) or `sentencepiece` (.model) file. Missing counts are
    first appended to the cache at `cache_dir`. The cache supports one writer at a time and remains
    valid if a run is interrupted.

    All rows are returned, including duplicates and null ids. Null or empty text has 0 tokens, long
    text is never truncated, and an existing `n_tokens` column is replaced.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache_path = f"{cache_dir}/tokenizer={tokenizer.digest()}"
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    normalized = with_computed_column(texts, "text", tokenizer.normalized(col("text")))
    _append_cache_misses(normalized, tokenizer, cache_path)

    join_key = unique_column_name(docs, "content")
    counts = (
        _read_cached_counts(docs.sparkSession, cache_path)
        .groupBy(col("content").alias(join_key))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    keyed_docs = with_computed_column(
        docs,
        join_key,
        _content_digest(tokenizer.normalized(sanitize_text(text_column))),
    )
    return join_summary(keyed_docs.drop("n_tokens"), counts, [join_key], "left").drop(
        join_key
    )
