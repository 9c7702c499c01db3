"""Byte-level BPE encoding and decoding using a merge rank file.

A rank file has one token per line: its base64-encoded bytes, a space, and its rank (the token id).
"""

import base64
from array import array
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from citydesk.llm.columns import sanitize_text, with_computed_column
from citydesk.llm.workers import (
    BoundedCache,
    PackedCache,
    WorkerSingleton,
    release_memory,
)
from citydesk.operators.frames import unique_column_name

# Pre-tokenize into contractions, words, numbers, symbols and whitespace. Merges never cross pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for a pair that is not in the vocabulary. Greater than any valid rank.
_NO_RANK = 1 << 24

# Maximum number of result rows that a worker holds in memory at once.
_BATCH_ROWS = 256

# Enough cached pieces to cover most of a text. Rarer pieces fall back to the packed cache.
_PIECE_CACHE_SIZE = 80_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if not all(0 <= rank < _NO_RANK for rank in ranks.values()):
        raise ValueError(f"Ranks must lie between 0 and {_NO_RANK - 1}")
    return ranks


def _update_segment_tree(tree: list[int], node: int, key: int) -> None:
    """Set a segment tree leaf and propagate the minimum upward until it stops changing."""
    while tree[node] != key:
        tree[node] = key
        if node == 1:
            return
        if (sibling := tree[node ^ 1]) < key:
            key = sibling
        node >>= 1


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece by merging the leftmost lowest-ranked pair until no merge is possible.

    Uses a segment tree with one leaf per byte. The leaf at a token's start holds
    `rank * n + position` for merging that token with the next, so the root identifies the next
    merge. Each merge updates three leaves, so a piece of n bytes takes O(n log n) time.
    """
    get_rank, n = ranks.get, len(piece)
    if (token_id := get_rank(piece)) is not None:
        return [token_id]
    sentinel = _NO_RANK * n
    leaves = [get_rank(piece[i : i + 2], _NO_RANK) * n + i for i in range(n - 1)]
    tree = [sentinel] * n + leaves + [sentinel]
    for node in range(n - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    next_start = list(range(1, n + 1))
    prev_start = list(range(-1, n))
    while n and tree[1] < sentinel:
        left = tree[1] % n
        right = next_start[left]
        end = next_start[left] = next_start[right]
        prev_start[end] = left
        _update_segment_tree(tree, n + right, sentinel)
        if (start := prev_start[left]) >= 0:
            _update_segment_tree(
                tree, n + start, get_rank(piece[start:end], _NO_RANK) * n + start
            )
        rank = (
            get_rank(piece[left : next_start[end]], _NO_RANK) if end < n else _NO_RANK
        )
        _update_segment_tree(tree, n + left, rank * n + left)

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class _Codec:
    """BPE encoder and decoder for one vocabulary, operating on Arrow arrays."""

    def __init__(self, rank_file: bytes, pattern: str):
        ranks = parse_ranks(rank_file)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.binary()
        )
        self._split = regex.compile(pattern).findall
        packed_cache = PackedCache(
            lambda piece: array("i", merge_piece(piece, ranks)).tobytes()
        )
        self._ids_of = BoundedCache(
            lambda piece: packed_cache[piece.encode()], _PIECE_CACHE_SIZE
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for text in texts:
            pieces = self._split(text.as_py(), concurrent=False)
            ids.frombytes(b"".join(map(self._ids_of.__getitem__, pieces)))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(is_in_range, ids, None))
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        return pc.binary_join(token_lists, b"")


def _load_shared_codec(
    spark: SparkSession, ranks_path: str, pattern: str
) -> WorkerSingleton[_Codec]:
    """Create a per-worker codec, validating the rank file and pattern before any task starts."""
    if regex.compile(pattern).groups:
        raise ValueError("The split pattern must have no capturing group")
    content = Path(ranks_path).read_bytes()
    parse_ranks(content)
    return WorkerSingleton(spark, content, lambda rank_file: _Codec(rank_file, pattern))


def _slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from (
            batch.slice(i, _BATCH_ROWS) for i in range(0, len(batch), _BATCH_ROWS)
        )
        release_memory()


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text into a `token_ids` column, in one pass without a shuffle.

    Each match of `pattern`, which must have no capturing group, is encoded independently. Strings
    that look like special tokens are treated as ordinary text.

    All rows are returned, including duplicates. A null or empty text yields an empty list, pairs of
    equal rank merge left to right, and an existing `token_ids` column is replaced.
    """
    codec = _load_shared_codec(docs.sparkSession, ranks_path, pattern)

    @arrow_udf("array<int>")
    def encode_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(codec.get().encode, _slice_batches(texts))

    return with_computed_column(
        docs, "token_ids", encode_udf(sanitize_text(text_column))
    )


def decode(
    encoded: DataFrame, ranks_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a binary `decoded` column, in one pass without a shuffle.

    All rows are returned. An empty list yields empty bytes. A list that is null, or contains a null
    or unknown id, yields null. An existing `decoded` column is replaced.
    """
    codec = _load_shared_codec(encoded.sparkSession, ranks_path, SPLIT_PATTERN)

    @arrow_udf("binary")
    def decode_udf(id_lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(codec.get().decode, _slice_batches(id_lists))

    return with_computed_column(encoded, "decoded", decode_udf(ids_column))


def round_trip(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add `packed_ids` and `decoded` by encoding and then decoding in the same Python worker.

    Ids are packed as little-endian unsigned 32-bit integers, the format training loaders read.
    Rows, nulls, ties and existing columns are handled as in `encode` and `decode`.
    """
    codec = _load_shared_codec(docs.sparkSession, ranks_path, pattern)

    @arrow_udf("struct<packed_ids: binary, decoded: binary>")
    def round_trip_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in map(codec.get().encode, _slice_batches(texts)):
            packed = pa.array(
                [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]
            )
            results = {"packed_ids": packed, "decoded": codec.get().decode(id_lists)}
            yield pa.record_batch(results).to_struct_array()

    struct_column = unique_column_name(docs, "both_ways")
    results = {name: col(struct_column)[name] for name in ("packed_ids", "decoded")}
    with_struct = with_computed_column(
        docs, struct_column, round_trip_udf(sanitize_text(text_column))
    )
    return with_struct.withColumns(results).drop(struct_column)
