import hashlib
import struct
import sys
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from citydesk.llm import bpe
from citydesk.llm.bpe import (
    SPLIT_PATTERN,
    decode,
    encode,
    merge_piece,
    parse_ranks,
    round_trip,
)
from citydesk.llm.queries import document_encodings
from citydesk.llm.settings import ENCODING_RANKS
from citydesk.llm.workers import PackedCache, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@cache
def library():
    ranks = parse_ranks(Path(resolve_tokenizer_path(ENCODING_RANKS)).read_bytes())
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def naive_bpe_encode(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", max_size=40),
)
def test_segment_tree_merge_matches_naive_bpe(tokens, piece):
    ranks = SINGLE_BYTES | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    assert merge_piece(piece.encode(), ranks) == naive_bpe_encode(piece.encode(), ranks)


def test_equal_ranks_merge_left_to_right():
    assert merge_piece(b"aaaaa", SINGLE_BYTES | {b"aa": 256}) == [256, 256, ord("a")]


def test_codec_does_not_retain_objects_per_rare_piece():
    codec = bpe._Codec(
        Path(resolve_tokenizer_path(ENCODING_RANKS)).read_bytes(), SPLIT_PATTERN
    )
    texts = [
        " ".join(map(str, range(start, start + 1_000)))
        for start in range(0, 250_000, 1_000)
    ]
    column = pa.array(texts)
    blocks_before = sys.getallocatedblocks()
    first_result = codec.encode(column)
    assert sys.getallocatedblocks() - blocks_before < 200_000
    expected = [library().encode_ordinary(text) for text in texts]
    assert first_result.to_pylist() == codec.encode(column).to_pylist() == expected


def test_packed_cache_memoizes_and_stays_correct_on_overflow():
    computed_keys = []
    packed_cache = PackedCache(
        lambda key: computed_keys.append(key) or key[::-1] * 2, n_bytes=600
    )
    keys = [b"", b"\0", b"\0\0", b"\xff" * 85, *(b"%d" % i for i in range(1_000))]
    for key in keys:
        assert packed_cache[key] == packed_cache[key] == key[::-1] * 2
    assert computed_keys == keys
    assert all(
        packed_cache[key] == key[::-1] * 2 for key in [*reversed(keys), b"long" * 200]
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(docs_of):
    rows = [
        *EDGE_CASE_DOCS,
        (9, generate_text(1, 30_000)),
        (10, "ab" * 20_000),
        (11, " " * 5_000 + "x"),
    ]
    path = resolve_tokenizer_path(ENCODING_RANKS)
    result = decode(
        encode(with_conflicting_columns(docs_of(rows)), path), path
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    for row in result:
        assert row.token_ids == library().encode_ordinary(row.text or "")
        assert (row.decoded, row.tokens) == ((row.text or "").encode(), "mine")


def test_round_trip_matches_separate_encode_and_decode(docs_of):
    path = resolve_tokenizer_path(ENCODING_RANKS)
    result = round_trip(
        encode(with_conflicting_columns(docs_of(EDGE_CASE_DOCS)), path), path
    ).collect()
    assert len(result) == len(EDGE_CASE_DOCS)
    for row in result:
        assert row.packed_ids == struct.pack(f"<{len(row.token_ids)}I", *row.token_ids)
        assert row.decoded == (row.text or "").encode()


def test_unknown_and_null_ids_decode_to_null(spark):
    rows = [
        (None,),
        ([],),
        ([10**6],),
        ([-1],),
        ([5, None],),
        (library().encode("ok then"),),
    ]
    encoded_df = spark.createDataFrame(rows, "token_ids array<int>").coalesce(1)
    decoded = [
        row.decoded
        for row in decode(encoded_df, resolve_tokenizer_path(ENCODING_RANKS)).collect()
    ]
    assert decoded == [None, b"", None, None, None, b"ok then"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks(b"YQ== 0\n")


def test_empty_input_returns_no_rows(docs_of):
    path = resolve_tokenizer_path(ENCODING_RANKS)
    assert decode(encode(docs_of([]), path), path).collect() == []


def test_sample_corpus_is_encoded_once_without_shuffle(spark, sample_dir, sample_texts):
    expected = Counter()
    for doc_id, text in sample_texts.items():
        ids = library().encode_ordinary(text)
        hash_inputs = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        expected[
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        ] += 1
    result_df = document_encodings(spark, sample_dir)
    assert to_multiset(result_df) == expected
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("both_ways(") == 1 and "Exchange" not in plan
