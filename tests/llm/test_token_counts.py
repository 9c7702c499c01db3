from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citydesk.errors import InputError
from citydesk.llm.queries import document_token_counts
from citydesk.llm.token_counts import TokenizerFile, count_tokens
from citydesk.llm.workers import BoundedCache, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def make_reference_token_counter(name):
    if name == PIECES:
        processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_counts_match_tokenizer_library_for_edge_case_and_long_texts(
    docs_of, output, name
):
    rows = [*EDGE_CASE_DOCS, (9, generate_text(1, 30_000)), (10, "x" * 50_000)]
    reference_counter = make_reference_token_counter(name)
    counts_df = count_tokens(
        with_conflicting_columns(docs_of(rows)), resolve_tokenizer_path(name), output
    )
    expected = Counter(
        (row[0], reference_counter(row[1]), "mine", "mine") for row in rows
    )
    assert to_multiset(counts_df, "doc_id", "n_tokens", "content", "_hash") == expected


def test_only_distinct_cache_misses_are_appended(spark, docs_of, output, either_join):
    first_batch = [(1, "red fox"), (2, " red \n fox\t"), (3, "blue jay")]
    count_tokens(docs_of(first_batch), resolve_tokenizer_path(WORDS), output)
    assert spark.read.parquet(output).count() == 2
    counts_df = count_tokens(
        docs_of([*first_batch, (4, "a grey owl")]),
        resolve_tokenizer_path(WORDS),
        output,
    )
    assert spark.read.parquet(output).count() == 3
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == {
        1: 2,
        2: 2,
        3: 2,
        4: 3,
    }


def test_cache_hits_are_scoped_to_tokenizer(spark, docs_of, output):
    docs = docs_of([(1, "red fox")])
    count_tokens(docs, resolve_tokenizer_path(WORDS), f"{output}/true")
    fake_cache_df = spark.read.parquet(f"{output}/true").withColumn(
        "n_tokens", lit(77).cast("bigint")
    )
    fake_cache_df.write.partitionBy("tokenizer").parquet(f"{output}/forged")
    assert (
        count_tokens(docs, resolve_tokenizer_path(WORDS), f"{output}/forged")
        .first()
        .n_tokens
        == 77
    )
    assert (
        count_tokens(docs, resolve_tokenizer_path(BYTES), f"{output}/forged")
        .first()
        .n_tokens
        == 2
    )


def test_whitespace_is_normalised_only_when_tokenizer_ignores_it():
    tokenizer_files = [
        TokenizerFile.read(resolve_tokenizer_path(name))
        for name in (WORDS, BYTES, PIECES)
    ]
    assert [file.ignores_spacing for file in tokenizer_files] == [True, False, False]
    with pytest.raises(InputError):
        TokenizerFile.read(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_bounded_cache_respects_capacity_and_retains_earliest_keys():
    cache = BoundedCache(len, capacity=10)
    assert [cache[str(i)] for i in range(200)] == [len(str(i)) for i in range(200)]
    assert cache["y" * 1000] == 1000
    assert len(cache) <= 10 and "0" in cache and "y" * 1000 not in cache


def test_handles_empty_table(docs_of, output):
    assert (
        count_tokens(docs_of([]), resolve_tokenizer_path(WORDS), output).collect() == []
    )


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    reference_counter = make_reference_token_counter(WORDS)
    doc_stats = [
        (doc_id, len(text.encode()), reference_counter(text))
        for doc_id, text in sample_texts.items()
    ]
    expected = Counter((*stats, stats[2] > 2048) for stats in doc_stats)
    assert to_multiset(document_token_counts(spark, sample_dir)) == expected
