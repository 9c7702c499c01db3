"""Queries that run each operator on a full table with production settings and return a report.

The input folder holds `documents`, `pages`, `embeddings` and `benchmark`, each as `NAME.parquet`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    url_decode,
    when,
)

from citydesk.llm import (
    bpe,
    conversations,
    embedding_dedup,
    html_extraction,
    lexical_search,
    line_dedup,
    mixing,
    pii,
    quality,
    settings,
    sharding,
    simhash,
    token_counts,
    warc_captures,
    warc_reader,
    warc_writer,
)
from citydesk.llm.columns import sanitize_text
from citydesk.llm.workers import resolve_tokenizer_path
from citydesk.operators.joins import hint_shuffle_join
from citydesk.storage import new_scratch_folder


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def document_token_counts(
    spark: SparkSession,
    input_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    Without a `cache_dir` the cache starts empty and every distinct text is encoded.
    """
    docs = read_table(spark, input_dir, "documents")
    counts_df = token_counts.count_tokens(
        docs.withColumn("n_bytes", octet_length(sanitize_text("text")).cast("bigint")),
        resolve_tokenizer_path(settings.COUNTING_TOKENIZER, tokenizer_dir),
        cache_dir or new_scratch_folder(spark),
    )
    over_limit = col("n_tokens") > settings.CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def page_main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = html_extraction.extract_main_text(read_table(spark, input_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's `packed_ids`, token count, and digests of the ids and decoded text."""
    return bpe.round_trip(
        docs, resolve_tokenizer_path(settings.ENCODING_RANKS, tokenizer_dir)
    ).select(
        "doc_id",
        (length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def document_encodings(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests for verifying each document's encode/decode round trip."""
    docs = read_table(spark, input_dir, "documents")
    return encode_with_digests(docs, tokenizer_dir).drop("packed_ids")


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to shards balanced by bytes, co-locating identical texts.

    `grown_shard` is null because byte-balanced packing is recomputed when a shard is added.
    """
    docs = read_table(spark, input_dir, "documents")
    return sharding.assign_shards(docs, n_shards=settings.N_SHARDS).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def document_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the training mix, budgeted in words, with one row each time a document is sampled."""
    docs = settings.with_domain(read_table(spark, input_dir, "documents"))
    counts_df = docs.withColumn("n_tokens", mixing.n_words())
    return mixing.mix_sources(counts_df, settings.TRAINING_MIX, "n_tokens").select(
        "doc_id",
        *settings.TRAINING_MIX.levels,
        "n_tokens",
        "epoch",
        "draw",
        "leaf_quota",
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and outlier signals."""
    return quality.evaluate_quality(read_table(spark, input_dir, "documents")).select(
        *("doc_id", *quality.MEASURES, "base_failed", "kept"),
        array_join("outlying", ",").alias("outlying"),
    )


def documents_without_repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text after line dedup, its length, and the number of lines removed."""
    return line_dedup.drop_repeated_lines(
        read_table(spark, input_dir, "documents")
    ).select(
        "doc_id",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_removed_lines",
    )


def document_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, input_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's count of same-label near-duplicates, its group, and whether it is kept.

    `recall` is the index's recall against brute force, or null if no sampled vector has a match.
    """
    groups = embedding_dedup.find_similar_embeddings(
        read_table(spark, input_dir, "embeddings")
    )
    return groups.rows.withColumn("recall", lit(groups.recall).cast("double"))


def _format_spans(spans: Column) -> Column:
    labels = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(labels, ",")


def document_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the PII in each document.

    The per-kind counts and the digest cover only unobfuscated matches. `spans` also lists the
    `n_disguised` matches found only after deobfuscation.
    """
    unobfuscated_spans = F.filter("pii_spans", lambda span: ~span.is_disguised)

    def count_unobfuscated(kind: str) -> Column:
        return size(F.filter(unobfuscated_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return pii.find_personal_data(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(count_unobfuscated(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        sha2(_format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        _format_spans(col("pii_spans")).alias("spans"),
        (size("pii_spans") - size(unobfuscated_spans))
        .cast("bigint")
        .alias("n_disguised"),
    )


def benchmark_rankings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the documents most similar to each benchmark item to find possible contamination."""
    docs, items = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(docs, items, settings.SEARCH_TOP_K)


def repair_with_digests(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the errors, minimum-cost repair and output digest for each `conv_id` in `expected`.

    A conversation with no rows in `turns` is treated as empty and needs no repair.
    """
    repairs = conversations.repair_conversations(turns)
    digests = conversations.transcript_digests(repairs.turns)

    def with_join_key(df: DataFrame) -> DataFrame:
        return hint_shuffle_join(
            df.withColumn("key", struct("conv_id")).drop("conv_id")
        )

    expected_keys = with_join_key(expected.select("conv_id").distinct())
    joined = expected_keys.join(with_join_key(repairs.report), "key", "left").join(
        with_join_key(digests), "key", "left"
    )
    is_empty = isnull("audit")
    return joined.select(
        "key.conv_id",
        *(
            when(is_empty, 0).otherwise(col(name)).alias(name)
            for name in conversations.REPORT_METRICS
        ),
        coalesce("audit", lit("")).alias("audit"),
        coalesce("sha256", sha2(lit(""), 256)).alias("repaired_sha256"),
    )


def archive_and_list_pages(
    spark: SparkSession,
    input_dir: str,
    archive_dir: str | None = None,
    captured_at: datetime = settings.CAPTURED_AT,
) -> DataFrame:
    """Write the pages to WARC archives in a new folder, then read them back and list each one.

    A revisit record reports the payload size, digest and page id of the original it refers to.
    """
    pages = read_table(spark, input_dir, "pages")
    output_dir = archive_dir or new_scratch_folder(spark)
    warc_writer.write_archives(pages, output_dir, captured_at)
    unused_columns = ("payload", "date", "target_uri", "declared_digest", "http_line")
    records = warc_reader.read_records(spark, output_dir).drop(*unused_columns)
    captures = warc_captures.with_originals(warc_captures.assemble_captures(records))

    def extract_page_id(metadata_column: str) -> Column:
        encoded = warc_captures.get_field_value(
            col(metadata_column), warc_writer.PAGE_ID_FIELD
        )
        return url_decode(encoded).cast(pages.schema["page_id"].dataType)

    payload_record = coalesce("original.response", "response")
    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        payload_record.payload_bytes.alias("payload_bytes"),
        payload_record.payload_sha256.alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )
