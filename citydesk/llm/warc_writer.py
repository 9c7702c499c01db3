"""Write web pages as WARC archives with deduplicated payloads.

Each page becomes one transaction: a response or revisit record, plus a request and a metadata
record that reference it in `WARC-Concurrent-To`. Duplicates are detected by digest, so a page with
a unique payload needs no shuffle of its own between the scan and the write.
"""

from collections.abc import Iterator, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    url_encode,
    when,
)

from citydesk.functions.text import concat_text
from citydesk.llm.columns import sanitize_text, with_computed_column
from citydesk.llm.warc_format import BLANK_LINE, gzip_member
from citydesk.operators.joins import join_large, join_summary, hint_lookup_join
from citydesk.storage import Folder, scratch_table

# A payload below this size takes less space than the revisit headers that would reference it.
MIN_REVISIT_BYTES = 100

# The metadata record field that holds the URL-encoded page id.
PAGE_ID_FIELD = "page-id"

ARCHIVE_SUFFIX = ".warc.gz"

# The standard revisit profile for identical payloads, and the target URI for pages without a URL.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_TARGET_URI = "about:blank"

_RECORD_KINDS = ("response", "request", "metadata")
_UUID_SPANS = ((1, 8), (9, 4), (13, 3), (16, 3), (19, 11))
_LINE_END = "\r\n"
_UNSAFE_URL_CHARS = " \t\r\n"
_COMPRESSION_LEVEL = 6

Values = Mapping[str, Column | str]


def _sanitize_url(url: Column) -> Column:
    """Percent-encode whitespace to prevent header injection, and default a null or empty URL."""
    for character in _UNSAFE_URL_CHARS:
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit(_DEFAULT_TARGET_URI))


def _page_key(serial: Column) -> Column:
    """Build the struct that serves as a page's identifier and sort key."""
    fields = (
        isnull("id").alias("lacks_id"),
        "id",
        "url",
        serial.cast("bigint").alias("serial"),
    )
    return struct(*fields).alias("page")


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` with its `digest` and either its `payload` or its `original` page.

    Pages that share a payload get a serial number, so that even identical rows have distinct keys.
    """
    index = scratch_table(
        pages.select(_page_key(monotonically_increasing_id()), "digest", "n_bytes")
    )
    by_digest = index.groupBy("digest").agg(
        F.min("page").alias("first"), count("*").alias("n")
    )
    duplicate_groups = scratch_table(by_digest.where("n > 1").drop("n"))
    duplicate_digests = hint_lookup_join(
        duplicate_groups.select("digest"), row_bytes=128
    )

    is_revisit = (col("n_bytes") >= min_revisit_bytes) & (col("page") != col("first"))
    duplicates = join_summary(index, duplicate_groups, ["digest"])
    revisits = duplicates.where(is_revisit).withColumnRenamed("first", "original")
    payloads = pages.join(duplicate_digests, "digest", "left_semi").dropDuplicates(
        ["digest"]
    )
    responses = join_large(
        duplicates.where(~is_revisit).drop("first"),
        payloads.select("digest", "payload"),
        ["digest"],
    )
    unique_pages = pages.join(duplicate_digests, "digest", "left_anti").select(
        _page_key(lit(-1)), "digest", "n_bytes", "payload"
    )
    return unique_pages.unionByName(responses).unionByName(
        revisits, allowMissingColumns=True
    )


def _head(start_line: Column | str, fields: Values) -> Column:
    """Format the start line and headers of a WARC record or HTTP message, omitting null fields."""
    lines = (concat_text(f"{name}: ", value) for name, value in fields.items())
    return concat(concat_ws(_LINE_END, lit(start_line), *lines), lit(2 * _LINE_END))


def _build_record(fields: Values, *block_parts: Column) -> Column:
    content = concat(*(part.cast("binary") for part in block_parts))
    header = _head("WARC/1.1", {**fields, "Content-Length": octet_length(content)})
    return concat(header.cast("binary"), content, lit(BLANK_LINE))


def _record_id(seed: Column, record_type: str) -> Column:
    """Build a version 8 (custom) UUID from a page's hexadecimal `seed` and the record type."""
    a, b, c, d, e = (substring(seed, *span) for span in _UUID_SPANS)
    type_digit = _RECORD_KINDS.index(record_type)
    return concat_text(
        "<urn:uuid:", a, "-", b, "-8", c, "-8", d, "-", e, f"{type_digit}>"
    )


def _build_transaction(date: str) -> Column:
    """Build a capture's three records, using its `seed` and, for a revisit, `original_seed`."""
    page, original = col("page"), col("original")

    def when_revisit(value: Column | str) -> Column:
        return when(original.isNotNull(), value)

    def build_headers(record_type: str, content_type: str) -> Values:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(col("seed"), record_type),
            "WARC-Date": date,
            "WARC-Target-URI": page.url,
            "Content-Type": content_type,
        }

    response_headers = {
        **build_headers("response", "application/http; msgtype=response"),
        "WARC-Type": when_revisit("revisit").otherwise("response"),
        "WARC-Payload-Digest": concat_text("sha256:", col("digest")),
        "WARC-Profile": when_revisit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("original_seed"), "response"),
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": when_revisit(date),
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": col("n_bytes"),
    }
    concurrent_to = {"WARC-Concurrent-To": response_headers["WARC-Record-ID"]}
    host = regexp_extract(page.url, r"\A[^/]*//(?:[^/?#@]*@)?([^/?#]*)", 1)
    page_id = concat_text(
        f"{PAGE_ID_FIELD}: ", url_encode(page.id.cast("string")), _LINE_END
    )
    return array(
        _build_record(
            response_headers,
            _head("HTTP/1.1 200 OK", http_headers),
            coalesce("payload", lit(b"")),
        ),
        _build_record(
            {
                **build_headers("request", "application/http; msgtype=request"),
                **concurrent_to,
            },
            _head(concat_text("GET ", page.url, " HTTP/1.1"), {"Host": host}),
        ),
        _build_record(
            {**build_headers("metadata", "application/warc-fields"), **concurrent_to},
            coalesce(page_id, lit("")),
        ),
    )


def _compress_transactions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compress each transaction's records into concatenated gzip members.

    The trailing zero byte is stripped, because the text writer adds it back as the line separator.
    """
    for transactions in batches:
        compressed = (
            b"".join(
                gzip_member(record, _COMPRESSION_LEVEL) for record in records.as_py()
            )
            for records in transactions
        )
        yield pa.array([members[:-1] for members in compressed], pa.binary())


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one transaction per row to `.warc.gz` files in a new `folder`, with UTC timestamps.

    The payload is the full HTML in UTF-8, or empty if the HTML is null. Among pages with identical
    payloads of at least `min_revisit_bytes`, the first by id (nulls last) and then URL is written
    as the response, and the rest as revisits. Duplicate rows are written as separate captures.

    A null URL is written as `about:blank`, and whitespace in URLs is percent-encoded. A page
    without an id has empty metadata. Empty input produces an archive with no records. Other
    columns are ignored.
    """
    sanitized = pages.select(
        col(id_column).alias("id"),
        _sanitize_url(sanitize_text(url_column)).alias("url"),
        sanitize_text(html_column).cast("binary").alias("payload"),
    ).withColumn("n_bytes", length("payload"))
    captures = _deduplicate_payloads(
        with_computed_column(sanitized, "digest", sha2("payload", 256)),
        min_revisit_bytes,
    )

    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    seeds = {
        name: sha1(
            concat_text(folder, date, col("digest"), col(key_column).cast("string"))
        )
        for name, key_column in {"seed": "page", "original_seed": "original"}.items()
    }
    compressed = arrow_udf(_compress_transactions, "binary")(_build_transaction(date))
    gzip_members = captures.withColumns(seeds).select(compressed.cast("string"))
    gzip_members.write.text(folder, compression="none", lineSep="\0")
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.promote(name, name.removesuffix(".txt") + ARCHIVE_SUFFIX)
