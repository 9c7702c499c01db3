"""Read WARC archives into a DataFrame of records, from any file system that Spark supports."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citydesk.llm.warc_format import (
    BLANK_LINE,
    Fields,
    Record,
    parse_fields,
    first,
    parse_http_message,
    parse_records,
)

_RECORD_SCHEMA = """
    record_id string, record_type string, date string, target_uri string,
    concurrent_to array<string>, refers_to string, declared_digest string,
    http_line string, fields array<struct<name: string, value: string>>,
    payload binary, payload_bytes bigint, payload_sha256 string,
    file string, record_no bigint, fault string
"""

# Maps output columns to the single-valued WARC header fields they are read from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}

_BATCH_BYTES = 8 * 1024 * 1024
_ROW_BYTES = 1024


def _parse_content(record: Record) -> tuple[str | None, Fields, bytes]:
    content_type = (first(record.fields, "content-type") or "").lower()
    if content_type.startswith("application/http"):
        return parse_http_message(record.block)
    is_warc_fields = content_type.startswith("application/warc-fields")
    return None, parse_fields(record.block) if is_warc_fields else {}, record.block


def _record_to_row(record: Record) -> dict[str, Any]:
    http_line, fields, payload = _parse_content(record)
    return {
        **{
            column: first(record.fields, name)
            for column, name in _HEADER_COLUMNS.items()
        },
        "concurrent_to": record.fields.get("warc-concurrent-to", []),
        "http_line": http_line,
        "fields": [
            (name, value) for name, values in fields.items() for value in values
        ],
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha256": sha256(payload).hexdigest(),
        "fault": record.fault
        or (None if "warc-record-id" in record.fields else "no_id"),
    }


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Concatenate consecutive `piece` values from the same `file` within each batch."""
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file"])
        pieces = pa.ListArray.from_arrays(
            [0, *file_runs.run_ends.to_pylist()], batch["piece"]
        )
        yield from zip(
            file_runs.values.to_pylist(), pc.binary_join(pieces, b"").to_pylist()
        )


def _parse_file_chunks(file_chunks: DataFrame) -> DataFrame:
    """Parse each file's chunks into records, holding only one batch at a time per task."""
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for file, chunks in groupby(_chunks(batches), itemgetter(0)):
            for record_no, record in enumerate(
                parse_records(map(itemgetter(1), chunks))
            ):
                rows.append(
                    {**_record_to_row(record), "file": file, "record_no": record_no}
                )
                if (
                    n_bytes := n_bytes + _ROW_BYTES + len(record.block)
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return file_chunks.mapInArrow(parse_batches, schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all `.warc.gz` and `.warc` files under `folder`, returning one row per record.

    `fields` holds the HTTP headers of a request or response, or the fields of a metadata record.
    `payload` is the content stored in the record itself, from which its size and digest are
    computed. Corrupt data is never skipped: a malformed record becomes a row with a `fault`, and a
    corrupt gzip stream fails the read.

    Compressed files are streamed, so they can be any size. Uncompressed files are read whole,
    because record boundaries can only be found by parsing from the start.
    """
    file_path = col("_metadata.file_path").alias("file")
    compressed = spark.read.text(
        folder,
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    uncompressed = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    chunk = concat(col("value").cast("binary"), lit(BLANK_LINE)).alias("piece")
    return _parse_file_chunks(
        compressed.select(file_path, chunk).union(uncompressed.select(file_path, chunk))
    )
