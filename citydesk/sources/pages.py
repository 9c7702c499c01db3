"""Parse and validate raw pages from a paginated JSON API, deduplicate them and extract records.

A pull is one paginated query. Each row is an attempt to fetch a page, so a page may appear several
times, or only as an error. Each body is parsed once and its records are stored by page.
Deduplication then reads only the small metadata columns of that table.
"""

import json
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    exists,
    floor,
    from_json,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
)

from citydesk.functions.dates import parse_local_time
from citydesk.functions.geo import Point
from citydesk.functions.numbers import parse_identifier, parse_number
from citydesk.functions.text import concat_text
from citydesk.operators.joins import exclude_ids
from citydesk.operators.versions import latest_per_key
from citydesk.sources.schemas import DOUBLE, TEXT, TIMESTAMP_NTZ, BIGINT, Schema
from citydesk.storage import scratch_table

# Parse all values as strings, including nested ones, so an invalid value only affects its field.
_RECORDS_TYPE = "array<map<string, string>>"
_WRAPPER_SCHEMA = f"bare array<{_RECORDS_TYPE}>, enveloped array<struct<results: {_RECORDS_TYPE}>>, damage string"
_UNTYPED_WRAPPER_SCHEMA = "bare array<string>, enveloped array<string>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Once parsed as text, a JSON object is indistinguishable from a string containing one, so such
# strings are prefixed with a Unicode noncharacter before parsing. A quote between a colon and a
# brace can only open a string.
_QUOTE_BEFORE_BRACE = r':\s*"(?=\s*\{)'
_STRING_SENTINEL = "\uffff"

_PARSERS = {
    TEXT: lambda text: text,
    BIGINT: parse_identifier,
    DOUBLE: parse_number,
    TIMESTAMP_NTZ: parse_local_time,
}

# Merge page ranges within buckets of this many offsets first, so no task processes an entire pull.
_OFFSETS_PER_RUN = 1 << 20


def _parse_bodies(pages: DataFrame) -> DataFrame:
    """Add `records` for bodies holding an array of objects, and flag valid JSON as `well_formed`.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the body is
    wrapped between two random sentinels, which stay in position only if it is exactly one value.
    """
    nonce = uuid.uuid4().hex
    is_bare_array = col("body").rlike(r"\A\s*\[")
    sentinel_records = [{nonce: None}]
    wrapper_key = when(is_bare_array, "bare").otherwise("enveloped")
    sentinel = when(is_bare_array, json.dumps(sentinel_records)).otherwise(
        json.dumps({"results": sentinel_records})
    )
    body = regexp_replace("body", _QUOTE_BEFORE_BRACE, f"$0{_STRING_SENTINEL}")
    wrapped_json = concat_text(
        '{"', wrapper_key, '": [', sentinel, ",", body, ",", sentinel, "]}"
    )

    def has_intact_sentinels(wrapper: Column, values: Column) -> Column:
        first_matches, last_matches = (
            get(values, i).cast(TEXT).contains(nonce) for i in (0, 2)
        )
        return coalesce(
            wrapper.damage.isNull()
            & (array_size(values) == 3)
            & first_matches
            & last_matches,
            lit(False),
        )

    values = coalesce("frame.bare", "frame.enveloped.results")
    is_valid_json = exists(
        array(from_json(wrapped_json, _UNTYPED_WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)),
        lambda wrapper: has_intact_sentinels(
            wrapper, coalesce(wrapper.bare, wrapper.enveloped)
        ),
    )
    matches_schema = has_intact_sentinels(col("frame"), values)
    return (
        pages.withColumn(
            "frame", from_json(wrapped_json, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumns(
            {
                "well_formed": matches_schema | is_valid_json,
                "records": when(matches_schema, get(values, 1)),
            }
        )
        .drop("frame")
    )


def validate_pages(pages: DataFrame, keep_records: bool = True) -> DataFrame:
    """Materialize each attempt with its `records` and `n_records`, or with a failure `reason`.

    The raw body is retained only for unreadable attempts.
    """
    reason = (
        when(isnull("http_status"), "no_response")
        .when(col("http_status") != 200, "http_error")
        .when(~col("well_formed"), "malformed_json")
        .when(isnull("records") | exists("records", isnull), "not_a_record_array")
    )
    is_readable = isnull("reason")
    result_columns = {
        "n_records": when(is_readable, array_size("records")),
        "records": when(is_readable & lit(keep_records), col("records")),
        "body": when(~is_readable, col("body")),
    }
    validated_pages = (
        _parse_bodies(pages).withColumn("reason", reason).withColumns(result_columns)
    )
    return scratch_table(validated_pages.drop("well_formed"))


def unreadable_pages(validated_pages: DataFrame) -> DataFrame:
    return validated_pages.where(isnotnull("reason")).drop("records", "n_records")


def get_latest_readable_pages(validated_pages: DataFrame) -> DataFrame:
    """Return the latest readable attempt for each pull and offset."""
    readable_pages = validated_pages.where(isnull("reason")).select(
        "pull_id", "page_offset", "page_id", "page_limit", "n_records", "fetched_at"
    )
    return latest_per_key(
        readable_pages, ["pull_id", "page_offset"], "fetched_at", "page_id"
    )


def filter_to_latest_pages(pages: DataFrame, validated_pages: DataFrame) -> DataFrame:
    """Drop the `pages` that are unreadable or superseded according to `validated_pages`."""
    excluded_pages = validated_pages.join(
        get_latest_readable_pages(validated_pages), "page_id", "left_anti"
    )
    return exclude_ids(pages, excluded_pages, "page_id")


def explode_latest_records(validated_pages: DataFrame) -> DataFrame:
    """Explode the latest readable pages into `record` and 0-based `position`, keeping duplicates."""
    exploded_records = posexplode("records").alias("position", "record")
    return (
        filter_to_latest_pages(validated_pages, validated_pages)
        .select("*", exploded_records)
        .drop("body", "records")
    )


def record_text(key: str) -> Column:
    """Extract a record field as a string, or null if the key is missing or holds JSON null."""
    text = col("record")[key]
    return when(text.startswith(_STRING_SENTINEL), substr(text, lit(2))).otherwise(text)


def record_fields(schema: Schema) -> list[Column]:
    """Parse record fields into the types declared in `schema`. Invalid values become null."""
    return [
        _PARSERS[data_type](record_text(name)).alias(name)
        for name, data_type in schema.items()
    ]


def record_point(key: str) -> Point:
    """Parse a record's GeoJSON point; null unless its first two coordinates are JSON numbers."""
    point = from_json(col("record")[key], "coordinates array<variant>")
    longitude, latitude = (
        parse_number(to_json(get(point.coordinates, i))) for i in (0, 1)
    )
    return Point(latitude, longitude).both_or_neither()


def _merge_page_ranges(page_ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge a pull's consecutive offset ranges (`start` to `end`) into one range per key.

    A range is `unbroken` if each of its pages starts where a full page ended, and `full` if its
    last page is full.
    """
    offset_window = Window.partitionBy(*keys).orderBy("start")
    previous_range = lag(struct("end", "full")).over(offset_window)
    is_contiguous = isnull("before") | (
        col("before.full") & (col("before.end") == col("start"))
    )
    return (
        page_ranges.withColumn("before", previous_range)
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            *(max_by(name, "start").alias(name) for name in ("end", "full", "short")),
            bool_and(col("unbroken") & is_contiguous).alias("unbroken"),
            *(F.sum(name).alias(name) for name in ("n_pages", "n_records")),
        )
    )


def pull_report(validated_pages: DataFrame) -> DataFrame:
    """Count each pull's attempts, used pages and records, and flag whether it is `complete`.

    A complete pull starts at offset 0, has contiguous full pages, and ends with one partial page.
    """
    page_ranges = get_latest_readable_pages(validated_pages).select(
        "pull_id",
        floor(col("page_offset") / _OFFSETS_PER_RUN).alias("run"),
        col("page_offset").alias("start"),
        (col("page_offset") + col("page_limit")).alias("end"),
        (col("n_records") == col("page_limit")).alias("full"),
        (col("n_records") < col("page_limit")).alias("short"),
        lit(True).alias("unbroken"),
        lit(1).alias("n_pages"),
        "n_records",
    )
    pull_stats = _merge_page_ranges(
        _merge_page_ranges(page_ranges, "pull_id", "run"), "pull_id"
    ).select(
        "pull_id",
        "n_pages",
        "n_records",
        ((col("start") == 0) & col("unbroken") & col("short")).alias("complete"),
    )
    attempt_counts = validated_pages.groupBy("pull_id").agg(
        count("*").alias("n_attempts"), count("reason").alias("n_unreadable")
    )
    empty_pull_defaults = {"n_pages": 0, "n_records": 0, "complete": False}
    return attempt_counts.join(pull_stats, "pull_id", "left").fillna(
        empty_pull_defaults
    )
