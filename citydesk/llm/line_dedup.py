"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are aggregated map-side before the first shuffle, and each distinct line is stored
once. Only distinct lines go through the edit-distance join. The lines to remove are then identified
from digests and positions alone, without the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from citydesk.llm.columns import (
    DOCUMENT_KEY_BYTES,
    document_key,
    let,
    sanitize_text,
    with_computed_column,
)
from citydesk.llm.edit_join import (
    HOT_KEY_THRESHOLD,
    MAX_EDIT_PERCENT,
    find_near_duplicate_lines,
)
from citydesk.operators.frames import unique_column_name
from citydesk.operators.joins import join_large, join_summary, hint_lookup_join
from citydesk.operators.topics import any_of
from citydesk.storage import releasing_shuffles, scratch_table, temporary_table

# Maximum edit distance between near-duplicate lines, as a percentage of the longer line's length.
EDIT_PERCENT = 5

# Characters trimmed from both ends of a line before comparison.
_TRIM_CHARS = " \t\v\f\r"

# Two 64-bit hashes identify a line's text.
_DIGEST_COLUMNS = ["hash", "check"]

# Distinct lines are stored in size order, so small Parquet pages let a scan skip most lengths.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}


def _trim_line(line: Column) -> Column:
    """Trim a line, checking its ends first because `btrim` with a character set scans all of it."""
    is_padded = any_of(
        [
            check(char)
            for char in _TRIM_CHARS
            for check in (line.startswith, line.endswith)
        ]
    )
    return when(is_padded, btrim(line, lit(_TRIM_CHARS))).otherwise(line)


def _explode_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each trimmed, non-blank `line` with its digest and corpus position (`place`)."""
    # As a plain column, the key would rehash the whole text for each of its lines.
    doc_key = explode(array(document_key(id_column, text_column)))
    texts = docs.select(
        doc_key.alias("document"), sanitize_text(text_column).alias("text")
    )
    return (
        texts.select(
            "document", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .select(
            struct("document", "line_no").alias("place"),
            _trim_line(col("line")).alias("line"),
        )
        .where(col("line") != "")
        .withColumn("hash", xxhash64("line"))
        .withColumn("check", xxhash64(octet_length("line"), "line"))
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct `line` with an id (`line_no`), its first `place` and a `recurs` flag."""
    # Spark uses sort aggregation here, which is fast only if the first key rarely ties.
    size_prefix = shiftleft(octet_length("line").cast("bigint"), 32)
    return (
        lines.groupBy(
            (size_prefix + shiftrightunsigned("hash", 32)).alias("rank"),
            *_DIGEST_COLUMNS,
            "line",
        )
        .agg(F.min("place").alias("place"), (count("*") > 1).alias("recurs"))
        .withColumns(
            {"length": length("line"), "line_no": monotonically_increasing_id()}
        )
        .drop("rank")
    )


def _find_lines_to_remove(
    lines: DataFrame, distinct_lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return the line numbers to remove from each affected `document`."""
    near_flags = near_duplicates.distinct().withColumn("is_near", lit(True))
    flagged = join_summary(distinct_lines.drop("line"), near_flags, ["line_no"], "left")
    retained_position = when(isnull("is_near"), col("place")).alias("spared")
    duplicates = flagged.where("recurs OR is_near").select(
        *_DIGEST_COLUMNS, retained_position
    )
    return (
        join_large(lines.select("place", *_DIGEST_COLUMNS), duplicates, _DIGEST_COLUMNS)
        .where(~col("place").eqNullSafe(col("spared")))
        .groupBy("place.document")
        .agg(collect_set("place.line_no").alias("line_nos"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)


def drop_repeated_lines(
    docs: DataFrame,
    edit_percent: int = EDIT_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowded_lines: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, and add `n_removed_lines`.

    Text is split on line feeds, and lines of any length are compared in full, ignoring leading and
    trailing whitespace. A line is removed if its edit distance to an earlier line is at most
    `edit_percent` of the longer line's length, even if the earlier line is also removed. Short
    lines are therefore removed only on an exact match. Blank lines are kept.

    Documents are ordered by id, nulls last, with ties broken by a hash of the text. Rows with the
    same id and text count as one document and get the same result. Every row is returned: null text
    stays null, and a text with all lines removed becomes empty. Empty input gives empty output. An
    existing `n_removed_lines` column is replaced.
    """
    if not 0 <= edit_percent <= MAX_EDIT_PERCENT:
        raise ValueError(f"edit_percent must lie between 0 and {MAX_EDIT_PERCENT}")
    lines = _explode_lines(docs, id_column, text_column)
    key_column = unique_column_name(docs, "document")
    removals_column = unique_column_name(docs, "line_nos")
    with (
        releasing_shuffles(docs.sparkSession),
        temporary_table(
            _deduplicate_lines(lines), _SMALL_PAGE_OPTIONS
        ) as distinct_lines,
    ):
        near_duplicates = scratch_table(
            find_near_duplicate_lines(distinct_lines, edit_percent, crowded_lines)
        )
        removals = scratch_table(
            _find_lines_to_remove(lines, distinct_lines, near_duplicates)
        ).toDF(key_column, removals_column)

    joined = docs.withColumn(key_column, document_key(id_column, text_column)).join(
        hint_lookup_join(removals, 2 * DOCUMENT_KEY_BYTES + 4 * size(removals_column)),
        key_column,
        "left",
    )
    deduped_text = when(
        isnotnull(removals_column),
        _remove_lines(sanitize_text(text_column), col(removals_column)),
    )
    return (
        with_computed_column(
            joined, text_column, deduped_text.otherwise(col(text_column))
        )
        .withColumn(
            "n_removed_lines",
            coalesce(array_size(removals_column), lit(0)).cast("bigint"),
        )
        .drop(key_column, removals_column)
    )
