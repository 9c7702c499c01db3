"""Substring index for the partition-based edit-distance join.

Each line is split into more segments than its edit budget (Li, Deng, Wang and Feng, "Pass-Join",
2011). Any line of equal or shorter length within that distance must contain at least
(segments - edits) of them unchanged and near their original positions, so one shared phrase is not
enough to match. Lines of similar length form a length class and are segmented the same way.

Probes are generated at a stride of a few characters. To compensate, each segment is indexed under
one substring per offset within the stride.

The input `lines` DataFrame has columns `line_no`, `line`, `length` and `class_no`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    decode,
    encode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    when,
)

from citydesk.operators.joins import hint_lookup_join
from citydesk.storage import scratch_table

# Number of leading bits of a length that determine its length class.
CLASS_BITS = 3
_CLASSES_PER_OCTAVE = 1 << (CLASS_BITS - 1)

# A line gets one extra segment per this many allowed edits.
_EDITS_PER_EXTRA_SEGMENT = 16

# The probe stride grows by one per this many characters of segment width, up to `_MAX_STEP`.
_CHARS_PER_STEP = 6
_MAX_STEP = 4

# A key with more segments than this is hot: its lines are grouped instead of joined pairwise.
_MAX_COMPARED = 64

# Hot keys are detected by sampling; this is the expected sample count of a key at the threshold.
# Misclassifying a key affects performance but never drops a pair.
_HOT_KEY_SAMPLE_COUNT = 4

# Broadcast size per hot key, including hash table overhead.
_HOT_KEY_BYTES = 64


def class_length_bounds(class_no: int) -> tuple[int, int]:
    """Return the minimum and maximum length of a length class, both inclusive."""
    dropped_bits = max(class_no // _CLASSES_PER_OCTAVE - 1, 0)
    min_length = (class_no - dropped_bits * _CLASSES_PER_OCTAVE) << dropped_bits
    return min_length, min_length + (1 << dropped_bits) - 1


def length_class(length: Column) -> Column:
    dropped_bits = greatest(F.length(F.bin(length)) - CLASS_BITS, lit(0))
    return (
        call_function("shiftright", length, dropped_bits)
        + dropped_bits * _CLASSES_PER_OCTAVE
    )


def _with_widths(df: DataFrame, max_edit_percent: int) -> DataFrame:
    """Add the minimum length (`least`), segment `width` and probe `step` for each `class_no`."""
    dropped_bits = f"int(greatest(class_no div {_CLASSES_PER_OCTAVE} - 1, 0))"
    min_length = f"shiftleft(bigint(class_no) - {dropped_bits} * {_CLASSES_PER_OCTAVE}, {dropped_bits})"
    n_segments_x100 = f"least * {max_edit_percent} + least * {max_edit_percent} div {_EDITS_PER_EXTRA_SEGMENT} + 100"
    return (
        df.withColumn("least", expr(min_length))
        .withColumn("width", expr(f"int(100 * least div ({n_segments_x100}))"))
        .withColumn(
            "step", expr(f"int(least(width div {_CHARS_PER_STEP} + 1, {_MAX_STEP}))")
        )
    )


def _with_slicing_columns(lines: DataFrame, max_edit_percent: int) -> DataFrame:
    """Add the width columns and `bytes`, each character's last UTF-8 byte, for O(1) indexing."""
    encoded = col("line").cast("binary")
    leading_bytes = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"
    last_bytes = regexp_replace(decode(encoded, "ISO-8859-1"), leading_bytes, "")
    ascii_bytes = when(octet_length("line") == col("length"), encoded)
    with_bytes = lines.withColumn(
        "bytes", ascii_bytes.otherwise(encode(last_bytes, "ISO-8859-1"))
    )
    return _with_widths(with_bytes, max_edit_percent)


def _explode_range(first: str, last: str, step: str) -> Column:
    """Explode the inclusive range from `first` to `last`, producing no rows if `last` < `first`."""
    return expr(
        f"explode(if({first} <= {last}, sequence({first}, {last}, {step}), NULL))"
    )


def _entries(substrings: DataFrame) -> DataFrame:
    """Hash each substring into a join `key`; pack the line length and `position` into `spot`."""
    return substrings.selectExpr(
        "xxhash64(class_no, substring(bytes, position + 1, width - step + 1)) AS key",
        "line_no",
        "shiftleft(bigint(length), 32) | position AS spot",
    )


def _segment_entries(prepared_lines: DataFrame, sample_interval: int = 1) -> DataFrame:
    """Index one in every `sample_interval` segments. Lines too short for the class only probe."""
    first_start = f"width * int(pmod(xxhash64(line_no), {sample_interval}))"
    starts = _explode_range(first_start, "length - width", f"width * {sample_interval}")
    segments = prepared_lines.where("length >= least").withColumn("start", starts)
    return _entries(
        segments.withColumn(
            "position", _explode_range("start", "start + step - 1", "1")
        )
    )


def _probe_entries(prepared_lines: DataFrame) -> DataFrame:
    return _entries(
        prepared_lines.withColumn(
            "position", _explode_range("0", "length - width + step - 1", "step")
        )
    )


def find_hot_keys(
    lines: DataFrame, max_edit_percent: int, crowded_lines: int
) -> DataFrame:
    """Return each `key` too frequent to join pairwise, with a negative group id in `crowd`."""
    hot_threshold = min(_MAX_COMPARED, crowded_lines)
    sample_interval = max(hot_threshold // _HOT_KEY_SAMPLE_COUNT, 1)
    counts = (
        _segment_entries(
            _with_slicing_columns(lines, max_edit_percent), sample_interval
        )
        .groupBy("key")
        .count()
    )
    hot_keys = counts.where(col("count") * sample_interval > hot_threshold)
    hot_key_groups = hot_keys.selectExpr("key", "~shiftrightunsigned(key, 1) AS crowd")
    return hint_lookup_join(scratch_table(hot_key_groups), _HOT_KEY_BYTES)


def meetings(
    lines: DataFrame,
    hot_keys: DataFrame,
    max_edit_percent: int,
    n_partitions: int,
    part: int = 0,
    n_parts: int = 1,
) -> DataFrame:
    """Return each `line_no` with every candidate `group` that may contain a near-duplicate.

    A non-negative group is the number of a line of equal or greater length, and `n_spare` is the
    number of shared segments above the required minimum. A negative group identifies one of the
    `hot_keys`, and any two of its lines are a candidate pair.

    Keys are hash-partitioned into `n_parts`, and only those in `part` are processed. Every
    near-duplicate pair reaches its proportional share of the required segments in at least one
    part.
    """

    def filter_and_tag_hot_keys(entries: DataFrame) -> DataFrame:
        part_entries = (
            entries.where(pmod("key", lit(n_parts)) == part) if n_parts > 1 else entries
        )
        return part_entries.join(hot_keys, "key", "left")

    prepared_lines = _with_slicing_columns(lines, max_edit_percent)
    segments = filter_and_tag_hot_keys(_segment_entries(prepared_lines))
    index = (
        segments.where("crowd IS NULL").drop("crowd").toDF("held", "owner", "origin")
    )
    # Salt hot probe keys with the line number to avoid skew, and carry their group id in `spot`.
    probes = filter_and_tag_hot_keys(_probe_entries(prepared_lines)).selectExpr(
        "nvl2(crowd, xxhash64(key, line_no), key) AS key",
        "line_no",
        "nvl(crowd, spot) AS spot",
    )
    index_length = "shiftright(origin, 32)"
    probe_length = "shiftright(spot, 32)"
    shift = f"(spot & {(1 << 32) - 1}) - (origin & {(1 << 32) - 1})"
    match_condition = f"""({probe_length} < {index_length} OR {probe_length} = {index_length} AND line_no < owner)
        AND 100 * (abs({shift}) + abs({shift} + {index_length} - {probe_length})) <= {index_length} * {max_edit_percent}"""
    match_counts = (
        probes.repartition(n_partitions, "key")
        .join(
            index.repartition(n_partitions, "held").hint("shuffle_hash"),
            expr(f"key = held AND if(spot < 0, false, {match_condition})"),
            "left",
        )
        .where("spot < 0 OR owner IS NOT NULL")
        .groupBy(coalesce("owner", "spot").alias("group"), "line_no")
        .agg(count("*").alias("n_shared"), expr(f"max({index_length})").alias("length"))
    )
    n_required = f"length div width - length * {max_edit_percent} div 100"
    candidates = _with_widths(
        match_counts.withColumn("class_no", length_class(col("length"))),
        max_edit_percent,
    )
    return (
        candidates.selectExpr(
            "`group`", "line_no", f"n_shared * {n_parts} - ({n_required}) AS n_spare"
        )
        .where("`group` < 0 OR n_spare >= 0")
        .union(
            segments.where("crowd < 0")
            .selectExpr("crowd", "line_no", "NULL")
            .distinct()
        )
    )
