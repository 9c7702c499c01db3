"""Assemble WARC records into captures, with one nested row per fetch.

A crawler writes a fetch as several records, which need not be adjacent or even in the same file.
Only their `WARC-Concurrent-To` fields link them. Most records reference their capture directly and
are shuffled by its id. Capture ids for the rest are resolved beforehand, using only the id columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from citydesk.operators.frames import union_all
from citydesk.operators.joins import join_large, join_summary, hint_lookup_join
from citydesk.operators.versions import first_per_key
from citydesk.storage import scratch_table

# A capture with more request and metadata records than this is split across multiple rows.
RELATED_RECORDS_PER_ROW = 1_000

# Record types that hold fetched content, and the array column for each related record type.
CAPTURED_TYPES = ("response", "revisit", "resource")
RELATED_RECORD_COLUMNS = {"request": "requests", "metadata": "metadata"}

_POSITION_COLUMNS = ("file", "record_no")


def _is_captured() -> Column:
    return col("record_type").isin(*CAPTURED_TYPES)


def _id_lookup_side(ids: DataFrame) -> DataFrame:
    """Add a join hint to a materialised id table, to avoid shuffling the records if possible."""
    return hint_lookup_join(ids, 64 + octet_length(concat_ws("", *ids.columns)))


def _explode_capture_ids(related: DataFrame) -> DataFrame:
    """Return a row per record and referenced `capture_id`, defaulting to the record's own id."""
    referenced_ids = array_distinct("concurrent_to")
    ids = when(size(referenced_ids) > 0, referenced_ids).otherwise(array("record_id"))
    return related.withColumn("n_named", size(ids)).withColumn(
        "capture_id", explode(ids)
    )


def _resolve_indirect_references(
    records: DataFrame, unresolved: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Find each unresolved record's `capture_id` by breadth-first search from `resolved`."""
    edges = records.select("record_id", explode("concurrent_to").alias("neighbour"))
    undirected_edges = edges.union(edges.select("neighbour", "record_id"))
    min_capture_id = F.min("capture_id").alias("capture_id")
    assignments = []
    while not (unresolved.isEmpty() or resolved.isEmpty()):
        frontier = resolved.groupBy(col("record_id").alias("neighbour")).agg(
            min_capture_id
        )
        undirected_edges = scratch_table(
            undirected_edges.join(_id_lookup_side(unresolved), "record_id", "left_semi")
        )
        reached = join_summary(undirected_edges, frontier, ["neighbour"])
        resolved = scratch_table(reached.groupBy("record_id").agg(min_capture_id))
        unresolved = scratch_table(
            join_large(unresolved, resolved, ["record_id"], "left_anti")
        )
        assignments.append(resolved)
    return union_all(
        [*assignments, unresolved.withColumn("capture_id", col("record_id"))]
    )


def _assign_capture_ids(records: DataFrame) -> DataFrame:
    """Pair each request and metadata record with every `capture_id` it belongs to."""
    captured = records.where(_is_captured())
    related = records.where(~_is_captured())
    candidates = _explode_capture_ids(related)
    all_ids = captured.select(
        col("record_id").alias("capture_id"), "record_type"
    ).unionByName(candidates.select("capture_id", "record_type"))
    by_id = all_ids.groupBy("capture_id").agg(bool_or(_is_captured()).alias("exists"))
    unknown_ids = _id_lookup_side(
        scratch_table(by_id.where(~col("exists")).drop("exists"))
    )

    direct_matches = candidates.join(unknown_ids, "capture_id", "left_anti").drop(
        "n_named"
    )
    reverse_links = captured.select(
        col("record_id").alias("capture_id"),
        explode("concurrent_to").alias("record_id"),
    )
    unmatched = (
        candidates.join(unknown_ids, "capture_id")
        .groupBy("record_id")
        .agg((count_distinct("capture_id") == F.max("n_named")).alias("names_none"))
        .where("names_none")
        .drop("names_none")
    )
    unresolved = scratch_table(
        join_large(unmatched, reverse_links, ["record_id"], "left_anti")
    )
    resolved = direct_matches.select(*reverse_links.columns).union(reverse_links)
    other_links = scratch_table(
        reverse_links.unionByName(
            _resolve_indirect_references(records, unresolved, resolved)
        )
    )
    return direct_matches.unionByName(
        related.join(_id_lookup_side(other_links), "record_id")
    )


def _split_large_captures(records: DataFrame, companions_per_row: int) -> DataFrame:
    """Add a `part` column that splits large captures by a hash of the record id."""
    sizes = records.groupBy("capture_id").agg(count("*").alias("n_records"))
    large_captures = _id_lookup_side(
        scratch_table(sizes.where(col("n_records") > companions_per_row))
    )
    to_split = first_per_key(
        records.join(large_captures, "capture_id"),
        ["capture_id", "record_id"],
        *_POSITION_COLUMNS,
    )
    part = pmod(xxhash64("record_id"), ceil(col("n_records") / companions_per_row))
    unsplit = records.join(large_captures, "capture_id", "left_anti").withColumn(
        "part", lit(0)
    )
    return unsplit.unionByName(to_split.withColumn("part", part).drop("n_records"))


def _deduplicate_records(records: Column) -> Column:
    def is_first_occurrence(record: Column, index: Column) -> Column:
        return ~get(records, index - 1).record_id.eqNullSafe(record.record_id)

    return F.filter(records, is_first_occurrence)


def assemble_captures(
    records: DataFrame, companions_per_row: int = RELATED_RECORDS_PER_ROW
) -> DataFrame:
    """Return one row per capture with `capture_id`, `part`, `response`, `requests` and `metadata`.

    The nested structs contain every `read_records` column present in `records`, so drop the
    payload first if it is not needed. A capture is a response, revisit or resource record plus all
    records that it references or that reference it. An indirectly linked record is assigned to the
    nearest capture, with ties broken by lowest id. An unlinked record becomes a capture without a
    response. The arrays are sorted by record id.

    `part` is 0 unless a capture has more than `companions_per_row` related records, in which case
    it is split across rows. Records are deduplicated. Records with a fault and those of other
    types, such as `warcinfo`, are excluded. Empty input produces no rows.
    """
    record_type = col("record_type")
    valid_records = records.where(
        isnull("fault") & record_type.isin(*CAPTURED_TYPES, *RELATED_RECORD_COLUMNS)
    )
    staged = scratch_table(valid_records.drop("fault"))
    sort_columns = ("record_id", *_POSITION_COLUMNS)
    record = struct(*sort_columns, *staged.drop(*sort_columns).columns)

    responses = staged.where(_is_captured()).withColumns(
        {"capture_id": col("record_id"), "part": lit(0)}
    )
    response = min_by(record, when(_is_captured(), struct(*_POSITION_COLUMNS))).alias(
        "response"
    )
    related_arrays = (
        sort_array(collect_list(when(record_type == related_type, record))).alias(name)
        for related_type, name in RELATED_RECORD_COLUMNS.items()
    )
    return (
        responses.unionByName(
            _split_large_captures(_assign_capture_ids(staged), companions_per_row)
        )
        .groupBy(xxhash64("capture_id").alias("hash"), "capture_id", "part")
        .agg(response, *related_arrays)
        .withColumns(
            {
                name: _deduplicate_records(col(name))
                for name in RELATED_RECORD_COLUMNS.values()
            }
        )
        .drop("hash")
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the response and metadata of the capture a revisit refers to.

    It is null for non-revisits and when the original is missing from `captures`.
    """
    staged = scratch_table(captures)
    target = col("response.refers_to")
    originals = staged.where(isnotnull("response")).select(
        col("capture_id").alias("target"),
        struct("response", "metadata").alias("original"),
    )
    revisits = staged.where(target.isNotNull()).withColumn("target", target)
    referenced = originals.join(
        _id_lookup_side(revisits.select("target")), "target", "left_semi"
    )
    resolved = join_large(revisits, referenced, ["target"], "left").drop("target")
    return resolved.unionByName(staged.where(target.isNull()), allowMissingColumns=True)


def get_field_value(records: Column, name: str) -> Column:
    """Return a field's first value in an array of nested records. `name` must be lowercase."""
    matching_fields = F.filter(
        flatten(records["fields"]), lambda field: field["name"] == name
    )
    return get(matching_fields, 0)["value"]
