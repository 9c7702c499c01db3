"""Validate chat transcripts and repair their structure at minimum edit cost.

No task has to collect an entire conversation. Turns are numbered within sorted range partitions,
and duplicates are detected by hash. `repair_grammar` parses the turns in bounded-length spans, and
the resulting parse cells are merged level by level. The selected edits are then joined back to the
texts by position.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from citydesk.functions.text import concat_text
from citydesk.llm.columns import WORD_PATTERN, sanitize_text
from citydesk.llm.repair_grammar import (
    BLANK,
    DUPLICATE,
    FAULTS,
    VALID_TRANSITIONS,
    TRUNCATED,
    ACCEPTING_SYMBOLS,
    Cell,
    RepairStep,
    parse,
    decode_repair_steps,
    turn_cell,
)
from citydesk.llm.workers import BoundedCache
from citydesk.operators.frames import union_all
from citydesk.operators.joins import join_summary, hint_shuffle_join
from citydesk.operators.ordering import with_position
from citydesk.storage import scratch_table

# Maximum number of turns, or cells of shorter spans, that are parsed together per conversation.
SPAN_PARTS = 512

# Metrics reported for each conversation.
REPORT_METRICS = ("gaps", *FAULTS, "illegal", "cost")

_COUNT_COLUMNS = (*FAULTS, "illegal")
_SENTENCE_END = r"[.!?][\x20\x09-\x0D]*+\z"
_BATCH_ROWS = 10_000
_PARSE_CACHE_SIZE = 20_000

_CELL_SCHEMA = "array<struct<symbol: string, cost: bigint, audit: string>>"
_CELL_TYPE = pa.list_(
    pa.struct({"symbol": pa.string(), "cost": pa.int64(), "audit": pa.string()})
)

_STEP_SCHEMA = "turn bigint, edit string, given_role string, source bigint"
_STEP_TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64())


@dataclass(frozen=True)
class RepairResult:
    """Repair output: one row per conversation in `report` and one per repaired turn in `turns`."""

    report: DataFrame
    turns: DataFrame


def _validate_turns(indexed_turns: DataFrame) -> DataFrame:
    """Return each turn's role `initial`, first `fault`, and `illegal` incoming transition flag."""
    text = col("text")
    initial = substring("role", 1, 1).alias("initial")
    first_occurrences = (
        indexed_turns.groupBy("conversation", "role", unhex(sha2(text, 256)))
        .agg(F.min("position").alias("position"))
        .select("position", lit(True).alias("is_original"))
    )
    prev_turn = struct("conversation", initial).alias("before")
    lagged_turns = indexed_turns.select(
        (col("position") + 1).alias("position"), prev_turn
    )
    text_fault = when(~text.rlike(WORD_PATTERN), BLANK).when(
        ~text.rlike(_SENTENCE_END), TRUNCATED
    )
    is_duplicate = isnull("is_original") & ~col("flaw").eqNullSafe(BLANK)
    has_prev_turn = col("before.conversation") == col("conversation")
    return (
        indexed_turns.select(
            "conversation", "position", initial, text_fault.alias("flaw")
        )
        .join(hint_shuffle_join(first_occurrences), "position", "left")
        .join(hint_shuffle_join(lagged_turns), "position", "left")
        .select(
            *("conversation", "position", "initial"),
            when(is_duplicate, DUPLICATE).otherwise(col("flaw")).alias("fault"),
            (
                has_prev_turn
                & ~concat("before.initial", "initial").isin(*VALID_TRANSITIONS)
            ).alias("illegal"),
        )
    )


def _single_turn_spans(indexed_turns: DataFrame) -> DataFrame:
    """Create one span per turn, with its conversation's `start` position, `n_turns` and `gaps`."""
    gaps = try_subtract(F.max("turn"), F.min("turn")) - (count_distinct("turn") - 1)
    conversation_stats = indexed_turns.groupBy("conversation").agg(
        F.min("position").alias("start"),
        count("*").alias("n_turns"),
        when(count("turn") == 0, 0).otherwise(gaps).alias("gaps"),
    )
    return join_summary(
        _validate_turns(indexed_turns), conversation_stats, ["conversation"]
    ).select(
        *conversation_stats.columns,
        (col("position") - col("start")).alias("no"),
        struct("initial", "fault").alias("part"),
        *(col("fault").eqNullSafe(fault).cast("int").alias(fault) for fault in FAULTS),
        col("illegal").eqNullSafe(True).cast("int").alias("illegal"),
    )


def _cells_to_arrow(cells: Iterable[Cell]) -> pa.Array:
    entries = [[(symbol, *best) for symbol, best in cell.items()] for cell in cells]
    return pa.array(entries, _CELL_TYPE)


def _parse_turns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse spans of turns, caching by role/fault pattern since a few cover most conversations."""
    parse_cache = BoundedCache(
        lambda turns: parse([turn_cell(*turn) for turn in turns]), _PARSE_CACHE_SIZE
    )
    for spans in batches:
        patterns = (
            tuple(tuple(turn.values()) for turn in span) for span in spans.to_pylist()
        )
        yield _cells_to_arrow(parse_cache[pattern] for pattern in patterns)


def _parse_cells(spans: pa.Array) -> pa.Array:
    def to_cell(entries: list[dict]) -> Cell:
        return {entry["symbol"]: (entry["cost"], entry["audit"]) for entry in entries}

    return _cells_to_arrow(parse(list(map(to_cell, span.as_py()))) for span in spans)


def _merge_spans(spans: DataFrame, parser: Callable, span_parts: int) -> DataFrame:
    """Merge every `span_parts` adjacent spans, storing their combined parse cell in `part`."""
    span_no = call_function("div", col("no"), lit(span_parts)).alias("span_no")
    sorted_parts = sort_array(collect_list(struct("no", "part")))["part"]
    return (
        spans.groupBy("conversation", "start", "n_turns", "gaps", span_no)
        .agg(
            sorted_parts.alias("parts"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .withColumns(
            {"no": col("span_no"), "part": arrow_udf(parser, _CELL_SCHEMA)("parts")}
        )
        .drop("span_no", "parts")
    )


def _parse_conversations(indexed_turns: DataFrame, span_parts: int) -> DataFrame:
    """Return each conversation's counts and the `cost` and `audit` of its minimum-cost repair."""
    spans = scratch_table(
        _merge_spans(_single_turn_spans(indexed_turns), _parse_turns, span_parts)
    )
    max_turns = spans.agg(F.max("n_turns")).first()[0] or 0
    completed, turns_per_span = [], span_parts
    while turns_per_span < max_turns:
        is_complete = col("n_turns") <= turns_per_span
        completed.append(spans.where(is_complete))
        spans = scratch_table(
            _merge_spans(spans.where(~is_complete), _parse_cells, span_parts)
        )
        turns_per_span *= span_parts
    accepted = F.filter("part", lambda entry: entry.symbol.isin(*ACCEPTING_SYMBOLS))
    best_repair = array_min(
        transform(accepted, lambda entry: entry.dropFields("symbol"))
    )
    return (
        union_all([*completed, spans])
        .withColumn("best", best_repair)
        .select("*", "best.*")
    )


def _apply_repairs(parsed: DataFrame, indexed_turns: DataFrame) -> DataFrame:
    def explode_repair_steps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            audits = enumerate(batch["audit"].to_pylist())
            steps = (
                (i, *step) for i, audit in audits for step in decode_repair_steps(audit)
            )
            while chunk := list(islice(steps, _BATCH_ROWS)):
                row_indices, *fields = zip(*chunk)
                parent_rows = batch.drop_columns("audit").take(list(row_indices))
                columns = [*parent_rows.columns, *map(pa.array, fields, _STEP_TYPES)]
                yield pa.record_batch(
                    columns, [*parent_rows.column_names, *RepairStep._fields]
                )

    audits = parsed.select("conversation.conv_id", "start", "audit")
    schema = StructType(
        [*audits.drop("audit").schema, *StructType.fromDDL(_STEP_SCHEMA)]
    )
    # Give each inserted turn its own non-matching position to avoid join skew.
    position = coalesce(col("start") + col("source"), -(col("start") + col("turn")))
    source_turns = indexed_turns.select(
        "position", col("turn").alias("source_turn"), "role", "text"
    )
    return (
        audits.mapInArrow(explode_repair_steps, schema)
        .withColumn("position", position)
        .join(hint_shuffle_join(source_turns), "position", "left")
        .select(
            *("conv_id", "turn"),
            coalesce("given_role", "role").alias("role"),
            coalesce("text", lit("")).alias("text"),
            *("edit", "source_turn"),
        )
    )


def repair_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    span_parts: int = SPAN_PARTS,
) -> RepairResult:
    """Repair each conversation to be an optional system turn plus user/assistant pairs, or empty.

    Only a turn's first fault is counted: `blank`, `duplicate` (same role and text as an earlier
    turn), or `truncated` (does not end in `.`, `!` or `?`). Roles are identified by their initial.
    For each `conv_id`, `report` contains these counts, the `gaps` in its turn numbers, its `illegal`
    role transitions, and the `cost` and `audit` of the minimum-cost repair. Ties go to the
    lexicographically smallest audit. `turns` contains the repaired conversations, renumbered from
    0, with each turn's `edit` and original `source_turn`.

    Turns are ordered by number (nulls first), then by role and text. Texts are used in full. A null
    role or text is treated as empty, and rows with a null id form one conversation. Repeated rows
    count as duplicates. `gaps` is null on 64-bit overflow. Empty input yields two empty tables.
    Other columns are ignored.
    """
    if span_parts < 2:
        raise ValueError("span_parts must be at least 2")
    normalized = turns.select(
        struct(col(id_column).alias("conv_id")).alias("conversation"),
        col(turn_column).cast("bigint").alias("turn"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    indexed_turns = with_position(
        normalized, ["conversation.conv_id", "turn", "role", "text"]
    )
    parsed = _parse_conversations(indexed_turns, span_parts)
    report = parsed.select("conversation.conv_id", *REPORT_METRICS, "audit")
    return RepairResult(report, _apply_repairs(parsed, indexed_turns))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """Compute the `sha256` of each conversation in `RepairResult.turns`, as `role:text` lines.

    Hashing is sequential, so the lines are streamed through the hasher in turn order. Only the
    hash state is held in memory, regardless of conversation length.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashers = [], []
        for batch in batches:
            for conv_id, turn, line in zip(*batch.columns):
                if turn.as_py() == 0:
                    ids.append(conv_id)
                    hashers.append(sha256())
                hashers[-1].update(line.as_buffer())
            yield from emit_digests(ids[:-1], hashers[:-1])
            del ids[:-1], hashers[:-1]
        yield from emit_digests(ids, hashers)

    def emit_digests(ids: list[pa.Scalar], hashers: list) -> Iterator[pa.RecordBatch]:
        if ids:
            yield pa.record_batch(
                {"conv_id": ids, "sha256": [h.hexdigest() for h in hashers]}
            )

    line_break = when(col("turn") == 0, "").otherwise("\n")
    line = concat_text(line_break, col("role"), ":", col("text"))
    lines = repaired.select("conv_id", "turn", line.cast("binary").alias("line"))
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    schema = StructType([lines.schema["conv_id"]]).add("sha256", "string")
    return sorted_lines.mapInArrow(hash_partition, schema)
