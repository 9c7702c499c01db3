"""A segment-partition self-join that finds lines within a small edit distance of an earlier line.

`segment_index` generates candidate pairs from lines that share enough segments, and each query line
is compared with its most likely candidate first. Lines that share a hot key form a hot group
instead. Each line in a hot group is first compared with only the earliest line, which resolves most
near-duplicates. The rest are compared in bounded-size blocks, after being regrouped by their rare
n-grams if too many blocks would be needed. Hot keys never generate pairs, and all broadcasts are
bounded in size.

Both indexing and matching run in passes that each shuffle a fixed fraction of the text, regardless
of the length distribution or the number of key collisions.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    count,
    count_if,
    encode,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from citydesk.llm.line_cells import find_near_duplicates_in_cells, with_letter_counts
from citydesk.llm.segment_index import class_length_bounds, find_hot_keys, meetings
from citydesk.llm.segment_index import length_class as _class_no
from citydesk.operators.bloom import apply_bloom_filter
from citydesk.operators.frames import union_all
from citydesk.operators.joins import join_large, join_summary
from citydesk.storage import scratch_table, temporary_table

# Above this limit, a line could have matches beyond the next length class.
MAX_EDIT_PERCENT = 10

# Approximate maximum number of candidates per cell, and the ratio of candidates to query lines.
HOT_KEY_THRESHOLD = 2_048
_CANDIDATES_PER_QUERY = 32

# Each pass processes 1 / _N_PASSES of the indexed characters, subject to this minimum size.
_N_PASSES = 12
_LEAST_CHARS_AT_ONCE = 1 << 24

# Characters joined or searched per task, sized so its hash table (about 10 MB) fits in CPU cache.
_CHARS_PER_BUCKET = 750_000

# Each indexing task writes one file per bucket, so tasks take several once all cores are busy.
_BUCKETS_PER_TASK = 24

# Length of the n-grams used to split a hot group.
_GRAM_CHARS = 4

# Splitting emits one row per character. This many rows cost about as much as one extra block per line.
_CHARS_PER_BLOCK = 32


class _IndexPass(NamedTuple):
    """One indexing pass, covering adjacent length classes or a subset of one class's keys."""

    first_class: int
    last_class: int
    n_chars: int
    part: int
    n_parts: int


def max_edits(longer_length: Column, percent: int) -> Column:
    """Return the maximum edit distance allowed between two lines, given the longer one's length."""
    return floor(longer_length.cast("bigint") * percent / 100)


def _max_match_length(percent: int) -> Column:
    return floor(col("length").cast("bigint") * 100 / (100 - percent))


def _explode_length_classes(lines: DataFrame, percent: int) -> DataFrame:
    """Emit each matchable line once per `class_no` that could hold a match at least as long."""
    max_length = _max_match_length(percent)
    class_nos = array(_class_no(col("length").cast("bigint")), _class_no(max_length))
    eligible_lines = lines.where(max_edits(max_length, percent) > 0)
    return eligible_lines.withColumn("class_no", explode(array_distinct(class_nos)))


def _plan_passes(
    chars_by_class: Mapping[int, int], chars_per_pass: int
) -> list[_IndexPass]:
    passes: list[_IndexPass] = []
    for class_no, n_chars in sorted(chars_by_class.items()):
        if (
            passes
            and passes[-1].n_parts == 1
            and passes[-1].n_chars + n_chars <= chars_per_pass
        ):
            passes[-1] = passes[-1]._replace(
                last_class=class_no, n_chars=passes[-1].n_chars + n_chars
            )
        else:
            n_parts = math.ceil(n_chars / chars_per_pass)
            passes += [
                _IndexPass(class_no, class_no, n_chars // n_parts, part, n_parts)
                for part in range(n_parts)
            ]
    return passes


def _find_key_collisions(
    lines: DataFrame, percent: int, crowded_lines: int, passes: Sequence[_IndexPass]
) -> DataFrame:
    """Materialize the key collisions (`meetings`) of each pass and return their union."""
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    hot_keys = find_hot_keys(
        _explode_length_classes(lines, percent), percent, crowded_lines
    )

    def run_pass(index_pass: _IndexPass) -> DataFrame:
        first_class, last_class, n_chars, part, n_parts = index_pass
        n_buckets = n_chars // _CHARS_PER_BUCKET + 1
        n_tasks = min(
            n_cores * math.ceil(n_buckets / _BUCKETS_PER_TASK / n_cores), n_buckets
        )
        min_length = class_length_bounds(first_class)[0] * (100 - percent) // 100
        pass_lines = lines.where(
            col("length").between(min_length, class_length_bounds(last_class)[1])
        )
        class_lines = _explode_length_classes(pass_lines, percent).where(
            col("class_no").between(first_class, last_class)
        )
        return meetings(
            class_lines.coalesce(n_tasks), hot_keys, percent, n_buckets, part, n_parts
        )

    return union_all([scratch_table(run_pass(index_pass)) for index_pass in passes])


def _rekey_by_min_line(
    members: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Rekey each group by its minimum `line_no`, merging the groups that share that minimum."""
    group_keys = (
        (key_source or members).groupBy("group").agg(F.min("line_no").alias("name"))
    )
    return join_summary(members, group_keys, ["group"]).select(
        col("name").alias("group"), "line_no"
    )


def _join_lines(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Join materialized `members` to `lines`, using a Bloom filter to minimize the shuffle."""
    return join_large(
        members, apply_bloom_filter(lines, members, ["line_no"]), ["line_no"]
    )


def _search_cells(
    cells: DataFrame, lines: DataFrame, percent: int, chars_per_pass: int
) -> DataFrame:
    """Return the `line_no` of each query line that matches an earlier candidate in its `cell`.

    Rows with `is_rival` set are candidates and the rest are queries. A line is replicated to each
    of its cells, so their combined size can be many times that of the input text.
    """
    cells = scratch_table(cells)
    line_lengths = join_large(
        cells.select("line_no"), lines.select("line_no", "length"), ["line_no"]
    )
    if not (n_chars := line_lengths.agg(F.sum("length")).first()[0]):
        return cells.select("line_no")
    n_passes = math.ceil(n_chars / chars_per_pass)
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_chars // n_passes // _CHARS_PER_BUCKET, n_cores)

    def run_pass(pass_no: int) -> DataFrame:
        pass_cells = cells.where(pmod(xxhash64("cell"), lit(n_passes)) == pass_no)
        return find_near_duplicates_in_cells(
            _join_lines(pass_cells, lines).repartition(n_tasks, "cell"), percent
        )

    return union_all([scratch_table(run_pass(pass_no)) for pass_no in range(n_passes)])


def _match_candidate_pairs(
    pairs: DataFrame,
    hot_groups: DataFrame,
    lines: DataFrame,
    percent: int,
    chars_per_pass: int,
) -> DataFrame:
    """Return the later line of each near-duplicate pair.

    Pairs whose lines have the same primary hot group (`home`) are skipped. Each line gets its own
    cell and is compared with its most likely candidate first, then with the rest if unmatched.
    """

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        queries = candidates.selectExpr(
            "cell", "cell AS line_no", "false AS is_rival"
        ).distinct()
        cells = queries.union(candidates.selectExpr("cell", "rival", "true"))
        return _search_cells(cells, lines, percent, chars_per_pass)

    primary_groups = hot_groups.groupBy("line_no").agg(F.min("group").alias("home"))
    positions = join_summary(
        lines.select("line_no", "place"), primary_groups, ["line_no"], "left"
    )
    with_left_position = join_summary(pairs, positions, ["line_no"])
    with_both_positions = join_summary(
        with_left_position, positions.toDF("group", "other", "other_home"), ["group"]
    )
    ordered_pairs = with_both_positions.where(
        "(home = other_home) IS NOT TRUE"
    ).selectExpr(
        "if(place > other, line_no, `group`) AS cell",
        "if(place > other, `group`, line_no) AS rival",
        "n_spare",
    )
    candidates = scratch_table(ordered_pairs)
    best_candidate = max_by("rival", "n_spare").alias("rival")
    best_pairs = scratch_table(candidates.groupBy("cell").agg(best_candidate))
    duplicates = verify_candidates(best_pairs)
    unmatched = join_large(candidates, duplicates.toDF("cell"), ["cell"], "left_anti")
    return duplicates.union(
        verify_candidates(unmatched.select("cell", "rival").subtract(best_pairs))
    )


def _by_rare_grams(
    wanted: DataFrame, candidates: DataFrame, lines: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Regroup hot-group query lines (`wanted`) and `candidates` by n-gram, without losing matches.

    Any disjoint substrings can serve as segments, so each query line uses those that are rarest in
    its hot group. Lines generated from one template then collide only on their variable parts.
    """

    def explode_ngrams(members: DataFrame, step: int) -> DataFrame:
        starts = sequence(lit(0), col("length") - _GRAM_CHARS, lit(step))
        ngram = substring("points", 4 * col("start") + 1, 4 * _GRAM_CHARS)
        return (
            _join_lines(members, lines)
            .withColumn("points", encode("line", "UTF-32"))
            .withColumn("start", explode(starts))
            .withColumns({"crowd": col("group"), "group": xxhash64("group", ngram)})
            .select("group", "line_no", "crowd", "length")
        )

    ngram_index = scratch_table(
        explode_ngrams(candidates, 1).select("group", "line_no").distinct()
    )
    query_ngrams = join_summary(
        explode_ngrams(wanted, _GRAM_CHARS),
        ngram_index.groupBy("group").count(),
        ["group"],
    )
    rarity_rank = row_number().over(
        Window.partitionBy("crowd", "line_no").orderBy("count", "group")
    )
    is_needed = col("rarity") <= max_edits(_max_match_length(percent), percent) + 1
    rare_ngrams = scratch_table(
        query_ngrams.withColumn("rarity", rarity_rank)
        .where(is_needed)
        .where("count > 1")
    )
    matching_candidates = join_summary(
        ngram_index, rare_ngrams.select("group").distinct(), ["group"]
    )
    return _rekey_by_min_line(rare_ngrams, ngram_index), _rekey_by_min_line(
        matching_candidates, ngram_index
    )


def _assign_block_pairs(
    wanted: DataFrame, candidates: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each line to every `cell` that pairs its block with one on the group's other side."""
    sides = wanted.withColumn("is_rival", lit(False)), candidates.withColumn(
        "is_rival", lit(True)
    )
    members = scratch_table(union_all(sides).distinct())
    is_candidate = col("is_rival")
    n_candidate_blocks = ceil(count_if(is_candidate) / block_size)
    n_query_blocks = ceil(
        count_if(~is_candidate) / math.ceil(block_size / _CANDIDATES_PER_QUERY)
    )
    block_counts = members.groupBy("group").agg(
        n_query_blocks.alias("n_wanted"), n_candidate_blocks.alias("n_rival")
    )
    n_own_blocks = when(is_candidate, col("n_rival")).otherwise(col("n_wanted"))
    own_block = pmod(xxhash64("line_no"), n_own_blocks) + 1
    other_block = col("other")
    block_pair = when(is_candidate, array(other_block, own_block)).otherwise(
        array(own_block, other_block)
    )
    other_blocks = sequence(lit(1), col("n_wanted") + col("n_rival") - n_own_blocks)
    return (
        join_summary(
            members, block_counts.where("n_wanted > 0 AND n_rival > 0"), ["group"]
        )
        .withColumn("other", explode(other_blocks))
        .select(xxhash64("group", block_pair).alias("cell"), "line_no", "is_rival")
    )


def _merge_hot_groups(hot_groups: DataFrame) -> DataFrame:
    """Merge materialized hot groups that mostly overlap, so their lines are compared only once."""
    primary_groups = hot_groups.groupBy("line_no").agg(F.min("group").alias("home"))
    overlap_counts = (
        join_summary(hot_groups, primary_groups, ["line_no"])
        .groupBy("group", "home")
        .count()
    )
    group_keys = overlap_counts.groupBy("group").agg(
        max_by("home", struct("count", "home")).alias("name")
    )
    rekeyed = join_summary(hot_groups, group_keys, ["group"]).select(
        col("name").alias("group"), "line_no"
    )
    return scratch_table(rekeyed.distinct())


def _match_hot_groups(
    hot_groups: DataFrame,
    lines: DataFrame,
    percent: int,
    crowded_lines: int,
    chars_per_pass: int,
) -> DataFrame:
    def verify_candidates(wanted: DataFrame, candidates: DataFrame) -> DataFrame:
        return _search_cells(
            _assign_block_pairs(wanted, candidates, crowded_lines),
            lines,
            percent,
            chars_per_pass,
        )

    is_oversized = count("*") / crowded_lines > avg("length") / _CHARS_PER_BLOCK
    earliest_lines = scratch_table(
        _join_lines(hot_groups, lines.select("line_no", "place", "length"))
        .groupBy("group")
        .agg(min_by("line_no", "place").alias("line_no"), is_oversized.alias("is_vast"))
    )
    duplicates = verify_candidates(hot_groups, earliest_lines.drop("is_vast"))
    sides = [
        scratch_table(join_large(hot_groups, duplicates, ["line_no"], "left_anti")),
        hot_groups,
    ]
    if not (
        oversized_groups := earliest_lines.where("is_vast").select("group")
    ).isEmpty():
        oversized_sides = (
            scratch_table(join_summary(side, oversized_groups, ["group"]))
            for side in sides
        )
        sides = [
            join_summary(side, oversized_groups, ["group"], "left_anti").unionByName(
                regrouped
            )
            for side, regrouped in zip(
                sides, _by_rare_grams(*oversized_sides, lines, percent)
            )
        ]
    return duplicates.union(verify_candidates(*sides))


def find_near_duplicate_lines(
    lines: DataFrame, percent: int, crowded_lines: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return the `line_no` of each line within `max_edits` of a line with a smaller `place`.

    `lines` must be a materialized table of distinct lines with columns `line_no`, `line`, `length`
    and `place`. The result may contain the same `line_no` more than once.
    """
    chars_by_length = lines.groupBy("length").agg(F.sum("length").alias("n_chars"))
    chars_by_class = dict(
        _explode_length_classes(chars_by_length, percent)
        .groupBy("class_no")
        .sum("n_chars")
        .collect()
    )
    if not chars_by_class:
        return lines.select("line_no").limit(0)
    chars_per_pass = max(
        sum(chars_by_class.values()) // _N_PASSES, _LEAST_CHARS_AT_ONCE
    )
    collisions = _find_key_collisions(
        lines, percent, crowded_lines, _plan_passes(chars_by_class, chars_per_pass)
    )
    pairs = collisions.where("`group` >= 0")
    hot_groups = collisions.where("`group` < 0").drop("n_spare")
    if has_hot_groups := not hot_groups.isEmpty():
        hot_groups = _merge_hot_groups(
            scratch_table(_rekey_by_min_line(hot_groups).distinct())
        )
    elif pairs.isEmpty():
        return pairs.select("line_no")
    line_nos = scratch_table(
        pairs.select("line_no").union(pairs.select("group")).distinct()
    )
    texts = lines.select("line_no", "line", "length", "place")
    with temporary_table(
        apply_bloom_filter(texts, line_nos, ["line_no"])
    ) as paired_lines:
        duplicates = _match_candidate_pairs(
            pairs, hot_groups, paired_lines, percent, chars_per_pass
        )
    if not has_hot_groups:
        return duplicates
    with temporary_table(
        with_letter_counts(apply_bloom_filter(texts, hot_groups, ["line_no"]))
    ) as hot_lines:
        return duplicates.union(
            _match_hot_groups(
                hot_groups, hot_lines, percent, crowded_lines, chars_per_pass
            )
        )
