"""Find near-duplicate lines in each cell (a bounded candidate set) of the edit-distance join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    expr,
    lit,
    octet_length,
    replace,
    split,
    transform,
    when,
)

from citydesk.llm.columns import let
from citydesk.llm.edit_distance import within_edits
from citydesk.operators.joins import hint_shuffle_join

_N_LETTER_BINS = 32


def with_letter_counts(lines: DataFrame) -> DataFrame:
    """Add `letters`, a binned histogram of each line's characters."""
    bins = transform(
        split("line", ""), lambda char: F.char(F.ascii(char) % _N_LETTER_BINS)
    )

    def count_per_bin(binned: Column) -> Column:
        with_bin_removed = (replace(binned, lit(chr(i))) for i in range(_N_LETTER_BINS))
        return array(
            *(octet_length(binned) - octet_length(rest) for rest in with_bin_removed)
        )

    return lines.withColumn("letters", let(array_join(bins, ""), count_per_bin))


def find_near_duplicates_in_cells(
    members: DataFrame, max_edit_percent: int
) -> DataFrame:
    """Return the `line_no` of each near-duplicate of an earlier `is_rival` line in its `cell`.

    The search for each line stops at the first match. If `with_letter_counts` was applied, the
    counts filter out most candidates first: an edit adds at most one letter and removes at most one.
    """
    max_edits = (
        f"(bigint(greatest(own.length, rival.length)) * {max_edit_percent} div 100)"
    )
    length_diff = "abs(own.length - rival.length)"
    prefilter = f"{length_diff} <= {max_edits}"
    if "letters" in members.columns:
        bin_diffs = (
            f"abs(own.letters[{i}] - rival.letters[{i}])" for i in range(_N_LETTER_BINS)
        )
        prefilter += f" AND {length_diff} + {' + '.join(bin_diffs)} <= 2 * {max_edits}"
    is_near_duplicate = when(
        expr(f"{prefilter} AND rival.place < own.place"),
        within_edits("own.line", "rival.line", max_edits),
    )
    probes = members.where("NOT is_rival").alias("own")
    candidates = hint_shuffle_join(members.where("is_rival").alias("rival"))
    return probes.join(
        candidates, expr("own.cell = rival.cell") & is_near_duplicate, "semi"
    ).select("line_no")
