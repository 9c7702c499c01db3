"""Match rows against an arbitrarily large rule table using an inverted n-gram index.

Here an n-gram is text that a value must contain to satisfy a condition: the full string, a prefix
or a short substring. Rows are deduplicated into profiles (distinct combinations of the tested
values), and n-grams are extracted from those. Each rule is indexed by its rarest n-gram and
evaluated only against the profiles that contain it. This avoids both a cross join and collecting
either table to the driver.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    sequence,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from citydesk.functions.text import concat_text
from citydesk.operators.frames import unique_column_name
from citydesk.operators.joins import join_summary, hint_lookup_join
from citydesk.storage import scratch_table

# A prefix may contain `_` wildcards, so there are up to 2**NGRAM_CHARS wildcard masks.
NGRAM_CHARS = 8

_WHOLE, _BEGINNING, _SUBSTRING = range(3)

# Sentinel n-gram for rules that require no text. It matches every row.
_ANY = 0

# Estimated size of an n-gram in a broadcast hash table, and of a row excluding its strings.
_ENTRY_BYTES = 64


def _encode_fixed_width(text: Column) -> Column:
    """Encode text at four bytes per character, allowing random access into long strings."""
    return encode(make_valid_utf8(text), "UTF-32")


def _condition_ngrams(slot: int) -> Column:
    """Return the `slot`, `kind` and `text` of every n-gram required by a rule's condition."""
    condition = col("conditions")[slot]

    def ngram(kind: int, text: Column) -> Column:
        return struct(
            lit(slot).alias("slot"), lit(kind).alias("kind"), text.alias("text")
        )

    def substring_ngrams(text: Column) -> Column:
        starts = sequence(lit(1), greatest(length(text) - NGRAM_CHARS + 1, lit(1)))
        return transform(
            starts, lambda i: ngram(_SUBSTRING, substring(text, i, NGRAM_CHARS))
        )

    prefix = substring(substring_index(condition, "%", 1), 1, NGRAM_CHARS)
    literal_ngrams = flatten(transform(split(condition, "[%_]"), substring_ngrams))
    pattern_ngrams = F.filter(
        array_append(literal_ngrams, ngram(_BEGINNING, prefix)), lambda x: x.text != ""
    )
    exact_ngrams = array(ngram(_WHOLE, condition))
    required_ngrams = when(col("is_pattern"), pattern_ngrams).otherwise(exact_ngrams)
    return when(condition.isNotNull(), required_ngrams).otherwise(array())


def _build_rule_ngrams(rules: DataFrame, n_slots: int) -> DataFrame:
    """Return one row per `rule_no` and required `gram`, with the `shape` used to extract it."""
    ngrams = array_distinct(concat(*map(_condition_ngrams, range(n_slots))))
    ngram = when(
        isnotnull("text"), xxhash64("slot", "kind", _encode_fixed_width(col("text")))
    )
    mask = when(col("kind") != _WHOLE, regexp_replace("text", "[^_]", "x"))
    return rules.select("rule_no", inline_outer(ngrams)).select(
        "rule_no",
        ngram.otherwise(_ANY).alias("gram"),
        struct("slot", "kind", mask.alias("mask")).alias("shape"),
    )


def _build_profile_ngrams(profiles: DataFrame, rule_ngrams: DataFrame) -> DataFrame:
    """Return (`profile_no`, `gram`) pairs for every n-gram shape used by a rule."""
    kind = col("kind")
    mask = col("mask")
    code_points = col("points")
    value = get("values", col("slot"))

    def masked_char(pos: int) -> Column:
        mask_char = substring(mask, pos, 1)
        return when(mask_char == "x", substring(value, pos, 1)).otherwise(mask_char)

    prefix = concat(*map(masked_char, range(1, NGRAM_CHARS + 1)))
    encoded = _encode_fixed_width(when(kind == _BEGINNING, prefix).otherwise(value))
    width = when(kind == _SUBSTRING, 4 * length(mask)).otherwise(length(code_points))
    starts = sequence(lit(1), greatest(length(code_points) - width + 1, lit(1)), lit(4))
    ngram = xxhash64("slot", kind, substring(code_points, col("start"), width))
    return (
        profiles.withColumn("shapes", rule_ngrams.agg(collect_set("shape")).scalar())
        .select("profile_no", "values", inline("shapes"))
        .where(value.isNotNull())
        .withColumn("points", encoded)
        .withColumn("start", explode(starts))
        .select("profile_no", ngram.alias("gram"))
    )


def _like_to_regex(pattern: Column) -> Column:
    """Convert a LIKE pattern to a regex, using atomic groups to avoid catastrophic backtracking."""
    escaped = regexp_replace(pattern, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    body = regexp_replace(translate(escaped, "_", "."), "%([^%]*+)(?=%)", "(?>.*?$1)")
    return concat_text(r"(?s)\A", replace(body, lit("%"), lit(".*")), r"\z")


def _matches_condition(slot: int) -> Column:
    value = col("values")[slot]
    condition = col("conditions")[slot]
    matches_pattern = when(col("is_pattern"), rlike(value, _like_to_regex(condition)))
    return condition.isNull() | matches_pattern.otherwise(value == condition)


def _estimate_row_bytes(*columns: str) -> Column:
    return _ENTRY_BYTES + sum(
        octet_length(col(name).cast("string")) for name in columns
    )


class RuleIndex:
    """An index of the rules matched by each distinct combination of tested values in `df`.

    `fields` maps each condition column of `rules` to the string expression it tests. A row matches
    a rule if it satisfies all of its non-null conditions; a null value satisfies none. Conditions
    test for equality or, where `is_pattern` is true, are LIKE patterns over the whole value: `%`
    matches any sequence of characters, `_` matches one, and there is no escape character. Only the
    `label` column of a matched rule is kept.
    """

    def __init__(
        self,
        df: DataFrame,
        rules: DataFrame,
        fields: Mapping[str, Column],
        label: str,
        is_pattern: Column | bool = True,
    ):
        self._rows = df
        self._label = label
        self._values = array(*fields.values())
        row_id = monotonically_increasing_id()
        counts = df.groupBy(
            *(expr.alias(name) for name, expr in fields.items())
        ).count()
        profiles = scratch_table(
            counts.select(
                row_id.alias("profile_no"), array(*fields).alias("values"), "count"
            )
        )
        normalized_rules = rules.select(
            struct(col(label).alias("value")).alias("label"),
            array(*fields).alias("conditions"),
            lit(is_pattern).alias("is_pattern"),
        )
        rules_with_id = scratch_table(
            normalized_rules.distinct().withColumn("rule_no", row_id)
        )
        candidates = self._candidates(profiles, rules_with_id, len(fields))
        matches = candidates.where(
            reduce(and_, map(_matches_condition, range(len(fields))))
        )
        self._matches = scratch_table(
            matches.select("values", "count", "label").distinct()
        )

    @staticmethod
    def _candidates(profiles: DataFrame, rules: DataFrame, n_slots: int) -> DataFrame:
        rule_ngrams = scratch_table(_build_rule_ngrams(rules, n_slots))
        lookup = hint_lookup_join(rule_ngrams.select("gram"), _ENTRY_BYTES)
        matched = _build_profile_ngrams(profiles, rule_ngrams).join(
            lookup, "gram", "left_semi"
        )
        sentinels = profiles.select("profile_no", lit(_ANY).alias("gram"))
        hits = scratch_table(matched.distinct().unionByName(sentinels))
        frequencies = join_summary(
            rule_ngrams, hits.groupBy("gram").count(), ["gram"], "left"
        )
        rarest = min_by("gram", coalesce("count", lit(0))).alias("gram")
        index = scratch_table(
            rules.join(frequencies.groupBy("rule_no").agg(rarest), "rule_no")
        )
        pairs = hits.join(
            hint_lookup_join(index, _estimate_row_bytes("label", "conditions")), "gram"
        )
        return pairs.join(
            hint_lookup_join(profiles, _estimate_row_bytes("values")), "profile_no"
        )

    def _joined(self, labels: DataFrame, name: str, how: str) -> DataFrame:
        key = unique_column_name(self._rows, "values")
        lookup = hint_lookup_join(labels, _estimate_row_bytes("values", "label")).toDF(
            key, name
        )
        return (
            self._rows.drop(name).join(lookup, self._values == col(key), how).drop(key)
        )

    def pairs(self) -> DataFrame:
        """Return one row per input row and matching label, preserving duplicate input rows."""
        joined = self._joined(self._matches.drop("count"), self._label, "inner")
        return joined.withColumn(self._label, col(self._label)["value"])

    def with_labels(self, output_col: str) -> DataFrame:
        """Add an array of each row's labels, or null if none match. The label set must be small."""
        labels = self._matches.groupBy("values").agg(
            collect_list("label.value").alias("label")
        )
        return self._joined(scratch_table(labels), output_col, "left")

    def coverage(self) -> DataFrame:
        """Count all matches (`n_rows`) and exclusive matches (`n_own_rows`) per matched label."""
        label_counts = self._matches.groupBy("values").agg(count("*").alias("n_labels"))
        n_exclusive = when(col("n_labels") == 1, col("count")).otherwise(0)
        return (
            join_summary(self._matches, label_counts, ["values"])
            .groupBy(col("label.value").alias(self._label))
            .agg(F.sum("count").alias("n_rows"), F.sum(n_exclusive).alias("n_own_rows"))
        )
