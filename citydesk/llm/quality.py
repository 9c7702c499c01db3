"""Quality rules with adaptive thresholds per language and source, using only native Spark.

The first pass sketches the distribution of each signal per language and source. The sketch counts
values in geometrically growing buckets (Masson, Rim and Lee, "DDSketch", 2019), so sketches merge
by addition, exactly and in any order: across tasks, from sources into languages, and across runs.
Outlier fences around each median replace fixed cutoffs, and a second pass joins documents to them.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    octet_length,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from citydesk.llm.columns import sanitize_text, with_computed_column
from citydesk.llm.text_measures import compute_text_metrics
from citydesk.operators.frames import unique_column_name
from citydesk.operators.joins import join_summary, hint_lookup_join
from citydesk.storage import scratch_table

# Relative error bound for sketch quantiles. Values below `_MIN_VALUE` share a bucket.
RELATIVE_ERROR = 0.01
_MIN_VALUE = 1e-4
_BUCKET_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two text metrics.

    `least_spread` is a floor that keeps the fences apart when nearly all documents share a value.
    """

    name: str
    amount: str
    per: str
    least_spread: float
    has_low_fence: bool = False

    def of(self, metrics: Column) -> Column:
        return try_divide(metrics[self.amount], metrics[self.per])


SIGNALS = (
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("capitals", "n_capitals", "word_chars", 0.025),
    Signal("punctuation", "n_punctuation", "n_words", 0.06),
    Signal("digits", "n_digits", "word_chars", 0.03),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.08),
    Signal("word_length", "word_chars", "n_words", 0.35, has_low_fence=True),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two global base rules and the adaptive outlier fences.

    A fence lies `fence_spreads` spreads from the median. The spread is the distance to the nearer
    quartile, which is robust to one-sided outliers. A source's fences are shrunk towards those of
    its language, and a language's towards those of the corpus. The parent's weight halves with
    every `half_trust_docs` documents. Texts shorter than `steady_words` have higher sampling
    variance, so their fences widen accordingly.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    signals: tuple[Signal, ...] = SIGNALS
    fence_spreads: float = 8.0
    half_trust_docs: int = 10
    steady_words: int = 100


def _group_key(lang: Column | str, source: Column | str) -> Column:
    """Build a null-safe join key from language and source."""
    return array(lang, source).cast("array<string>")


def sketch_signals(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Sketch all documents that contain words, as rows (`lang`, `source`, `signal`, `bucket`, `n`).

    A sketch has at most about 1,500 buckets. To merge two sketch tables, union them.
    """
    metrics_df = with_computed_column(
        docs, "measured", compute_text_metrics(sanitize_text(text_column))
    )

    def bucketize(signal: Signal) -> Column:
        value = greatest(signal.of(col("measured")), lit(_MIN_VALUE))
        bucket = ceil(log(value) / math.log(_BUCKET_GROWTH))
        return struct(lit(signal.name).alias("signal"), bucket.alias("bucket"))

    group_columns = (col(name).cast("string") for name in _GROUP_COLUMNS)
    return (
        metrics_df.where("measured.n_words > 0")
        .select(*group_columns, inline(array(*map(bucketize, rules.signals))))
        .groupBy(*_GROUP_COLUMNS, "signal", "bucket")
        .agg(count("*").alias("n"))
    )


def _explode_scopes() -> Column:
    """Explode a source into one row per rollup scope: corpus, language and source."""
    group_key = _group_key(*_GROUP_COLUMNS)
    return explode(array(*(F.slice(group_key, 1, depth) for depth in range(3)))).alias(
        "scope"
    )


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches and compute `n_docs` and the quartiles for each scope and signal."""
    merged = (
        sketches.select(_explode_scopes(), "signal", "bucket", "n")
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    sketch_window = Window.partitionBy("scope", "signal")
    rank = F.sum("n").over(sketch_window.orderBy("bucket")) / F.sum("n").over(
        sketch_window
    )
    value = F.pow(_BUCKET_GROWTH, "bucket") * (1 - RELATIVE_ERROR)
    quantiles = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    return (
        merged.withColumn("rank", rank)
        .groupBy("scope", "signal")
        .agg(
            F.sum("n").alias("n_docs"),
            *(
                F.min(when(col("rank") >= q, value)).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )


def fit_fences(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit `fences` per sketched `lang` and `source`: each signal's `median` and margin (`reach`)."""
    sketches = scratch_table(sketches)
    spread = least(col("median") - col("lower"), col("upper") - col("median"))
    min_spreads = create_map(
        *(
            lit(x)
            for signal in rules.signals
            for x in (signal.name, signal.least_spread)
        )
    )
    margin = rules.fence_spreads * greatest(spread, min_spreads[col("signal")])
    weight = 1 - F.pow(0.5, col("n_docs") / rules.half_trust_docs)
    scope_stats = _compute_quartiles(sketches).withColumns(
        {"reach": margin, "trust": weight}
    )

    def apply_shrinkage(name: str) -> Column:
        def get_at_depth(depth: int, column: str) -> Column:
            return F.max(when(size("scope") == depth, col(column)))

        value = get_at_depth(0, name)
        for depth in range(1, len(_GROUP_COLUMNS) + 1):
            value += get_at_depth(depth, "trust") * (get_at_depth(depth, name) - value)
        return value.alias(name)

    sources = (
        sketches.select(*_GROUP_COLUMNS)
        .distinct()
        .select(*_GROUP_COLUMNS, _explode_scopes())
    )
    fences = map_from_entries(collect_list(struct("signal", "fence")))
    return scratch_table(
        join_summary(sources, scope_stats, ["scope"])
        .groupBy(*_GROUP_COLUMNS, "signal")
        .agg(struct(apply_shrinkage("median"), apply_shrinkage("reach")).alias("fence"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(fences.alias("fences"))
    )


def _outlier_signals(metrics: Column, fences: Column, rules: QualityRules) -> Column:
    """Return the names of the signals that fall outside their fences."""
    variance_ratio = try_divide(lit(rules.steady_words), metrics.n_words)
    margin_scale = sqrt(greatest(variance_ratio, lit(1)))

    def get_name_if_outlier(signal: Signal) -> Column:
        fence = fences[signal.name]
        deviation = signal.of(metrics) - fence.median
        deviation = F.abs(deviation) if signal.has_low_fence else deviation
        return when(deviation > fence.reach * margin_scale, signal.name)

    return array_compact(array(*map(get_name_if_outlier, rules.signals)))


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier_sketches: DataFrame | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add metrics for each full text, `base_failed`, its outlier signals (`outlying`) and `kept`.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`.
    Fences are fitted on all of `docs`, merged with any `earlier_sketches` from `sketch_signals`.

    Every row is returned, and duplicates are counted individually. A null `lang` or `source` forms
    its own group. Null or empty text has no words and fails the base rules. A value exactly on a
    fence passes. Empty input gives empty output. Existing columns with the output names are
    replaced.
    """
    sketches = sketch_signals(docs, rules, text_column)
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    key_column, fences_column, metrics_column = (
        unique_column_name(docs, name) for name in ("group", "fences", "measured")
    )
    fences_df = (
        fit_fences(sketches, rules)
        .select(_group_key(*_GROUP_COLUMNS), "fences")
        .toDF(key_column, fences_column)
    )
    row_bytes = 80 * size(fences_column) + octet_length(concat_ws("", key_column))

    text = sanitize_text(text_column)
    metrics = col(metrics_column)
    joined = docs.withColumn(
        key_column, _group_key(*(col(name).cast("string") for name in _GROUP_COLUMNS))
    ).join(hint_lookup_join(fences_df, row_bytes), key_column, "left")
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    return (
        with_computed_column(
            joined, metrics_column, compute_text_metrics(text, rules.repeat_window)
        )
        .withColumns({name: metrics[name] for name in MEASURES})
        .withColumn("base_failed", (metrics.n_words < rules.min_words) | is_repetitive)
        .withColumn("outlying", _outlier_signals(metrics, col(fences_column), rules))
        .withColumn("kept", ~col("base_failed") & (size("outlying") == 0))
        .drop(key_column, fences_column, metrics_column)
    )
