"""Topics: named, overlapping filters that are all applied in one scan."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, isnotnull, lit, when


@dataclass(frozen=True, eq=False)
class Topic:
    """A named row filter (`predicate`) and its event-time column (`time`)."""

    name: str
    predicate: Column
    time: str


# Takes a static DataFrame, such as a micro-batch, and returns it with the topics to evaluate on it.
# Unlike compiled topics, it can join against rule sets too large to inline in a query plan.
Matcher = Callable[[DataFrame], tuple[DataFrame, Sequence[Topic]]]

Topics = Sequence[Topic] | Matcher


def resolve_topics(df: DataFrame, topics: Topics) -> tuple[DataFrame, Sequence[Topic]]:
    """Return the DataFrame and its topics, calling `topics` first if it is a matcher."""
    return topics(df) if callable(topics) else (df, topics)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def _like(text: Column, pattern: str) -> Column:
    """Match a LIKE pattern, treating backslashes as literals rather than as Spark's escapes.

    Checking for the longest literal substring first avoids evaluating the regex on most rows.
    """
    longest_literal = max(re.split("[%_]", pattern), key=len)
    return text.contains(longest_literal) & text.like(pattern.replace("\\", "\\\\"))


def _matches_all(conditions: Mapping[str, str], is_pattern: bool) -> Column:
    predicate = lit(True)
    for name, value in conditions.items():
        predicate &= _like(F.col(name), value) if is_pattern else F.col(name) == value
    return predicate


def _matches_any(rules: Iterable[Row], columns: Mapping[str, str]) -> Column:
    isin_values = defaultdict(list)
    predicates = []
    for rule in rules:
        conditions = {
            name: rule[key] for key, name in columns.items() if rule[key] is not None
        }
        if len(conditions) == 1 and not rule.is_pattern:
            [(name, value)] = conditions.items()
            isin_values[name].append(value)
        else:
            predicates.append(_matches_all(conditions, rule.is_pattern))
    return any_of(
        [F.col(name).isin(values) for name, values in isin_values.items()] + predicates
    )


def compile_rules(
    rules: Iterable[Row], columns: Mapping[str, str], time_col: str
) -> list[Topic]:
    """Compile rule rows into one predicate per topic, so that tagging needs no join.

    A row belongs to a topic if it satisfies every non-null condition of any of the topic's rules.
    `columns` maps rule conditions to the columns they test; unmapped conditions are ignored.
    """
    by_topic = defaultdict(list)
    for rule in rules:
        by_topic[rule.topic].append(rule)
    return [
        Topic(name, _matches_any(by_topic[name], columns), time_col)
        for name in sorted(by_topic)
    ]


def _topic_time(topics: Sequence[Topic]) -> Column:
    names_by_time_col = defaultdict(list)
    for topic in topics:
        names_by_time_col[topic.time].append(topic.name)
    if len(names_by_time_col) == 1:
        return F.col(topics[0].time)
    cases = [
        when(F.col("topic").isin(names), F.col(col))
        for col, names in names_by_time_col.items()
    ]
    return coalesce(*cases, lit(None).cast("timestamp_ntz"))


def topic_memberships(topics: Sequence[Topic]) -> Column:
    """Return an array with one element per topic: its name if the row matches, otherwise null."""
    return array(*(when(topic.predicate, topic.name) for topic in topics)).cast(
        "array<string>"
    )


def tag(df: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Return one row per input row and matching topic, adding `topic` and `topic_time`."""
    return (
        df.where(any_of([topic.predicate for topic in topics]))
        .withColumn("topic", explode(topic_memberships(topics)))
        .where(isnotnull("topic"))
        .withColumn("topic_time", _topic_time(topics))
    )
