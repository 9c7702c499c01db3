"""Audit values that the product filters miss: renamed categories and misspelled city names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    levenshtein,
    lit,
    to_date,
)

from citydesk.functions.text import normalize_key
from citydesk.operators.frames import union_all, union_with_label
from citydesk.operators.topics import any_of
from citydesk.session import run_concurrently
from citydesk.settings import CITY_NAME, CITY_SPELLINGS
from citydesk.sources.datasets import BUSINESSES, RULE_BASED_DATASETS, Dataset
from citydesk.sources.tables import InputTables, index_rules

# Maximum Levenshtein distance from the city name for a value to count as a likely misspelling.
NEAR_MISS_EDIT_DISTANCE = 3


def category_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every category with its first and last seen dates and its untagged row count.

    A fully untagged category that first appears when another disappears indicates a rename.
    """
    tables = InputTables(spark, input_dir)

    def profile_categories(dataset: Dataset) -> DataFrame:
        df, topics = tables.with_topics(dataset)
        has_topic = any_of([topic.predicate for topic in topics])
        return df.groupBy(col(dataset.category).alias("category")).agg(
            count("*").alias("n_rows"),
            (count("*") - count_if(has_topic)).alias("n_untagged"),
            count_distinct(dataset.rule_columns["subcategory"]).alias(
                "n_subcategories"
            ),
            to_date(F.min(dataset.dated_by)).alias("first_seen"),
            to_date(F.max(dataset.dated_by)).alias("last_seen"),
        )

    return union_with_label(
        "dataset",
        {dataset.name: profile_categories(dataset) for dataset in RULE_BASED_DATASETS},
    )


def topic_rule_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows that each topic rule matches, in total and exclusively.

    A rule with no matches is misspelled or outdated. A rule with no exclusive matches is redundant,
    unless the topics are meant to overlap. Supports rule tables of any size.
    """
    tables = InputTables(spark, input_dir)

    def compute_rule_coverage(dataset: Dataset) -> DataFrame:
        rules = tables.rule_table(dataset)
        coverage = index_rules(
            dataset, tables.read(dataset.name), rules, "rule_id"
        ).coverage()
        return rules.select("rule_id", "dataset", "topic").join(
            coverage, "rule_id", "left"
        )

    return union_all(
        run_concurrently(spark, compute_rule_coverage, RULE_BASED_DATASETS)
    ).fillna(0, ["n_rows", "n_own_rows"])


def city_spelling_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which city spellings the business products accept, and flag likely misspellings."""
    spellings = (
        InputTables(spark, input_dir)
        .read(BUSINESSES.name)
        .where(isnotnull("city"))
        .groupBy("city")
        .agg(count("*").alias("n_rows"))
    )
    return spellings.withColumns(
        {
            "accepted": col("city").isin(*CITY_SPELLINGS),
            "distance": levenshtein(normalize_key("city"), lit(CITY_NAME.lower())),
        }
    ).withColumn(
        "near_miss", ~col("accepted") & (col("distance") <= NEAR_MISS_EDIT_DISTANCE)
    )
