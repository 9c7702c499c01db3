"""Read the jobs' source tables from an input folder."""

from collections.abc import Collection, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_contains, col, isnotnull, lit

from citydesk.errors import InputError
from citydesk.operators.checks import require_columns
from citydesk.operators.frames import unique_column_name
from citydesk.operators.rule_index import RuleIndex
from citydesk.operators.topics import Topic, Topics, compile_rules, tag
from citydesk.settings import CITY_SPELLINGS
from citydesk.sources import files, schemas
from citydesk.sources.datasets import (
    BUSINESS_TOPIC,
    BUSINESSES,
    PERMIT_MILESTONES,
    PERMITS,
    Dataset,
)
from citydesk.sources.wording import Wording
from citydesk.storage import Folder

# Product texts, topics and rules compiled into a query plan are collected to the driver as
# configuration, so their row count is capped.
MAX_CONFIGURATION_ROWS = 5_000

# Above this many rules, joining with a rule index is cheaper than evaluating each rule per row.
MAX_COMPILED_RULES = 250

_FORMATS = ("parquet", "csv", "json")


def _collect_config_rows(config_df: DataFrame) -> list[Row]:
    return config_df.limit(MAX_CONFIGURATION_ROWS + 1).collect()


def _check_config_row_limit(rows: list[Row], config_name: str) -> list[Row]:
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise InputError(f"{config_name} holds more than {MAX_CONFIGURATION_ROWS} rows")
    return rows


class InputTables:
    """A folder with one file or subfolder per table: `NAME.parquet`, `NAME.csv` or `NAME.json`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._parquet: dict[str, files.ParquetTable] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "Input") -> "InputTables":
        """Wrap a folder path, or reuse an existing instance so jobs share its cached metadata."""
        return source if isinstance(source, cls) else cls(spark, source)

    def path(self, table: str) -> str:
        for extension in _FORMATS:
            if self._folder.has(entry := f"{table}.{extension}"):
                return f"{self._folder.path}/{entry}"
        raise InputError(f"No table {table} in {self._folder.path}")

    def read(
        self, table: str, required: Collection[str] = (), sparse: bool = False
    ) -> DataFrame:
        """Read a table using its declared schema.

        A missing `required` column raises immediately. Other missing columns are omitted, so only
        queries that reference them fail. JSON cannot distinguish a missing column from an all-null
        one, so set `sparse` to skip the JSON check when required columns may be entirely null.
        """
        path = self.path(table)
        schema = {**schemas.TABLES, **schemas.USER_TABLES}[table]
        if path.endswith(".csv"):
            is_panel = table in schemas.FEED_PANELS.values()
            reader = files.read_csv if is_panel else files.read_free_text_csv
            df = reader(self.spark, path, schema)
        elif path.endswith(".json"):
            df = files.read_json(self.spark, path, schema, () if sparse else required)
        else:
            parquet_table = self._parquet.setdefault(
                table, files.ParquetTable(self.spark, path, schema)
            )
            df = parquet_table.read(required)
        require_columns(df, required, table)
        return df

    def read_raw(self, table: str) -> DataFrame:
        """Like `read`, but preserve a Parquet table's stored types and undeclared columns."""
        path = self.path(table)
        is_parquet = path.endswith(".parquet")
        return (
            self.spark.read.parquet(path, mergeSchema=True)
            if is_parquet
            else self.read(table)
        )

    def stream(
        self, table: str, columns: Sequence[str], files_per_batch: int
    ) -> DataFrame:
        """Read the given `columns` of a table as a file stream. All of them must exist."""
        path = self.path(table)
        schema = schemas.subset_schema(schemas.TABLES[table], columns)
        if path.endswith(".parquet"):
            self.read(table, columns)
        return files.stream_files(self.spark, path, schema, files_per_batch).select(
            *columns
        )

    def _configuration(self, table: str) -> DataFrame:
        return self.read(table, schemas.TABLES[table], sparse=True)

    @cached_property
    def _rules(self) -> list[Row]:
        return _collect_config_rows(self._configuration("topic_rules"))

    @cached_property
    def _texts(self) -> list[Row]:
        if not any(
            self._folder.has(f"product_texts.{extension}") for extension in _FORMATS
        ):
            return []
        return _check_config_row_limit(
            _collect_config_rows(self._configuration("product_texts")), "product_texts"
        )

    def wording(self, kind: str, dataset: str) -> Wording:
        """Return a dataset's map or chart templates from the optional `product_texts` table."""
        return Wording.from_rows(self._texts, kind, dataset)

    def rules(self, dataset: Dataset, trend_only: bool = False) -> list[Row]:
        dataset_rules = (
            rule
            for rule in _check_config_row_limit(self._rules, "topic_rules")
            if rule.dataset == dataset.name
        )
        return [rule for rule in dataset_rules if rule.in_trend or not trend_only]

    def topics(self, dataset: Dataset, trend_only: bool = False) -> list[Topic]:
        """Return a dataset's topics, using the trend chart definitions if `trend_only` is set.

        Rules are compiled to column expressions, so they work on batch and streaming DataFrames.
        """
        if dataset is PERMITS:
            return [
                Topic(name, isnotnull(milestone_col), milestone_col)
                for name, milestone_col in PERMIT_MILESTONES.items()
            ]
        if dataset is BUSINESSES:
            time_col = "dba_start_date" if trend_only else dataset.dated_by
            return [Topic(BUSINESS_TOPIC, col("city").isin(*CITY_SPELLINGS), time_col)]
        rules = self.rules(dataset, trend_only)
        return compile_rules(rules, dataset.rule_columns, dataset.dated_by)

    def batch_topics(self, dataset: Dataset, trend_only: bool = False) -> Topics:
        """Like `topics`, but for batch-by-batch processing with a rule table of any size."""
        if self.has_many_rules(dataset):
            return partial(self.with_topics, dataset, trend_only=trend_only)
        return self.topics(dataset, trend_only)

    def rule_table(self, dataset: Dataset, trend_only: bool = False) -> DataFrame:
        dataset_rules = self._configuration("topic_rules").where(
            col("dataset") == dataset.name
        )
        return dataset_rules.where("in_trend") if trend_only else dataset_rules

    def topic_names(self, dataset: Dataset, trend_only: bool = False) -> list[str]:
        if not self.has_many_rules(dataset):
            return sorted({rule.topic for rule in self.rules(dataset, trend_only)})
        topic_rows = _collect_config_rows(
            self.rule_table(dataset, trend_only).select("topic").distinct()
        )
        return sorted(
            name for [name] in _check_config_row_limit(topic_rows, "The list of topics")
        )

    def with_topics(
        self, dataset: Dataset, df: DataFrame | None = None, trend_only: bool = False
    ) -> tuple[DataFrame, list[Topic]]:
        """Return `df` (by default the full dataset) and its topics, for a rule table of any size.

        Large rule sets are matched through a rule index, which adds a column of matched topics.
        """
        df = self.read(dataset.name) if df is None else df
        if not self.has_many_rules(dataset):
            return df, self.topics(dataset, trend_only)
        rules = self.rule_table(dataset, trend_only)
        matched_col = unique_column_name(df, "topics_matched")
        names = self.topic_names(dataset, trend_only)
        topics = [
            Topic(name, array_contains(matched_col, name), dataset.dated_by)
            for name in names
        ]
        return index_rules(dataset, df, rules, "topic").with_labels(matched_col), topics

    def tagged(self, dataset: Dataset, trend_only: bool = False) -> DataFrame:
        """Return one row per dataset record and matching topic, for any number of topics."""
        df = self.read(dataset.name)
        if not self.has_many_rules(dataset):
            return tag(df, self.topics(dataset, trend_only))
        index = index_rules(dataset, df, self.rule_table(dataset, trend_only), "topic")
        return index.pairs().withColumn("topic_time", col(dataset.dated_by))

    def has_many_rules(self, dataset: Dataset) -> bool:
        """Return whether there are too many rules to inline in a query plan or a request."""
        return bool(dataset.rule_columns) and len(self._rules) > MAX_COMPILED_RULES


# A job's input: a folder path, or an `InputTables` instance shared by the jobs in a run.
Input = str | InputTables


def index_rules(
    dataset: Dataset, df: DataFrame, rules: DataFrame, label: str
) -> RuleIndex:
    """Build an index matching `df` against `topic_rules`. A missing column matches no condition."""
    condition_columns = {
        condition: col(name) if name in df.columns else lit(None).cast(schemas.TEXT)
        for condition, name in dataset.rule_columns.items()
    }
    return RuleIndex(df, rules, condition_columns, label, col("is_pattern"))
