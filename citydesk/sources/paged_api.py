"""A Spark data source for tables served by a paginated API.

DataFrame filters are pushed down to the API where it supports them, and Spark applies the rest.
Each task reads one key range using keyset pagination, so the scan tolerates concurrent changes
to the table.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.functions import isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citydesk.session import ship_module_with_tasks
from citydesk.sources.page_client import (
    Condition,
    Filter,
    PagedQuery,
    Transport,
    paginate_by_key,
    find_range_boundaries,
)
from citydesk.sources.schemas import Schema, to_ddl

ship_module_with_tasks(__name__)

# Default number of concurrent requests. Callers can raise it if the API can handle more.
DEFAULT_PARALLELISM = 8

OPERATORS = ("=", "!=", "<", "<=", ">", ">=", "IN", "LIKE", "IS NULL", "IS NOT NULL")

_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

_COMPARISON_OPERATORS = {
    datasource.LessThan: "<",
    datasource.LessThanOrEqual: "<=",
    datasource.GreaterThan: ">",
    datasource.GreaterThanOrEqual: ">=",
}
_LIKE_PATTERNS = {
    datasource.StringStartsWith: "{}%",
    datasource.StringEndsWith: "%{}",
    datasource.StringContains: "%{}%",
}


def _format_literal(value: str | int | date) -> str:
    return value.isoformat() if isinstance(value, date) else str(value)


def _translate_filter(spark_filter: datasource.Filter) -> Condition | None:
    """Translate a Spark filter to an API predicate, or return None if pushdown could lose records.

    String collation and NaN handling vary between APIs, so such comparisons are not pushed down.
    """
    match spark_filter:
        case datasource.IsNull([column]):
            return Condition(column, "IS NULL")
        case datasource.IsNotNull([column]):
            return Condition(column, "IS NOT NULL")
        case datasource.EqualTo([column], str() | int() | date() as value):
            return Condition(column, "=", _format_literal(value))
        case datasource.Not(
            datasource.EqualTo([column], str() | int() | date() as value)
        ):
            return Condition(column, "!=", _format_literal(value))
        case datasource.In([column], [str() | int() | date(), *_] as values):
            return Condition(
                column, "IN", tuple(_format_literal(x) for x in values if x is not None)
            )
        case datasource.Filter(attribute=[column], value=int() | date() as value):
            if operator := _COMPARISON_OPERATORS.get(type(spark_filter)):
                return Condition(column, operator, _format_literal(value))
        case datasource.Filter(attribute=[column], value=str(value)):
            if (pattern := _LIKE_PATTERNS.get(type(spark_filter))) and set(
                value
            ).isdisjoint("%_\\"):
                return Condition(column, "LIKE", pattern.format(value))
    return None


def _to_nested_scalar(value: object, dtype: pa.DataType) -> pa.Scalar:
    try:
        return pa.scalar(value, dtype)
    except (pa.ArrowInvalid, pa.ArrowTypeError):
        return pa.scalar(None, dtype)


def _to_arrow_array(records: list[dict], field: pa.Field) -> pa.Array:
    """Cast a field's values to its type. Invalid scalars raise; invalid objects become null."""
    values = [record.get(field.name) for record in records]
    if pa.types.is_nested(field.type):
        return pa.array(
            [_to_nested_scalar(value, field.type) for value in values], field.type
        )
    strings = [x if x is None or isinstance(x, str) else json.dumps(x) for x in values]
    return pa.array(strings, pa.string()).cast(field.type)


@dataclass
class _PagedReader(datasource.DataSourceReader):
    transport: Transport
    query: PagedQuery
    operators: Collection[str]
    n_lanes: int
    schema: pa.Schema

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for spark_filter in filters:
            condition = _translate_filter(spark_filter)
            if condition and condition.operator in self.operators:
                self.query = replace(self.query, where=(*self.query.where, condition))
            else:
                yield spark_filter

    def partitions(self) -> list[datasource.InputPartition]:
        """Partition by key range. The outer ranges are unbounded, so any key is in exactly one."""
        boundaries = find_range_boundaries(self.transport, self.query, self.n_lanes)
        return list(map(datasource.InputPartition, pairwise([None, *boundaries, None])))

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        lower, upper = partition.value
        for page in paginate_by_key(
            self.transport, self.query.keyed(">", lower).keyed("<=", upper)
        ):
            yield pa.record_batch(
                [_to_arrow_array(page, field) for field in self.schema], self.schema
            )


@dataclass(frozen=True)
class PagedTable:
    """An API table fetched through `transport` and projected to the columns in `schema`.

    `order_by` starts with the record key, which must be in `schema`, and only exact duplicates may
    tie on it. `operators` lists the filter operators the API supports. `where` holds predicates
    that Spark does not push down: OR conditions and filters on columns that are not fetched.
    """

    transport: Transport
    schema: Schema
    order_by: str
    where: Filter = ()
    page_size: int = 1000
    n_lanes: int = DEFAULT_PARALLELISM
    operators: Collection[str] = OPERATORS

    def open(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame. Every action scans the API and fails if any page fails.

        Spark keeps a single set of pushed filters for each opened Python source, so open the table
        separately for each use in a query plan, or materialize it first. Enables filter pushdown
        for Python data sources on the session.
        """
        query = PagedQuery(
            tuple(self.schema), self.order_by, self.where, self.page_size
        )
        reader_factory = partial(
            _PagedReader, self.transport, query, self.operators, self.n_lanes
        )
        source_name = f"paged_table_{uuid.uuid4().hex}"

        class PagedSource(datasource.DataSource):
            @classmethod
            def name(cls) -> str:
                return source_name

            def reader(self, schema: StructType) -> _PagedReader:
                return reader_factory(to_arrow_schema(schema))

        spark.conf.set(_PUSHDOWN_SETTING, True)
        spark.dataSource.register(PagedSource)
        df = spark.read.format(source_name).schema(to_ddl(self.schema)).load()
        # Always push a filter: an action with none would reuse the previous action's filters.
        return df.where(isnotnull(query.key))

    def scan(self, spark: SparkSession) -> DataFrame:
        """Like `open`, for a table whose `where` already contains all server-side predicates.

        Spark plans each opened source in separate driver-side Python processes, which request the
        key ranges. Here all requests run in tasks, so any number of scans can run concurrently.
        Filters added to the DataFrame are applied by Spark rather than pushed down.
        """
        query = PagedQuery(
            tuple(self.schema), self.order_by, self.where, self.page_size
        )
        query = replace(
            query, where=(*query.where, Condition(query.key, "IS NOT NULL"))
        )
        schema = StructType.fromDDL(to_ddl(self.schema))
        reader = _PagedReader(
            self.transport, query, (), self.n_lanes, to_arrow_schema(schema)
        )

        def find_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _ in batches:
                bounds = [partition.value for partition in reader.partitions()]
                yield pa.record_batch(
                    {"borders": pa.array(bounds, pa.list_(pa.string()))}
                )

        bounds_df = spark.range(1, numPartitions=1).mapInArrow(
            find_ranges, "borders array<string>"
        )
        ranges = [datasource.InputPartition(row.borders) for row in bounds_df.collect()]

        def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                yield from reader.read(ranges[index])

        return spark.range(len(ranges), numPartitions=len(ranges)).mapInArrow(
            read_ranges, schema
        )
