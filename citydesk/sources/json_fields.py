"""Infer the fields of JSON records from the full dataset instead of a declared schema.

Records are parsed into variants, which preserve every key and its JSON type. Records with the same
keys and types share a schema (`shape`), so they are counted by shape and one of each is inspected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    flatten,
    inline,
    lit,
    map_entries,
    parse_json,
    posexplode,
    regexp_count,
    schema_of_variant,
    schema_of_variant_agg,
    struct,
    substring_index,
    transform,
    variant_get,
)

from citydesk.errors import InputError
from citydesk.functions.labels import lookup
from citydesk.functions.text import concat_text, fill_null

# Session config required to parse these records, so that a duplicate key takes its last value.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": True}

# Each key becomes a column, so the number of distinct keys is limited.
MAX_KEYS = 5_000

# Maps Spark type name prefixes to JSON type names, for all non-numeric types.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}

# A column is cast to one of these types if all its values match. Other columns stay variants.
_SCALAR_TYPES = {
    "STRING": "string",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "VOID": "string",
}

_VARIANT_MAP_TYPE = "map<string, variant>"


def explode_records(pages_df: DataFrame) -> DataFrame:
    """Explode each readable page's `body` into one row per `record`, with a 0-based `position`."""
    page = col("page")
    records = coalesce(variant_get(page, "$.results", "variant"), page).cast(
        "array<variant>"
    )
    parsed_df = pages_df.withColumn("page", parse_json("body")).drop("body")
    return parsed_df.select("*", posexplode(records).alias("position", "record")).drop(
        "page"
    )


def group_by_shape(records_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Group by `group_keys` and `shape`, returning a sample `record` and the count `n_records`."""
    return records_df.groupBy(
        *group_keys, schema_of_variant("record").alias("shape")
    ).agg(count("*").alias("n_records"), first("record").alias("record"))


def _json_type(value: Column) -> Column:
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return fill_null(lookup(type_name, _JSON_TYPES), "number")


def _object_entries(prefix: Column, value: Column) -> Column:
    """Return the `path` and `value` of each key in an object, or an empty array for non-objects."""
    entries = transform(
        map_entries(value.try_cast(_VARIANT_MAP_TYPE)),
        lambda x: struct(concat(prefix, x.key).alias("path"), x.value.alias("value")),
    )
    return coalesce(entries, array())


def _typed_paths(record: Column, max_depth: Column) -> Column:
    """Return the distinct `path` and `json_type` of a record's fields, traversed breadth-first."""

    def add_next_level(levels: Column, _: Column) -> Column:
        children = transform(
            levels[0], lambda x: _object_entries(concat_text(x.path, "."), x.value)
        )
        return array_prepend(levels, flatten(children))

    def to_typed_path(entry: Column) -> Column:
        return struct(
            entry.path.alias("path"), _json_type(entry.value).alias("json_type")
        )

    top_level = array(_object_entries(lit(""), record))
    initial = top_level.cast("array<array<struct<path: string, value: variant>>>")
    fields = flatten(
        aggregate(array_repeat(lit(0), max_depth - 1), initial, add_next_level)
    )
    return array_distinct(transform(fields, to_typed_path))


def count_fields(shapes_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count records (`n_records`) by `group_keys`, dotted field `path` and `json_type`.

    Nested objects are traversed to any depth; arrays are not traversed.
    """
    n_objects = regexp_count("shape", lit("OBJECT<"))
    fields_df = shapes_df.select(
        *group_keys, "n_records", inline(_typed_paths(col("record"), n_objects))
    )
    return fields_df.groupBy(*group_keys, "path", "json_type").agg(
        F.sum("n_records").alias("n_records")
    )


def infer_columns(shapes_df: DataFrame, reserved_names: Sequence[str]) -> list[Column]:
    """Return a column for each top-level key of `record`, with a type that fits all its values.

    Spark column names are case-insensitive, so underscores are appended to a key that collides with
    another key or with `reserved_names`. Each column stores its original key in its metadata.
    """
    entries_df = shapes_df.select(explode(col("record").cast(_VARIANT_MAP_TYPE)))
    key_types = (
        entries_df.groupBy("key").agg(schema_of_variant_agg("value")).take(MAX_KEYS + 1)
    )
    if len(key_types) > MAX_KEYS:
        raise InputError(f"The records have more than {MAX_KEYS} different keys")
    used_names, columns = {"", *reserved_names}, []
    for key, dtype in sorted(
        key_types, key=lambda row: (row.key != row.key.lower(), row.key)
    ):
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        value = (
            col("record")
            .cast(_VARIANT_MAP_TYPE)[key]
            .cast(_SCALAR_TYPES.get(dtype, "variant"))
        )
        columns.append(value.alias(name, metadata={"key": key}))
    return columns
