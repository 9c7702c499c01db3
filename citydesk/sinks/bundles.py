"""Read and write product bundles. A bundle holds the data and metadata of one chart or map.

    FOLDER/product=graffiti/edition=000012/data.csv
    FOLDER/product=graffiti/edition=000012/_manifest.json

The data and manifest are staged together and committed as the product's next version with an
atomic rename, so an interrupted job never publishes a partial bundle.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citydesk.operators.frames import create_literal_table, union_with_label
from citydesk.sinks.csv_files import write_tables
from citydesk.sinks.editions import get_live_version, new_staging_path, promote_staged
from citydesk.sources.files import CSV_DIALECT
from citydesk.sources.schemas import TEXT, Schema, to_ddl
from citydesk.storage import Folder

_log = logging.getLogger(__name__)

DATA_FILE = "data.csv"
MANIFEST_FILE = "_manifest.json"

TableWriter = Callable[
    [DataFrame, str, Sequence[str], Sequence[Column | str], str], None
]


@dataclass(frozen=True)
class Bundle:
    """The columns, row count and metadata published for one product."""

    product: str
    columns: tuple[str, ...]
    n_rows: int
    metadata: Mapping[str, Any]

    def manifest(self) -> dict[str, Any]:
        base_fields = {
            "product": self.product,
            "n_rows": self.n_rows,
            "columns": self.columns,
        }
        return {**base_fields, **self.metadata}


def _commit_bundle(
    target: Folder, staging_path: str, partition_dir: str, bundle: Bundle
) -> None:
    """Finalize the staged `partition_dir` and commit it as the product's next version."""
    staged = target.subfolder(f"{staging_path}/{partition_dir}")
    [part_file] = staged.names()
    staged.promote(part_file, DATA_FILE)
    staged.create_json(MANIFEST_FILE, bundle.manifest())
    promote_staged(target, f"{staging_path}/{partition_dir}", partition_dir)
    _log.info(
        "Published %s with %d rows in %s", bundle.product, bundle.n_rows, target.path
    )


def publish(
    df: DataFrame,
    bundles: Sequence[Bundle],
    order: Sequence[Column | str],
    folder: str,
    write_fn: TableWriter = write_tables,
) -> None:
    """Publish new versions of `bundles` from `df`, split by `product`.

    Other bundles are left unchanged. Products with the same columns are written by a single job.
    """
    bundles_by_columns = defaultdict(list)
    for bundle in bundles:
        bundles_by_columns[bundle.columns].append(bundle)

    target = Folder(df.sparkSession, folder)
    for columns, group in bundles_by_columns.items():
        staging_path = new_staging_path()
        group_df = df.where(col("product").isin([bundle.product for bundle in group]))
        write_fn(group_df, "product", columns, order, f"{folder}/{staging_path}")
        partition_dirs = target.subfolder(staging_path).partitions("product")
        for bundle in group:
            _commit_bundle(target, staging_path, partition_dirs[bundle.product], bundle)


def _read_latest_manifests(
    spark: SparkSession, folder: str
) -> dict[str, dict[str, Any]]:
    """Return the manifest of each product's latest version, keyed by data file path."""
    source, manifests = Folder(spark, folder), {}
    for partition_dir in source.partitions("product").values():
        if bundle_dir := get_live_version(source.subfolder(partition_dir)):
            manifests[f"{bundle_dir.path}/{DATA_FILE}"] = bundle_dir.read_json(
                MANIFEST_FILE
            )
    return manifests


def read_manifests(spark: SparkSession, folder: str) -> dict[str, dict[str, Any]]:
    """Return the manifest of every published bundle, keyed by product."""
    return {
        manifest["product"]: manifest
        for manifest in _read_latest_manifests(spark, folder).values()
    }


def read_bundles(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read all bundles as `schema` plus a `product` column, filling missing columns with null."""
    tables = {}
    for path, manifest in _read_latest_manifests(spark, folder).items():
        file_schema = {name: schema.get(name, TEXT) for name in manifest["columns"]}
        missing_cols = {
            name: lit(None).cast(schema[name])
            for name in schema
            if name not in file_schema
        }
        reader = spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST")
        df = reader.csv(path, to_ddl(file_schema)).withColumns(missing_cols)
        tables[manifest["product"]] = df.select(*schema)
    if not tables:
        return create_literal_table(spark, [], {"product": TEXT, **schema})
    return union_with_label("product", tables)
