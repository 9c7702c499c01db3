"""Check the columns of each file in a Parquet table with one distributed scan of the footers."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Sentinel reported as a missing column when a footer cannot be read without Spark's connectors.
UNREADABLE = ""


def find_files_missing_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> dict[str, str]:
    """Map each column missing from a file under `path` to the URI of the first such file."""

    def get_missing_columns(uri: str) -> set[str]:
        try:
            filesystem, file_path = FileSystem.from_uri(uri)
            file_columns = pq.read_schema(file_path, filesystem=filesystem).names
        except (OSError, pa.ArrowException):
            return {UNREADABLE}
        return {
            name
            for name in columns
            if name not in file_columns and f"/{name}=" not in file_path
        }

    def scan_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            if missing := sorted(get_missing_columns(uri)):
                yield pa.record_batch({"name": missing, "uri": [uri] * len(missing)})
            if UNREADABLE in missing:
                return

    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    missing_df = files_df.select("_metadata.file_path").mapInArrow(
        scan_footers, "name string, uri string"
    )
    return dict(missing_df.groupBy("name").agg(F.min("uri")).collect())
