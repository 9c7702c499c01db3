"""Raw snapshot archive, with each snapshot stored as Parquet under `snapshot_id=TIMESTAMP`."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format

from citydesk.storage import Folder

# A snapshot ID is the midnight timestamp of the snapshot date, e.g. 20251106T000000Z.
_SNAPSHOT_TIMESTAMP_FORMAT = "yyyyMMdd'T000000Z'"


def archive_snapshots(df: DataFrame, date_col: str, path: str) -> DataFrame:
    """Write any snapshots not yet archived, then read back and return the full archive.

    Snapshots are identified by `date_col`. Each is staged and committed with an atomic rename, so
    existing partitions are always complete and are skipped on a rerun or restart.
    """
    spark = df.sparkSession
    snapshot_ids = Folder(spark, path).partitions("snapshot_id")
    archived_dates = [
        datetime.fromisoformat(snapshot_id).date() for snapshot_id in snapshot_ids
    ]
    new_rows = df.where(~col(date_col).isin(archived_dates))
    snapshots = new_rows.withColumn(
        "snapshot_id", date_format(date_col, _SNAPSHOT_TIMESTAMP_FORMAT)
    )
    writer = snapshots.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("snapshot_id").parquet(path)
    return spark.read.schema(snapshots.schema).parquet(path)
