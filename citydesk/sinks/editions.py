"""Publish versioned outputs atomically, so a failed job leaves the previous version intact.

    FOLDER/edition=000012/...

Spark's overwrite mode deletes the target before writing. Instead, this module writes to a staging
directory and commits it as the next version with a single rename. The highest version is live.
Older versions are then moved to `FOLDER/_superseded`, where a retention policy can expire them.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from citydesk.storage import Folder


def new_staging_path() -> str:
    """Return a unique staging path, relative to the output folder and ignored by readers."""
    return f"_staging/{uuid.uuid4().hex}"


def _list_versions(folder: Folder) -> dict[int, str]:
    return {
        int(version): name for version, name in folder.partitions("edition").items()
    }


def get_live_version(folder: Folder) -> Folder | None:
    versions = _list_versions(folder)
    return folder.subfolder(versions[max(versions)]) if versions else None


def promote_staged(folder: Folder, staging_path: str, output_path: str = ".") -> Folder:
    """Commit `staging_path` as the live version of `output_path`, both relative to `folder`."""
    previous_versions = _list_versions(folder.subfolder(output_path))
    version_path = f"{output_path}/edition={max(previous_versions, default=0) + 1:06d}"
    folder.promote(staging_path, version_path)
    for name in previous_versions.values():
        folder.promote(
            f"{output_path}/{name}",
            f"_superseded/{output_path}/{name}-{uuid.uuid4().hex[:8]}",
        )
    return folder.subfolder(version_path)


def publish_table(
    df: DataFrame, folder: str, reader: SparkSession | None = None
) -> DataFrame:
    """Replace the Parquet table in `folder` with `df` and read it back, using `reader` if given."""
    spark = reader or df.sparkSession
    staging_path = new_staging_path()
    df.write.parquet(f"{folder}/{staging_path}")
    return spark.read.schema(df.schema).parquet(
        promote_staged(Folder(spark, folder), staging_path).path
    )
