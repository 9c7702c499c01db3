"""Shared storage: reliable checkpoints, scratch folders and small metadata files.

All I/O uses the path's Hadoop file system, so jobs run unchanged on a local disk, HDFS or an
object store and tolerate the loss of any executor.
"""

import copy
import json
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from citydesk.errors import StateError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's folder name for a partition whose value is empty.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage"
                )
            folder = tempfile.mkdtemp(prefix="citydesk-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused path inside the shared folder."""
    return f"{get_shared_folder(spark)}/citydesk/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the job's output path under `output_dir`, or under a new scratch folder if unset."""
    return f"{output_dir or new_scratch_folder(spark)}/{job_name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint to avoid recomputation when a plan reuses them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared folder.

    Unlike a checkpoint, the table is compressed and supports column pruning in downstream steps.
    """
    return save_table(rows, new_scratch_folder(rows.sparkSession))


@contextmanager
def temporary_table(
    rows: DataFrame, options: Mapping[str, str | int] | None = None
) -> Iterator[DataFrame]:
    """Like `scratch_table`, but delete the table on exit. Use for large intermediate results.

    `options` are passed to the Parquet writer. The write fails if the path already exists, so
    cleanup never deletes pre-existing data.
    """
    spark = rows.sparkSession
    rows.write.options(**(options or {})).parquet(path := new_scratch_folder(spark))
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize_for_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Like `scratch_table`, but read back in `spark` so a cloned session's config does not leak."""
    rows.write.parquet(path := new_scratch_folder(spark))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action.

    Use for a sequence of materialized steps whose shuffles are never reused: executors then only
    need enough disk for the largest step. The previous setting is restored on exit.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class Folder:
    """A folder on any Hadoop file system, with helpers for listings and small JSON documents."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._child("")).isFile()

    def subfolder(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.has(""):
            return []
        entries = self._files.listStatus(self._child(""))
        return sorted(entry.getPath().getName() for entry in entries)

    def partitions(self, column: str) -> dict[str, str]:
        """Map each partition value of `column` to its subfolder name."""
        prefix = f"{column}="
        encoded_values = {
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        }
        return {
            "" if value == _EMPTY_PARTITION else unquote(value): prefix + value
            for value in sorted(encoded_values)
        }

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def read_state(self, name: str, keys: Iterable[str] = ()) -> dict[str, Any]:
        """Read a previous run's state, which must be a valid JSON object containing all `keys`."""
        try:
            state = self.read_json(name)
        except (ValueError, Py4JError) as error:
            raise StateError(f"Cannot read {self.path}/{name}") from error
        if not isinstance(state, dict) or not state.keys() >= set(keys):
            raise StateError(f"{self.path}/{name} is incomplete")
        return state

    def create_json(self, name: str, document: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        staging_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(
                json.dumps(document, indent=1, ensure_ascii=False, default=str).encode()
            )
        finally:
            stream.close()
        self.promote(staging_name, name)

    def promote(self, staging_name: str, name: str) -> None:
        """Rename a staged entry to its final name, which must not already exist."""
        target = self._child(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(staging_name), target
        ):
            raise FileExistsError(f"Cannot create {self.path}/{name}")
