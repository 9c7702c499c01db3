"""Incrementally stream an input table's new files, reading them in place.

Spark's file source tracks which files it has processed. It assumes that files are immutable and
that its log is intact, and silently skips rows otherwise. To let the next run detect this, each
run saves a high-water mark: the latest file modification time, file count and batch number.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from citydesk.errors import ChangedInputError, StateError
from citydesk.sinks.kept_table import KeptTable
from citydesk.sources.tables import InputTables
from citydesk.storage import Folder

HIGH_WATER_MARKS_DIR = "marks"

# Maximum number of files per micro-batch. The oldest files are processed first.
FILES_PER_BATCH = 1_000

_INITIAL_HIGH_WATER_MARK = {"newest_file": 0, "n_files": 0, "batch": -1}


@dataclass(frozen=True)
class Arrivals:
    """Selected `columns` of an append-only input `table` whose new data arrives as whole files."""

    tables: InputTables
    table: str
    columns: Sequence[str]
    files_per_batch: int = FILES_PER_BATCH

    def count_files(self, cutoff_ms: int) -> tuple[int, int, int]:
        """Return the latest mtime, total file count and count of files with mtime <= `cutoff_ms`."""
        path = self.tables.path(self.table)
        mtime = unix_millis("modificationTime")
        files_df = self.tables.spark.read.load(
            path, "binaryFile", recursiveFileLookup=True
        )
        latest_mtime = coalesce(F.max(mtime), lit(0))
        return files_df.agg(
            latest_mtime, count("*"), count_if(mtime <= cutoff_ms)
        ).first()


def _run_available_now(writer: DataStreamWriter) -> None:
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    except (StreamingQueryException, Py4JJavaError) as error:
        is_foreach_batch_error = "FOREACH_BATCH_USER_FUNCTION_ERROR" in str(error)
        if is_foreach_batch_error and StateError.__name__ not in str(error):
            raise
        raise StateError(
            "The stream cannot go on from its recorded progress"
        ) from error


def catch_up(
    source: Arrivals,
    folder: str,
    keep: Callable[[DataFrame, str], DataStreamWriter],
    kept: Callable[[SparkSession, str], KeptTable],
) -> DataFrame:
    """Process the new files in `source` and return the updated output table.

    `keep` builds the stream writer, and `kept` opens the table it writes to.

    An interrupted run resumes where it stopped. Raises `ChangedInputError` if a processed file was
    rewritten or deleted, and `StateError` if the state is corrupt or out of sync.
    """
    spark = source.tables.spark
    marks_folder = Folder(spark, f"{folder}/{HIGH_WATER_MARKS_DIR}")
    mark_files = [name for name in marks_folder.names() if name.endswith(".json")]
    last_mark = (
        marks_folder.read_state(mark_files[-1], _INITIAL_HIGH_WATER_MARK)
        if mark_files
        else _INITIAL_HIGH_WATER_MARK
    )
    latest_mtime, n_files, n_unchanged = source.count_files(last_mark["newest_file"])
    if n_unchanged < last_mark["n_files"]:
        raise ChangedInputError(
            f"A file of {source.table} has changed; use a new output folder"
        )
    try:
        kept(spark, folder).read()
    except AnalysisException as error:
        raise StateError(f"A table in {folder} has lost data") from error

    stream = source.tables.stream(source.table, source.columns, source.files_per_batch)
    _run_available_now(keep(stream, folder))
    table = kept(spark, folder)
    has_advanced = table.batch_number > last_mark["batch"]
    if n_files > last_mark["n_files"] and not has_advanced:
        raise StateError(f"The stream in {folder} has passed over new files")
    # Skip saving the high-water mark if files arrived mid-run: they may or may not have been read.
    if has_advanced and source.count_files(latest_mtime)[1] == n_files:
        new_mark = {
            "newest_file": latest_mtime,
            "n_files": n_files,
            "batch": table.batch_number,
        }
        marks_folder.create_json(f"{table.batch_number:010d}.json", new_mark)
    return table.read()
