"""An incrementally updated Parquet table with atomic commits.

Spark's overwrite replaces partitions one at a time, so a crash could leave a batch half applied.
Here each batch writes its rows to a new folder and then adds a small commit file listing the active
folders. Until that file exists, readers see the previous version of the table.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from citydesk.errors import StateError
from citydesk.operators.frames import create_literal_table
from citydesk.operators.joins import hint_lookup_join
from citydesk.sources.schemas import Schema, to_ddl
from citydesk.storage import Folder

_log = logging.getLogger(__name__)

# Spark config keys and defaults for partitioning tables that are keyed by ID.
IDS_PER_STRIPE = ("spark.citydesk.idsPerStripe", "262144")
ID_BUCKETS = ("spark.citydesk.idBuckets", "1024")

# Partition expression for small tables.
SINGLE_PARTITION = "0"

# A partition with at least this many folders is compacted into one.
MAX_FOLDERS = 64

# Estimated size of one ID in a broadcast hash table.
_ID_BYTES = 64


class MicroBatch(NamedTuple):
    """A micro-batch ID. Includes the stream, as numbering restarts at 0 if a checkpoint is lost."""

    stream: str
    number: int


def id_bucket(spark: SparkSession, id_column: str) -> str:
    """Return a partition expression that assigns ranges of consecutive IDs to buckets round-robin.

    A nightly load mostly contains recent IDs and so touches few buckets, while the number of
    buckets stays bounded even for scattered IDs.
    """
    stripe_size, n_buckets = (
        int(spark.conf.get(*setting)) for setting in (IDS_PER_STRIPE, ID_BUCKETS)
    )
    return f"pmod({id_column} div {stripe_size}, {n_buckets})"


class KeptTable:
    """A table partitioned by `layout`, a low-cardinality, non-null SQL expression.

    A commit can record the micro-batch it applied and `notes`, metadata versioned with the rows.
    A table supports one writer at a time, and its layout is fixed at creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        layout: str = SINGLE_PARTITION,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._commits = Folder(spark, f"{path}/commits")
        self._head = {
            "version": 0,
            "layout": layout,
            "batch": None,
            "notes": {},
            "parts": {},
        }
        if commit_files := [
            name for name in self._commits.names() if name.endswith(".json")
        ]:
            self._head = self._commits.read_state(commit_files[-1], keys=self._head)

    def _folders(self, partitions: Iterable[str] | None = None) -> set[str]:
        selected = self.parts if partitions is None else partitions
        return {
            folder for part in selected for folder in self._head["parts"].get(part, ())
        }

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_literal_table(self._spark, [], self._schema)
        paths = (f"{self._path}/{folder}" for folder in sorted(folders))
        return self._spark.read.schema(to_ddl(self._schema)).parquet(*paths)

    def _written_parts(self, folder: str) -> dict[str, str]:
        partition_dirs = Folder(self._spark, f"{self._path}/{folder}").partitions(
            "part"
        )
        return {part: f"{folder}/{name}" for part, name in partition_dirs.items()}

    @property
    def _part(self) -> Column:
        return expr(self._head["layout"]).cast("string")

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._head["version"]

    @property
    def batch_number(self) -> int:
        """The number of the last applied batch, or -1 if there is none."""
        return MicroBatch(*self._head["batch"]).number if self._head["batch"] else -1

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._head["notes"]

    @property
    def parts(self) -> set[str]:
        return set(self._head["parts"])

    def has_applied(self, batch: MicroBatch) -> bool:
        """Return whether `batch` was the last one applied, as when it is replayed after a restart.

        Any batch other than the last or the next would lose or duplicate rows, and raises an error.
        """
        last_batch = MicroBatch(*self._head["batch"] or (batch.stream, -1))
        if (
            batch.stream != last_batch.stream
            or batch.number - last_batch.number not in (0, 1)
        ):
            raise StateError(
                f"{self._path} stands at {last_batch}, but its stream at {batch}"
            )
        return batch == last_batch

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` belong to."""
        return set(df.agg(collect_set(self._part)).first()[0])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        return self._read_folders(self._folders(partitions))

    def rows_with_ids_of(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return stored rows whose integer ID appears in `df`, reading only matching partitions."""
        partitions = self.parts and self.parts & self.parts_of(df)
        if not partitions:
            return self.read(partitions)
        ids_df = hint_lookup_join(df.select(id_column), _ID_BYTES)
        return self.read(partitions).join(ids_df, id_column, "left_semi")

    def commit(
        self,
        df: DataFrame | None,
        replacing: Collection[str] = (),
        batch: MicroBatch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically drop the partitions in `replacing` and append `df`, if given."""
        version = self.version + 1
        manifest = {
            part: sorted(self._folders([part])) for part in self.parts - set(replacing)
        }
        if df is not None:
            folder = f"data/{version:010d}-{uuid.uuid4().hex[:8]}"
            output_df = df.select(*self._schema, self._part.alias("part")).hint(
                "rebalance", "part"
            )
            output_df.write.partitionBy("part").parquet(f"{self._path}/{folder}")
            for part, partition_path in self._written_parts(folder).items():
                manifest.setdefault(part, []).append(partition_path)

        updates = {
            "version": version,
            "parts": manifest,
            "batch": batch,
            "notes": notes,
        }
        head = self._head | {
            key: value for key, value in updates.items() if value is not None
        }
        self._commits.create_json(f"{version:010d}.json", head)
        self._head = head
        _log.info("Committed version %d of %s", version, self._path)

    def compact(self) -> None:
        """Compact partitions with at least `MAX_FOLDERS` folders, without changing read results."""
        if fragmented := [
            part for part in self.parts if len(self._folders([part])) >= MAX_FOLDERS
        ]:
            self.commit(self.read(fragmented), replacing=fragmented)

    def superseded_folders(self) -> list[str]:
        """List folders the current version no longer uses, for a retention policy to expire."""
        written_folders = {
            folder
            for name in Folder(self._spark, f"{self._path}/data").names()
            if int(name.partition("-")[0]) <= self.version
            for folder in self._written_parts(f"data/{name}").values()
        }
        return [
            f"{self._path}/{name}" for name in sorted(written_folders - self._folders())
        ]


class KeyedTable(KeptTable):
    """A merge-on-read incremental table with one row per ID and append-only changes.

    `deduplicate` reduces rows to one per ID, and must not depend on row order or repeated rows.
    It is applied on read and during compaction, so a load writes only its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        id_column: str,
        deduplicate: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, id_bucket(spark, id_column))
        self._id_column = id_column
        self._resolve = deduplicate

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self._resolve(df.select(*self._schema)).select(*self._schema)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return self._resolved(super().read(partitions))

    def current_of(self, df: DataFrame) -> DataFrame:
        """Return the current row for each ID in `df` that exists in the table."""
        return self.rows_with_ids_of(df, self._id_column)

    def upsert(self, changes_df: DataFrame, batch: MicroBatch | None = None) -> None:
        self.commit(self._resolved(changes_df), batch=batch)
