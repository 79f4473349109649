"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete. Here every write
goes to a new directory under ``versions`` and is then published by a numbered JSON commit file
under ``commits`` that lists the table's data files. Readers use the latest commit, so an
interrupted write has no effect, and the second of two concurrent writers fails.

A writer deletes its own superseded files but retains the previous version for active readers. It
never deletes files written by another process; ``obsolete_files`` lists those.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ordersieve.session import batched_listing, get_write_parallelism
from ordersieve.sources.tables import create_empty_df
from ordersieve.storage import Storage, escape_glob

# Updates are copy-on-write, so data files are limited to a few tens of megabytes.
ROWS_PER_FILE = 1_000_000

_VERSIONED_PATH_PATTERN = re.compile(r".*/(write=v(\d+)-.*)", re.DOTALL)


@dataclass(frozen=True)
class Snapshot:
    """A committed table version; ``files`` are relative to the table's ``versions`` directory."""

    version: int
    schema: StructType
    files: Sequence[str]
    # Path to a plain Parquet dataset of this version, set only for a full overwrite.
    location: str | None


class SnapshotTable:
    """A versioned table at ``path``, optionally partitioned by ``partition_by``.

    Rows are clustered by ``cluster_by`` so that related updates rewrite few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._order = [*filter(None, [partition_by]), *cluster_by]
        self._storage = Storage(spark)
        self._root = f"{path}/versions"
        self._made: set[str] = set()
        self._last_used: set[str] = set()

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        latest_commit = self._storage.last_name(f"{self.path}/commits", "[0-9]*.json")
        return int(latest_commit.removesuffix(".json")) if latest_commit else 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version``, defaulting to the latest."""
        version = version or self.version()
        if version == 0:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        commit = self._storage.read_json(self._pointer(version))
        location = commit["folder"] and f"{self._root}/{commit['folder']}"
        schema = StructType.fromJson(commit["schema"])
        return Snapshot(version, schema, commit["files"], location)

    def read(self) -> DataFrame:
        """Read the latest snapshot. The result is isolated from the next write."""
        snapshot = self.snapshot()
        return self.scan(snapshot, snapshot.files).drop("data_file")

    def scan(self, snapshot: Snapshot, files: Collection[str]) -> DataFrame:
        """Read the given snapshot files, adding each row's file path as ``data_file``."""
        if not files:
            return create_empty_df(self.spark, snapshot.schema).withColumn(
                "data_file", lit("")
            )
        reader = self.spark.read.schema(snapshot.schema).option("basePath", self._root)
        with batched_listing(self.spark):
            df = reader.parquet(
                *[escape_glob(f"{self._root}/{name}") for name in files]
            )
        return df.select(
            *snapshot.schema.names, col("_metadata.file_path").alias("data_file")
        )

    def files_holding(self, scanned_df: DataFrame) -> list[str]:
        """Return the data files that contain the given rows of a ``scan`` result."""
        file_rows = scanned_df.select("data_file").distinct().collect()
        return [
            _VERSIONED_PATH_PATTERN.match(unquote(row.data_file))[1]
            for row in file_rows
        ]

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it is readable before the first write."""
        if not self.exists():
            self._commit(1, schema, files=[])

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table, even if it is corrupt."""
        version = self.version() + 1
        write_dir, files = self._write(df, version, get_write_parallelism(self.spark))
        self._commit(version, df.schema, files, write_dir)

    def swap_files(
        self, base: Snapshot, stale_files: Collection[str], df: DataFrame
    ) -> None:
        """Replace ``stale_files`` with ``df``, failing if the table has changed since ``base``."""
        retained_files = sorted(set(base.files).difference(stale_files))
        num_partitions = None if retained_files else get_write_parallelism(self.spark)
        _, files = self._write(
            df.select(*base.schema.names), base.version + 1, num_partitions
        )
        self._commit(base.version + 1, base.schema, [*retained_files, *files])

    def obsolete_files(self) -> list[str]:
        """List files not referenced by the last two versions, excluding in-progress writes."""
        version = self.version()
        if version < 2:
            return []
        referenced = {*self.snapshot(version - 1).files, *self.snapshot(version).files}
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_uris = reader.load(escape_glob(self._root)).inputFiles()
        file_versions = [
            _VERSIONED_PATH_PATTERN.match(unquote(uri)).groups() for uri in file_uris
        ]
        obsolete = [
            name
            for name, v in file_versions
            if name not in referenced and int(v) <= version
        ]
        return [f"{self._root}/{name}" for name in sorted(obsolete)]

    def _write(
        self, df: DataFrame, version: int, num_partitions: int | None
    ) -> tuple[str, list[str]]:
        """Write to a new directory. If ``num_partitions`` is None, Spark picks it by data size."""
        if self._order:
            partitioned_df = df.repartitionByRange(
                *filter(None, [num_partitions]), *self._order
            )
            df = partitioned_df.sortWithinPartitions(*self._order)
        write_dir = f"write=v{version}-{uuid.uuid4().hex}"
        write_path = f"{self._root}/{write_dir}"
        writer = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.parquet(write_path, partitionBy=self.partition_by)
        file_uris = (
            self.spark.read.schema(df.schema)
            .parquet(escape_glob(write_path))
            .inputFiles()
        )
        files = [_VERSIONED_PATH_PATTERN.match(unquote(uri))[1] for uri in file_uris]
        self._made.update(f"{self._root}/{name}" for name in [write_dir, *files])
        return write_dir, files

    def _commit(
        self,
        version: int,
        schema: StructType,
        files: list[str],
        write_dir: str | None = None,
    ) -> None:
        if self.version() >= version:
            raise FileExistsError(f"Version {version} of {self.path} already exists")
        commit_path = self._pointer(version)
        commit = {"folder": write_dir, "files": files, "schema": schema.jsonValue()}
        self._storage.write_json(commit_path, commit, overwrite=False)
        self._made.add(commit_path)

        write_dirs = {write_dir, *(name.partition("/")[0] for name in files)} - {None}
        referenced = {
            commit_path,
            *(f"{self._root}/{name}" for name in [*write_dirs, *files]),
        }
        for superseded in self._made - referenced - self._last_used:
            self._storage.remove_own(superseded)
            self._made.remove(superseded)
        self._last_used = referenced

    def _pointer(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"
