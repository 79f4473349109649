"""Read an input folder as two DataFrames: a file listing and the lines of its files.

Jobs process raw lines because Spark's CSV reader applies one header to every file in a scan.
Reading lines lets any number of files and column layouts share a single query plan.
"""

import os
import stat
from contextlib import suppress
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, unix_millis

from ordersieve.functions.file_names import base_name, is_input_name, uri_to_path
from ordersieve.operators.skew import skew_aware_join
from ordersieve.sources.lines import read_lines
from ordersieve.sources.tables import LISTING_SCHEMA, read_table
from ordersieve.storage import Storage, escape_glob
from ordersieve.workspace import checkpoint_with_metrics

# Higher parallelism would only add file server contention on the same directory.
_MAX_LISTING_TASKS = 32


class UnreadableFolderError(RuntimeError):
    """Raised when Spark would silently skip some of a folder's files."""


class LineSource(Protocol):
    """A source that reads the lines of a given set of files."""

    spark: SparkSession

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Read ``source_file``, ``line_no`` and ``line_text`` for only the files in ``file_name``."""


class InputFolder(LineSource, Protocol):
    """A line source that can also list its files."""

    def listing(self) -> DataFrame:
        """Return one row per file with ``file_name``, ``mtime``, ``ctime`` and ``size``."""


def input_files(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to the files that a full-folder run reads."""
    return listing_df.where(is_input_name(col("file_name")))


def read_input_text(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return a data directory's CSV lines and the names of the input files in its listing."""
    files_df = input_files(read_table(spark, data_dir, "input_files")).select(
        "file_name"
    )
    return read_table(spark, data_dir, "csv_lines"), files_df


@dataclass(frozen=True)
class CapturedFolder:
    """A folder whose listing and lines have already been loaded into tables."""

    listed: DataFrame
    text: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.listed.sparkSession

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "CapturedFolder":
        """Load the ``input_files`` and ``csv_lines`` tables from a data directory or archive."""
        listing_df = read_table(spark, data_dir, "input_files")
        return cls(listing_df, read_table(spark, data_dir, "csv_lines"))

    def listing(self) -> DataFrame:
        return self.listed

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Read the given files' lines, with min/max pruning if they are clustered by file name."""
        names_df = files_df.select(col("file_name").alias("source_file"))
        name_col = col("source_file")
        names_df, bounds = checkpoint_with_metrics(
            names_df, low=F.min(name_col), high=F.max(name_col)
        )
        pruned_df = self.text.where(name_col.between(bounds["low"], bounds["high"]))
        return skew_aware_join(pruned_df, names_df, ["source_file"], "left_semi")


@dataclass(frozen=True)
class CsvFolder:
    """A folder of text files on any file system that Spark can read."""

    spark: SparkSession
    path: str

    def listing(self) -> DataFrame:
        """List the folder without opening its files.

        Only mounted file systems report a file's status change time. On other file systems,
        ``ctime`` equals ``mtime``, and both are 0 for an empty file.
        """
        local_path = Storage(self.spark).mounted_path(self.path)
        if local_path and os.path.isdir(local_path):
            return _list_mounted(self.spark, local_path)
        return _list_remote(self.spark, self.path)

    def lines(self, files_df: DataFrame) -> DataFrame:
        path = concat_ws(
            "/", lit(Storage(self.spark).qualified(self.path)), "file_name"
        )
        return read_lines(files_df.select(path.alias("path")), base_name)


@dataclass(frozen=True)
class CsvPaths:
    """Text files in arbitrary folders, identified by their fully qualified paths."""

    spark: SparkSession

    def lines(self, files_df: DataFrame) -> DataFrame:
        return read_lines(
            files_df.withColumnRenamed("file_name", "path"), lambda path: path
        )


def _list_mounted(spark: SparkSession, folder: str) -> DataFrame:
    """List file names in a single task, then run the slower ``stat`` calls in parallel."""

    def list_names(_):
        with os.scandir(os.fsencode(folder)) as entries:
            while names := [entry.name for entry in islice(entries, 10_000)]:
                yield pa.record_batch({"name": names})

    def stat_files(names):
        for name in names:
            # A file may be deleted between the listing and the stat call.
            with suppress(FileNotFoundError):
                file_stat = os.stat(os.path.join(os.fsencode(folder), name))
                if stat.S_ISREG(file_stat.st_mode):
                    yield {
                        "file_name": name.decode(errors="replace"),
                        "mtime": file_stat.st_mtime,
                        "ctime": file_stat.st_ctime,
                        "size": file_stat.st_size,
                    }

    def stat_batches(batches):
        for batch in batches:
            if rows := list(stat_files(batch["name"].to_pylist())):
                yield pa.RecordBatch.from_pylist(rows)

    names_df = spark.range(1, numPartitions=1).mapInArrow(list_names, "name binary")
    num_partitions = min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)
    return names_df.repartition(num_partitions, "name").mapInArrow(
        stat_batches, LISTING_SCHEMA
    )


def _list_remote(spark: SparkSession, folder: str) -> DataFrame:
    storage = Storage(spark)
    for entry in storage.glob(folder, "*=*"):
        if not entry.is_file:
            raise UnreadableFolderError(
                f"Spark would take {entry.name!r} for a partition of {folder} "
                "and skip the files beside it; move or rename that subfolder"
            )
    scan_df = spark.read.format("binaryFile").load(escape_glob(folder))
    mtime = unix_millis("modificationTime") / 1000
    metadata_df = scan_df.select(base_name("path"), mtime, mtime, "length")
    metadata_df = metadata_df.toDF("file_name", "mtime", "ctime", "size")

    # The scan skips empty and hidden files. Get empty ones from its file index, read in the JVM.
    jvm = spark._jvm
    uris = jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toIndexedSeq()
    file_index = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    name_col = base_name(uri_to_path("value")).alias("file_name")
    indexed_df = DataFrame(file_index.toDF(), spark).select(name_col)
    hidden_files = [
        (entry.name, entry.mtime, entry.mtime, entry.size)
        for entry in storage.glob(folder, "[._]*")
        if entry.is_file
    ]
    unindexed_df = spark.createDataFrame(hidden_files, LISTING_SCHEMA).join(
        indexed_df, "file_name", "anti"
    )
    return (
        indexed_df.join(metadata_df, "file_name", "left")
        .fillna(0)
        .unionByName(unindexed_df)
    )
