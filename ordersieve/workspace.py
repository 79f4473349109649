"""Persist intermediate results in shared storage so that they survive executor loss."""

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ordersieve.storage import Storage, escape_glob

_LIBRARY_ARCHIVE = "ordersieve.zip"
_FAST_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="ordersieve-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        path.endswith(f"/{_LIBRARY_ARCHIVE}") for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_work_dir(spark, 'library')}/{_LIBRARY_ARCHIVE}"
    Storage(spark).write_bytes(path, buffer.getvalue())
    sc.addPyFile(path)


@contextmanager
def disposable_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Write checkpoints to a temporary subdirectory of the shared directory, deleted on exit.

    Spark does not clean up checkpoints when an application ends, and a run's checkpoints are larger
    than its input. Results must be written before the context exits, and no other job may use the
    session concurrently.
    """
    shared_dir = get_shared_dir(spark)
    with Storage(spark).temporary_folder(shared_dir) as temp_dir:
        spark.sparkContext.setCheckpointDir(temp_dir)
        try:
            yield
        finally:
            spark.sparkContext.setCheckpointDir(shared_dir)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield ``materialize(df, *partition_by)``, which writes a temporary table and reads it back.

    Unlike checkpoints, the tables are Parquet, so readers benefit from column and partition
    pruning. The tables are deleted on exit, so anything that depends on them must be written or
    checkpointed before then.
    """
    with Storage(spark).temporary_folder(get_shared_dir(spark)) as temp_dir:

        def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            df.write.options(**_FAST_COMPRESSION).partitionBy(*partition_by).parquet(
                path
            )
            return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))

        yield materialize


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get
