"""Spark session creation, configuration and health checks."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up unreferenced checkpoints, which long-running streams depend on.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ordersieve", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; set master and resources via ``spark-submit`` or ``overrides``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(overrides or {})}).getOrCreate()


def check_cluster(spark: SparkSession, num_rows: int = 49_999) -> int:
    """Run a small job on the executors to fail fast if the cluster is unhealthy."""
    actual_count = spark.range(num_rows).count()
    if actual_count != num_rows:
        raise RuntimeError(f"The cluster counted {actual_count} of {num_rows} rows")
    return actual_count


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising, so no writes are in flight while
    the caller handles a failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_write_parallelism(spark: SparkSession) -> int:
    """Return a large write's task count: the max of default parallelism and shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap parallel file listing at two tasks per core instead of one per path."""
    num_tasks = str(2 * spark.sparkContext.defaultParallelism)
    return settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )
