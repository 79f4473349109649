"""Readers and writers for CSV and JSON datasets that preserve values on a round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordersieve.session import batched_listing
from ordersieve.storage import escape_glob

# By default, Spark's CSV writer trims leading and trailing whitespace, including tabs.
_CSV_DIALECT = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"csv": _CSV_DIALECT, "json": {"ignoreNullFields": False}}
_READ_OPTIONS = {"csv": {**_CSV_DIALECT, "multiLine": True}}


def write_dataset(
    df: DataFrame, path: str, file_format: str = "csv", part_files: int | None = None
) -> None:
    """Overwrite ``path`` with ``df``.

    ``part_files`` sets the number of output files at the cost of a shuffle; by default each task
    writes its own file. ``file_format`` can be any format that the session can write.
    """
    if part_files is not None:
        df = df.repartition(part_files)
    df.write.save(path, file_format, "overwrite", **WRITE_OPTIONS.get(file_format, {}))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as plain Parquet and read it back."""
    write_dataset(df, path, "parquet")
    return read_dataset(df.sparkSession, path, df.schema, "parquet")


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = "csv"
) -> DataFrame:
    """Read a dataset with the given schema; in CSV, empty strings are read as null."""
    options = _READ_OPTIONS.get(file_format, {})
    with batched_listing(spark):
        return spark.read.load(escape_glob(path), file_format, schema, **options)
