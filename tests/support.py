"""Helpers for building small test inputs and comparing results."""

import importlib
import importlib.util
import io
import json
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersieve.schema import ORDER_FIELDS
from ordersieve.sources.tables import TABLE_SCHEMAS

HEADER = ",".join(ORDER_FIELDS)

# A valid order line. It is synthetic, as are all people and products in the tests.
VALID_LINE = (
    "SO-1,2026-01-05,2026-01-07,Ground,C-1,Ada Quill,Household,Norland,Eastwick,Moorshire,"
    "00123,Coast,P-1,Garden,Planting,Clay Pot,20.0,2,0.1,4.0"
)


# Ten rows: six valid (two with the same key) and four that each fail a different validation rule.
SAMPLE_ROW_OVERRIDES = [
    *[{"order_id": f"SO-{number}"} for number in (1, 2, 3, 3, 4, 5)],
    {"order_id": "SO-6", "sales": "unknown"},
    {"order_id": "SO-7", "quantity": "-3"},
    {"order_id": "SO-8", "discount": "1.45"},
    {"order_id": "SO-9", "order_date": "2026-99-99"},
]


def at(day: int, hour: int = 0, month: int = 1) -> datetime:
    return datetime(2026, month, day, hour, tzinfo=UTC)


def make_order(**overrides) -> dict:
    """Return a raw order row with valid defaults and the given overrides applied."""
    fields = dict(zip(ORDER_FIELDS, VALID_LINE.split(","), strict=True))
    return {"source_file": "a.csv", "arrived_at": at(10), **fields, **overrides}


def line(**overrides) -> str:
    """Return a ``make_order`` row as a CSV line, without quoting or escaping values."""
    row = make_order(**overrides)
    return ",".join(row[field] for field in ORDER_FIELDS)


def make_order_file(*row_overrides: Mapping) -> list[str]:
    """Return the lines of an order CSV file: the header and one record per set of overrides."""
    return [HEADER, *[line(**overrides) for overrides in row_overrides]]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema; ``line_no`` defaults to the 1-based position."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [{"line_no": n, **row} for n, row in enumerate(rows, 1)], schema
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def orders(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "order_rows", rows)


def make_folder_tables(files: Mapping[str, list[str]]) -> dict[str, list[dict]]:
    """Build ``input_files`` and ``csv_lines`` rows from a mapping of file names to lines."""
    return {
        "input_files": [
            {
                "file_name": name,
                "mtime": 100.0 + index,
                "ctime": 200.0,
                "size": len(lines),
            }
            for index, (name, lines) in enumerate(files.items())
        ],
        "csv_lines": [
            {"source_file": name, "line_text": text}
            for name, lines in files.items()
            for text in lines
        ],
    }


def write_data_dir(path: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to a data directory as Parquet; omitted tables are written empty."""
    path.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def write_files(folder: Path, files: Mapping[str, list[str]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{text}\n" for text in lines), encoding="utf-8"
        )
    return str(folder)


def read_json(path: Path):
    return json.loads(path.read_text(encoding="utf-8"))


def snapshot_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under a folder, for detecting later changes."""
    return {
        str(path): path.read_bytes() for path in folder.rglob("*") if path.is_file()
    }


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a stream that crashed after writing its last batch but before committing it."""
    (commits_dir,) = output_dir.rglob("progress/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_reference_sql(query: Callable) -> str | None:
    """Return the query's reference SQL from its sibling ``_sql`` module, or None if absent."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timezone-aware timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if columns:
        result = result.select(list(columns))
    rows = zip(*[column.to_pylist() for column in result.columns], strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and rounding error in sums of doubles."""
    assert actual.columns == list(expected.schema.names)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    counts = len(actual_rows), len(expected_rows)
    assert counts[0] == counts[1], f"got {counts[0]} rows, wanted {counts[1]}"


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, repr(value) if isinstance(value, list | dict) else value)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
