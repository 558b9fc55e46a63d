"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.sources.folders import Folder
from tallyloom.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def sample_data(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts, using the named raw table's schema.

    Missing columns are null. Timestamps, dates and decimals may be given as strings.
    """
    parsers = {TimestampNTZType: at, DateType: day, DecimalType: Decimal}

    def coerce(field: StructField, value):
        parse = parsers.get(type(field.dataType))
        return parse(value) if parse and isinstance(value, (str, int)) else value

    schema = SCHEMAS[name]
    records = [
        {field.name: coerce(field, row.get(field.name)) for field in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def raw_table(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name].toNullable())


def frame(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_data(data_dir: Path, **tables) -> str:
    """Write every raw table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.collect()))


def assert_rows(df: DataFrame, expected, tolerance: float = 1e-6) -> None:
    """Assert that the DataFrame has exactly the expected rows, ignoring order.

    Doubles are compared within the tolerance and must not be NaN or infinite.
    """
    actual = collect_sorted_rows(df)
    expected = _sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        matches = len(got) == len(wanted) and all(
            map(_is_close, got, wanted, [tolerance] * len(got))
        )
        assert matches, f"{df.columns}\n     got {got}\nexpected {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        types = [_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in types]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows(df, expected.fetchall())


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job being killed."""


def run_with_crashes(monkeypatch, job: Callable[[], DataFrame]) -> DataFrame:
    """Retry a job until it succeeds, injecting one crash before each versioned table commit."""
    original_publish = Folder.publish_text
    crashed_paths = set()

    def crash_once_then_publish(folder: Folder, name: str, text: str) -> None:
        if folder / name not in crashed_paths:
            crashed_paths.add(folder / name)
            raise SimulatedCrash
        original_publish(folder, name, text)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish_text", crash_once_then_publish)
        while True:
            crash_count = len(crashed_paths)
            try:
                result = job()
            except (SimulatedCrash, StreamingQueryException):
                if len(crashed_paths) == crash_count:
                    raise
            else:
                assert crash_count > 1
                return result


def _is_close(got, wanted, tolerance: float) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isfinite(got) and math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=tolerance
        )
    return got == wanted


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [
            (v is not None, v)
            for v in row
            if not isinstance(v, float) and v is not None
        ]
        return [
            [v is None for v in row],
            non_floats,
            [v for v in row if isinstance(v, float)],
        ]

    return sorted(rows, key=sort_key)
