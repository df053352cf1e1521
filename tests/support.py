"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow import sql_definitions
from stockflow.schemas import RAW_COLUMNS
from stockflow.sources import filesystem

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(day_number - 1)


def frame(spark: SparkSession, ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def make_raw_df(spark: SparkSession, table: str, rows) -> DataFrame:
    """Build a raw feed DataFrame with string values and a sequential ``row_no``."""
    ddl = ", ".join(
        ["row_no bigint", *(f"{name} string" for name in RAW_COLUMNS[table])]
    )
    string_rows = (
        [None if value is None else str(value) for value in row] for row in rows
    )
    return frame(
        spark, ddl, [(row_no, *row) for row_no, row in enumerate(string_rows, 1)]
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return _ordered(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match regardless of order, comparing doubles within ``tolerance``."""
    actual_rows, expected_rows = (
        collect_tuples(rows) if isinstance(rows, DataFrame) else _ordered(rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    expected = run_sql_definition(name, data_dir)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} instead of {expected.columns} {types}"
    assert_rows_equal(df, expected.fetchall())


def run_sql_definition(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    return _get_database(data_dir).sql(sql_definitions.build_statement(name))


def sql_to_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Return a SQL definition's result in pandas, with dates as ``datetime.date`` and null doubles as NaN."""
    result = run_sql_definition(name, data_dir)
    float_dtypes = {
        column: float
        for column, dtype in zip(result.columns, result.types)
        if str(dtype) == "DOUBLE"
    }
    return pd.DataFrame(result.fetchall(), columns=result.columns).astype(float_dtypes)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def crash_at_commit(commit_number: int) -> Iterator[None]:
    """Inject and expect a crash at the n-th table commit, after data is written but before metadata is published."""
    original_rename = filesystem.rename_if_free
    call_counter = count(1)

    def failing_rename(*args):
        if next(call_counter) == commit_number:
            raise SimulatedCrash("simulated crash")
        return original_rename(*args)

    with patch.object(filesystem, "rename_if_free", failing_rename), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


@contextmanager
def writes_only(directory: Path, rows: int) -> Iterator[None]:
    """Assert that the block leaves existing Parquet files unchanged and writes exactly ``rows`` rows to new files."""

    def snapshot_files() -> set[tuple[Path, int]]:
        return {
            (path, path.stat().st_mtime_ns) for path in directory.rglob("*.parquet")
        }

    before = snapshot_files()
    yield
    assert before <= snapshot_files(), "earlier files were changed"
    assert (
        sum(pq.read_metadata(path).num_rows for path, _ in snapshot_files() - before)
        == rows
    )


def records(pdf: pd.DataFrame) -> list[tuple]:
    """Return the rows of a pandas DataFrame as tuples, replacing NaN with None."""
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


@cache
def _get_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in RAW_COLUMNS:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
    return connection


def _ordered(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
