"""Helpers for comparing a job's output with its reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from turnout.sources.schemas import SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(source_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per source table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, source_dir: Path | str) -> int:
    """Assert the result has the query's schema and rows, in any row order. Return the row count."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype))
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, spark_types, strict=True))
        rows = expected.fetchall()
    assert_same_rows(result.collect(), rows)
    return len(rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> list[str]:
    """Sort by non-float values first, so floating-point error rarely affects the order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats + [f"{value:.6f}" for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
