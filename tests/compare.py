"""Test helpers for comparing Spark results with DuckDB results or literal expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with one view per Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    connection = connect_duckdb(data_dir)
    schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert result.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema
    ]
    assert_rows_equal(result, connection.execute(sql).fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            is_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row: tuple):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        rounded_floats = [
            f"{round(value, 7) + 0.0:.8g}" if isinstance(value, float) else ""
            for value in row
        ]
        return exact_values, rounded_floats

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return got == wanted
