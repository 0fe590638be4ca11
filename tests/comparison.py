"""Assertions that compare a Spark result with a reference SQL query run in DuckDB."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns, types and rows match, ignoring row order, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(result_df.toArrow(), expected)
    return expected.num_rows


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables match, tolerating only floating-point error from summation order."""
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.split(r"[<\[]", str(field.type))[0]) for field in table.schema
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        is_timestamp = pa.types.is_timestamp(column.type)
        return (column.cast(pa.int64()) if is_timestamp else column).to_pylist()

    def floats_last_key(row: tuple) -> list[str]:
        return [
            repr(value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(zip(*map(to_python_values, table.columns)), key=floats_last_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
