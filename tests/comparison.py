"""Helpers for comparing a DataFrame with the result of a reference SQL query in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tailrace.sources.extracts import FEED_SCHEMAS


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for feed in FEED_SCHEMAS:
        path = Path(data_dir) / f"{feed}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {feed} AS SELECT * FROM '{pattern}'")
    return connection


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    return str(data_type)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error cannot change the order."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    is_float = [pa.types.is_floating(column.type) for column in columns]
    column_order = sorted(range(len(columns)), key=is_float.__getitem__)
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(rows, key=lambda row: [repr(row[index]) for index in column_order])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_arrow_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual_schema, expected_schema = (
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_arrow_tables_equal(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_arrow_tables_equal(
            actual.toArrow(), connection.sql(sql).to_arrow_table()
        )
