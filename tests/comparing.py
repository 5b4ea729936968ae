"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return as_tuples(df.toArrow())


def _non_float_sort_key(row: Sequence) -> str:
    return str([str(value) for value in row if not isinstance(value, float)])


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected


def assert_rows(
    result: DataFrame | list, expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = sorted(
        result if isinstance(result, list) else collect_rows(result),
        key=_non_float_sort_key,
    )
    expected = sorted(expected, key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {str(actual_row)[:500]}, expected {str(expected_row)[:500]}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the SQL query's result in DuckDB."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows(as_tuples(actual), as_tuples(expected))


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]
