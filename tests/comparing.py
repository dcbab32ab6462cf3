"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.datasets import INPUT_TABLES, input_path


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result):
    """Return a DataFrame or Arrow table as tuples, with timestamps as UTC instants."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def _sort_key(row):
    non_floats = (value for value in row if not isinstance(value, float))
    exact_key = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_floats
    ]
    return exact_key, [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating floating-point summation error and treating NaNs as equal."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLES:
            # Copy the data into DuckDB: Parquet statistics omit NaN, so filter pushdown would give wrong results.
            connection.register(
                "incoming", pq.read_table(input_path(data_dir, table_name))
            )
            connection.execute(f"CREATE TABLE {table_name} AS FROM incoming")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result, sql, data_dir):
    """Assert that ``result`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    actual = _as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [str(dtype).split("[")[0] for dtype in actual.schema.types] == [
        str(dtype).split("[")[0] for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
