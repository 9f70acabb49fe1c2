"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cubeloom.queries.tables import SCHEMAS


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect a result into a sorted list of tuples."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_order)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding errors."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as a DuckDB query."""
    expected = run_sql(sql, data_dir).to_arrow_table()
    actual = result_df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(
        *[zip(*table.to_pydict().values()) for table in (actual, expected)]
    )


def run_sql(sql: str, data_dir: str):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so optimizations based on them can give wrong results.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection.sql(sql)


def fetch_records(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dictionaries."""
    return run_sql(sql, data_dir).to_arrow_table().to_pylist()


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, (int, float)):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-7)
    return value == other


def _order(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(x), 0 if math.isnan(x) else x) for x in row if isinstance(x, float)
    ]
    return non_float_keys, float_keys
