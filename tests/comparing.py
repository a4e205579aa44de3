"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
import re
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in canonical order, nulls first. Compare floats last, as they may be inexact."""

    def sort_key(row: tuple) -> list:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return [(value is not None, value) for value in (*exact_values, *row)]

    return sorted(rows, key=sort_key)


def collect_ordered_rows(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order and converting timestamps to UTC."""
    return _to_tuples(result.toArrow())


def rows(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(collect_ordered_rows(result))


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance of 1e-9 for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert len(row) == len(expected_row) and all(
                map(_values_match, row, expected_row)
            ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring time units and engine-specific list element names."""
    ignore_pattern = re.compile(r"\[.*|(?<=<)\w+: | not null")
    return [
        (field.name, ignore_pattern.sub("", str(field.type))) for field in table.schema
    ]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
