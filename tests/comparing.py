"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from staywatch.plans.statements import expand_shared_sql


def run_sql(sql: str, warehouse: str) -> pa.Table:
    """Run the query in DuckDB against the warehouse's Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(warehouse).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        return connection.sql(expand_shared_sql(sql)).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    actual_rows, expected_rows = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows all match."""
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(
        expected
    ), f"{_column_types(actual_table)} != {_column_types(expected)}"
    assert_same_rows(actual_table, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value * math.pi:.7g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(value, other) -> bool:
    if isinstance(value, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(value) == len(other) and all(map(_values_match, value, other))
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
