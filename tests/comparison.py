"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, dataset_dir: str) -> pa.Table:
    """Run `sql` with every table in `dataset_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(dataset_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by all columns except floating-point and nested ones."""
    inexact_type_checks = (pa.types.is_floating, pa.types.is_nested)
    sort_columns = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in inexact_type_checks)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"[{data_type.value_type}]"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    row_pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in row_pairs
        if actual_row != expected_row and not _values_equal(actual_row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as {mismatches[0][0]} instead of {mismatches[0][1]}"


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, sql: str, dataset_dir: str) -> int:
    """Assert that `actual` matches the result of the reference SQL and return the row count."""
    expected = run_sql(sql, dataset_dir)
    assert_tables_equal(actual.toArrow(), expected)
    return len(expected)
