"""Helpers for comparing DataFrames and DuckDB results."""

import math
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_sql(sql: str, folder: Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows in ascending order with nulls first, selecting only ``columns`` if given."""
    rows = rows_of(result.select(list(columns)) if columns else result)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that schemas and rows match. The tolerance for doubles is tight enough to catch a lost ninth decimal."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalise_type(field.type) for field in actual.schema] == [
        _normalise_type(field.type) for field in expected.schema
    ]
    collect_rows = rows_of if ordered else sorted_rows
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual.column_names}\n got {actual_row}\n not {expected_row}"
    assert actual.num_rows == expected.num_rows


def _normalise_type(dtype: pa.DataType) -> str:
    """Return the base type name, without parameters such as decimal precision or time zone."""
    return re.match(r"\w+", str(dtype))[0]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-10)
    return left == right
