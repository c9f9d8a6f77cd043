"""Helpers for comparing query results against reference SQL or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorlake.schemas import FEED, GAZETTEER, LANDED_FILES, RAW, STAR_TABLES

INPUT_TABLES = (FEED, LANDED_FILES, RAW, GAZETTEER, *STAR_TABLES)


def run_duckdb_sql(
    statement: str, input_dir: Path | str, **results: DataFrame
) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``input_dir`` and over named Spark results."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(input_dir, f"{table.name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        for name, df in results.items():
            conn.register(name, df.toArrow())
        return conn.sql(statement).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*(column.to_pylist() for column in table)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, allowing doubles to differ by ``tolerance``."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_same_rows(actual, collect_sorted_rows(expected))


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors do not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            (index, value)
            for index, value in enumerate(row)
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)
