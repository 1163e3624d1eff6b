"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kgrank.sources.tables import SCHEMAS


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    rel: float = 1e-9,
) -> None:
    """Assert that the rows are equal in any order, comparing floats with a relative tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, rel
        ), f"{str(actual_row):.400} != {str(expected_row):.400}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a result has the same columns and rows as a DuckDB query on the same tables."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in a data folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def read_text_lines(folder: str | Path) -> list[str]:
    """Return the lines of a folder's part files, in file name order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        line
        for part in parts
        for line in part.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def read_report(folder: str | Path) -> dict[str, str]:
    """Parse a folder's ``report.txt`` into a dict of metrics."""
    return dict(
        line.split(": ") for line in Path(folder, "report.txt").read_text().splitlines()
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, (float, list))]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact_keys, float_keys


def _is_close(actual: object, expected: object, rel: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=rel, abs_tol=1e-14)
    return actual == expected
