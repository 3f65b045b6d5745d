"""Helpers for comparing query results against DuckDB and lists of expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lotwise.queries import sql
from lotwise.sources.schemas import EXTRACT_SCHEMAS


class Database:
    """DuckDB connection with a view over each Parquet table in an extract directory."""

    def __init__(self, extract_dir: str | Path):
        self._connection = duckdb.connect()
        for table in EXTRACT_SCHEMAS:
            path = Path(extract_dir, f"{table}.parquet")
            path_pattern = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path_pattern}')"
            )

    def rows(self, statement: str) -> list[dict]:
        """Execute a SQL statement and return its rows as dicts."""
        cursor = self._connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]

    def stated(self, name: str) -> list[dict]:
        """Execute one of the library's named SQL statements and return its rows."""
        return self.rows(sql.build_statement(name))


def rows_of(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(row.values()) for row in rows_of(selected_df))


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point summation error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} are expected"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])} are not {list(expected[0])}"
    pairs = zip(
        *[
            _sort_rows(tuple(row.values()) for row in rows)
            for rows in (actual, expected)
        ]
    )
    mismatches = [pair for pair in pairs if not all(map(_is_close, *pair))]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    rows = list(rows)
    num_columns = len(rows[0]) if rows else 0
    floats_last = sorted(
        range(num_columns),
        key=lambda index: any(isinstance(row[index], float) for row in rows),
    )
    return sorted(
        rows,
        key=lambda row: [(row[index] is not None, row[index]) for index in floats_last],
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-6)
    return actual == expected
