"""Helpers for collecting results and comparing them with reference SQL run in DuckDB on the same data."""

from __future__ import annotations

import inspect
import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.rows import INPUT_TABLES


def get_sql_path(job: Callable, name: str | None = None) -> Path:
    """Return the path of a SQL file next to the job's module. ``name`` defaults to the job's name."""
    return Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def duckdb_query(input_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(input_dir) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Doubles are excluded from the sort key because rounding can differ."""
    return sorted(
        rows,
        key=lambda row: [
            () if isinstance(value, float | None) else (value,) for value in row
        ],
    )


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in their original order, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def values(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples."""
    return _sort_rows(collect_rows(result, *columns))


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a 1e-9 tolerance for doubles and exact equality otherwise."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"\n   got {left}\nwanted {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, input_dir: str | Path, sql_file: Path) -> None:
    """Assert that column names, types and rows match the output of the reference SQL."""
    actual = df.toArrow()
    expected = duckdb_query(input_dir, sql_file.read_text())
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"\n   got {actual_schema}\nwanted {expected_schema}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))
