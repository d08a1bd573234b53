"""Helpers for comparing results with expected rows and DuckDB reference queries."""

from collections import Counter
from collections.abc import Iterable
from importlib import import_module
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from muster.plans.registry import PLANS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Reference SQL for each plan that has an exact SQL equivalent.
SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to 12 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(
    result_df: DataFrame, expected: Iterable[tuple], columns: str | None = None
) -> None:
    """Assert that the DataFrame, or its selected columns, equals the expected rows in any order."""
    actual_df = result_df.selectExpr(*columns.split()) if columns else result_df
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def run_sql(source: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query an export with DuckDB and return the schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_path)).create_view(path.stem)
        result = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(source: str, statement: str) -> list[tuple]:
    """Query an export with DuckDB and return only the rows."""
    return run_sql(source, statement)[1]


def assert_matches_sql(result_df: DataFrame, source: str, statement: str) -> int:
    """Assert that the DataFrame matches the query's schema and rows, and return the row count."""
    expected_dtypes, expected_rows = run_sql(source, statement)
    assert result_df.dtypes == expected_dtypes
    actual = to_multiset(result_df.collect())
    expected = to_multiset(expected_rows)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])
    return len(expected_rows)
