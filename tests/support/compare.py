"""Helpers to compare results with their SQL definitions and inspect rows and query plans."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hayari.definitions import load_sql_definition
from tests.support.tables import TABLES


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps and arrays converted to tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(tuple(cell) if isinstance(cell, list) else cell for cell in row)
        for row in rows
    ]


def assert_same_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir` and return the result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                name
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql_definition(
    result: DataFrame, name: str, data_dir: Path | str
) -> int:
    """Assert that columns, types and rows match the SQL definition, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(data_dir, load_sql_definition(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_rows(expected))
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
