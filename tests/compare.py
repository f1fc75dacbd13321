"""Helpers for comparing a job's result with its reference SQL query."""

import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the `key` column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_row_values(row: dict, **expected) -> None:
    """Assert that the row has the expected values, treating expected floats as decimal literals."""
    expected_values = {
        name: Decimal(str(v)) if isinstance(v, float) else v
        for name, v in expected.items()
    }
    actual_values = {name: row[name] for name in expected}
    assert (
        actual_values == expected_values
    ), f"{actual_values}\nis not\n{expected_values}"


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only floats use a tolerance."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)}\nis not\n{_get_column_types(expected)}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    actual_counts = Counter(to_tuples(actual.select(exact_cols)))
    expected_counts = Counter(to_tuples(expected.select(exact_cols)))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{exact_cols}\nextra: {extra[:5]}\nmissing: {missing[:5]}"

    sort_keys = [(name, "ascending") for name in [*exact_cols, *float_cols]]
    for name in float_cols:
        sorted_columns = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        for actual_value, expected_value in zip(*sorted_columns):
            is_close = None not in (actual_value, expected_value) and math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            )
            assert (
                actual_value == expected_value or is_close
            ), f"{name}: {actual_value} is not {expected_value}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]
