"""Helpers for comparing Spark results against DuckDB."""

import math
import os
from collections.abc import Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from martloom.sources.tables import TABLE_NAMES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_NAMES:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if isinstance(value, Mapping):
        # Compare floats last so that rounding errors can't reorder otherwise distinct rows.
        ordered = sorted(value.values(), key=lambda item: isinstance(item, float))
        return 1, [_sort_key(item) for item in ordered]
    if isinstance(value, list):
        return 2, [_sort_key(item) for item in value]
    return (0,) if value is None else (3, type(value).__name__, value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11)
    if isinstance(left, Mapping) and isinstance(right, Mapping):
        return left == right or all(
            _values_match(left[key], right[key]) for key in left
        )
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual_rows = sorted(df.toArrow().to_pylist(), key=_sort_key)
    expected_rows = sorted(expected.to_pylist(), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: _sort_key(list(row)))
