"""Compare Spark results against reference DuckDB queries over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from thumbscale.plans.common_sql import REVIEWS

TABLES = (
    "raw_reviews",
    "export_lines",
    "review_feed",
    "study_counts",
    "games",
    "lineitem",
    "documents",
    "benchmark",
)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

# Tail probabilities can be tiny, so they are compared with a relative tolerance only.
_PROBABILITIES = ("p", "q")


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register a view for each table found in ``tables_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        path = Path(tables_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result, ignoring row order."""
    expected = connect_duckdb(tables_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(actual_df.collect(), expected.fetchall(), actual_df.columns)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], columns: list[str]
) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        for name, left, right in zip(columns, actual_row, expected_row, strict=True):
            if isinstance(left, float) and right is not None:
                is_match = math.isclose(
                    left,
                    right,
                    rel_tol=1e-7,
                    abs_tol=0 if name in _PROBABILITIES else 1e-9,
                )
            else:
                is_match = left == right
            assert (
                is_match
            ), f"{name} differs:\n  found    {tuple(actual_row)!s:.600}\n  expected {expected_row!s:.600}"


def _order(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def load_clean_reviews_as_pandas(tables_dir: str) -> pd.DataFrame:
    """Load the cleaned reviews with DuckDB. The boolean ``free`` column holds the acquisition channel."""
    return (
        connect_duckdb(tables_dir)
        .sql(f"SELECT * EXCLUDE (body) FROM {REVIEWS} ORDER BY seq")
        .df()
    )
