"""Test helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def read_stored_rows(folder: str, name: str) -> list[dict]:
    """Read all rows of a stored table without Spark, using the latest version for saved model tables."""
    versions = sorted(Path(folder).glob(f"versions/*/{name}.parquet"))
    return pq.read_table(
        versions[-1] if versions else f"{folder}/{name}.parquet"
    ).to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    expected = run_sql(folder, sql)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | list[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs have the same rows, comparing floats within an absolute or relative tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_exact_fields_key,
    )
    expected = sorted(expected, key=_exact_fields_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{str(mismatches)[:500]} in {str(expected_row)[:500]}"


def _exact_fields_key(row: dict) -> list[tuple[str, str]]:
    return sorted(
        (name, repr(value))
        for name, value in row.items()
        if not isinstance(value, float | list | None)
    )


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
