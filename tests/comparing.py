"""DataFrame assertions that ignore row order and compare floats with a tolerance."""

import math
from pathlib import Path

import duckdb

from termtally.sources.tables import SCHEMAS


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_rows(df, expected) -> None:
    """Assert that a DataFrame contains exactly the expected tuples."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql: str, data_dir: Path) -> None:
    """Assert that a DataFrame's columns and rows match a DuckDB query over the same tables."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        assert df.columns == result.columns
        assert_rows(df, result.fetchall())
