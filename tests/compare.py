"""Helpers for comparing Spark results with reference SQL results and expected rows."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from starloom.plain_sql import NONDETERMINISTIC_IDS, load_statements
from starloom.sources.dataset import SCHEMAS


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert multiset equality. Amounts must be exact; computed doubles may differ by rounding."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_value(name, value) for name, value in expected_row.items()
            }


def assert_matches_sql(
    name: str, result: DataFrame | pa.Table, data_dir: Path | str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect(data_dir).sql(load_statements()[name]).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = actual.to_pylist()
    expected_rows = expected.to_pylist()
    if name in NONDETERMINISTIC_IDS:
        assert _extract_new_ids(
            actual_rows, *NONDETERMINISTIC_IDS[name]
        ) == _extract_new_ids(expected_rows, *NONDETERMINISTIC_IDS[name])
    assert_same_rows(actual_rows, expected_rows)


def _extract_new_ids(
    rows: list[dict], id_column: str, group_columns: list[str]
) -> dict:
    """Set the IDs of newly loaded rows to None in place and return those IDs by group."""
    ids = defaultdict(Counter)
    for row in rows:
        if row.get("is_new", True):
            ids[tuple(row[name] for name in group_columns)][row[id_column]] += 1
            row[id_column] = None
    return ids


def _approx_value(name: str, value):
    if not isinstance(value, float):
        return value
    tolerance = 0 if name == "amount" else 1e-9
    return pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        repr(None if isinstance(value, float) else value) for value in row.values()
    ]
    float_values = [
        (name, math.isnan(value), 0 if math.isnan(value) else value)
        for name, value in row.items()
        if isinstance(value, float)
    ]
    return exact_values, float_values
