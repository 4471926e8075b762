"""Assertions that compare a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import glob
import os
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import DataFrame

from ordertide.sources.stored import SCHEMAS
from tests.support.plain import to_epoch_millis


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(x, abs=1e-9) if isinstance(x, float) else x
                for x in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, input_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = f"{input_dir}/{name}.parquet"
            files = glob.glob(f"{path}/*.parquet") if os.path.isdir(path) else [path]
            conn.read_parquet(files).create_view(name)
        expected = conn.sql(sql)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    normalized = [
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(
        normalized, key=lambda row: repr([x for x in row if not isinstance(x, float)])
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return to_epoch_millis(value.astimezone())
    if isinstance(value, Decimal):
        return f"{value + 0:.2f}"
    if isinstance(value, dict):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value
