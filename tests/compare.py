"""Helpers for comparing results as multisets of rows, ignoring row order."""

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | list[dict]


def to_records(rows: Rows) -> list[dict]:
    """Convert rows to dictionaries with timezone-aware timestamps."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_input_records(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def values(rows: Rows, *columns: str) -> list[tuple]:
    """Return the selected columns as a sorted list of tuples, with nulls last."""
    return sorted(
        (tuple(row[name] for name in columns) for row in to_records(rows)),
        key=_sort_key,
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    sort_columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )
    for actual_row, expected_row in zip(
        values(actual, *sort_columns), values(expected, *sort_columns), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (2,) if value is None else (1,) if value != value else (0, value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
