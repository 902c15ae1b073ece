"""Order-insensitive row comparison, with a tolerance for floating-point differences due to summation order."""

import datetime as dt
import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [tuple(map(_to_utc, row)) for row in result]


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable,
) -> None:
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows):][:3]}, missing {expected_rows[len(actual_rows):][:3]}"


def _to_utc(value: object) -> object:
    return (
        value.astimezone(dt.timezone.utc) if isinstance(value, dt.datetime) else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return type(got) is type(wanted) and got == wanted
