"""Helpers for comparing results as multisets of rows and inspecting query plans."""

import contextlib
import io
import math

import pyarrow as pa
from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, column order and unordered rows. Float tolerance: 1e-9 relative or 9e-7 absolute."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    mismatches = [
        (row, other)
        for row, other in zip(actual_rows, expected_rows)
        if row != other and not all(map(_is_close, row, other))
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}; first difference: {mismatches[:1]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sorted_table = table.sort_by(
        [
            (name, "ascending")
            for name in dict.fromkeys([*non_float_columns, *table.column_names])
        ]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=9e-7)
    return value == other
