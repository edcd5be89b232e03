"""Helpers for comparing results regardless of row order."""

import math
from datetime import datetime


def collect_rows(df):
    """Collect a DataFrame as dictionaries with timezone-aware timestamps, preserving row order."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a floating-point tolerance well below a cent."""
    actual, expected = (
        r if isinstance(r, list) else collect_rows(r) for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        close_values = {
            name: expected_row[name]
            for name in expected_row
            if _is_close(actual_row.get(name), expected_row[name])
        }
        assert actual_row | close_values == expected_row


def _is_close(left, right):
    both_doubles = isinstance(left, float) and isinstance(right, float)
    return both_doubles and math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-7)


def _row_sort_key(row):
    values = [row[name] for name in sorted(row)]
    rounded_doubles = [round(value, 4) for value in values if isinstance(value, float)]
    exact_values = [
        (
            "double"
            if isinstance(v, float)
            else repr(v.timestamp() if isinstance(v, datetime) else v)
        )
        for v in values
    ]
    return exact_values, rounded_doubles
