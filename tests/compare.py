"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import json
import math
from collections import Counter
from datetime import UTC, datetime


def collect_rows(df):
    """Collect the rows as tuples, with timestamps converted to UTC."""
    return [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in df.collect()
    ]


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order.

    Floats are compared with a tolerance. An expected dict matches a JSON string with the same content and key order.
    """
    expected = list(map(tuple, expected))
    json_indices = {
        index
        for row in expected[:1]
        for index, value in enumerate(row)
        if isinstance(value, dict)
    }
    actual = [
        tuple(
            json.loads(v) if index in json_indices else v for index, v in enumerate(row)
        )
        for row in collect_rows(df)
    ]
    actual_counts = Counter(map(_non_float_key, actual))
    expected_counts = Counter(map(_non_float_key, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    diff_message = f"{len(unexpected)} unexpected: {unexpected[:3]}, {len(missing)} missing: {missing[:3]}"
    assert not (unexpected or missing), diff_message
    for actual_row, expected_row in zip(
        *(sorted(rows, key=_sort_key) for rows in (actual, expected))
    ):
        pairs = zip(_float_values(actual_row), _float_values(expected_row))
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in pairs
        ), f"{actual_row} != {expected_row}"


def _non_float_key(row):
    return repr(
        [
            (
                float
                if isinstance(v, float)
                else v.isoformat() if isinstance(v, datetime) else v
            )
            for v in row
        ]
    )


def _float_values(row):
    return [value for value in row if isinstance(value, float)]


def _sort_key(row):
    return _non_float_key(row), _float_values(row)
