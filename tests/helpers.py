"""Comparison of result rows as multisets, with a relative tolerance for floating point
(sums of doubles depend on the order Spark adds them in)."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (6, v.isoformat())
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        return (2, "nan") if math.isnan(v) else (3, float(v))
    if isinstance(v, int):
        return (3, float(v)) if abs(v) < 2**53 else (4, str(v))
    return (5, str(v))


def _sort_key(row):
    # Floats are coarsened only for ordering, so near-equal values sort together.
    return tuple((k, float(f"{x:.6g}")) if k == 3 else (k, x) for k, x in row)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same_value(a, b) -> bool:
    if a[0] == 3 and b[0] == 3:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, expected):
    a, b = normalized(got), normalized(expected)
    same = len(a) == len(b) and all(
        len(x) == len(y) and all(_same_value(p, q) for p, q in zip(x, y)) for x, y in zip(a, b)
    )
    if not same:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)}; only in result: {only_a}; only expected: {only_b}")
