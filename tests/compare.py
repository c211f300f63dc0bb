"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import math


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.9g}"))
        elif isinstance(v, int) and not isinstance(v, bool):
            out.append((1, f"{float(v):.9g}" if abs(v) < 2 ** 53 else str(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected) -> None:
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for x, y in zip(sorted(actual, key=_key), sorted(expected, key=_key)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
