"""Row-set comparison with a relative tolerance for floating-point columns."""

from __future__ import annotations

import math

REL_TOL = 1e-9
ABS_TOL = 1e-12


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (2, v) if isinstance(v, bool) else (3, repr(v)) for v in row)


def same_rows(got: list[tuple], want: list[tuple]) -> str | None:
    """None when the multisets match, else a short description of a mismatch."""
    if len(got) != len(want):
        return f"row counts differ: {len(got)} != {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(x, y, rel_tol=REL_TOL,
                                                              abs_tol=ABS_TOL):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
