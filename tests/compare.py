"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("n", float(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)):
        return ("n", float(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("t", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("s", value)


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalise(rows) -> list[tuple]:
    out = [tuple(None if v is None else _norm(v) for v in row) for row in rows]
    # Round floats for sorting only, so that tiny differences do not reorder rows.
    def sort_key(row):
        return tuple(
            (v is None, (v[0], round(v[1], 6)) if v is not None and v[0] == "n" else repr(v))
            for v in row
        )

    return sorted(out, key=sort_key)


def same_rows(left, right) -> tuple[bool, str]:
    a, b = normalise(left), normalise(right)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first differing row: {x} vs {y}"
    return True, ""
