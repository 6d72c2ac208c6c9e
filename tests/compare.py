"""Comparing a Spark result with expected rows, ignoring row order."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    return sorted((tuple(_norm(v) for v in r) for r in actual), key=_key) == sorted(
        (tuple(_norm(v) for v in r) for r in expected), key=_key
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if a != e:
        only_a = [r for r in a if r not in e][:3]
        only_e = [r for r in e if r not in a][:3]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected; only actual {only_a}; only expected {only_e}"
        )
