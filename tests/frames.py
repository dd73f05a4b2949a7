"""Helpers to compare a Spark result with an expected pandas frame, ignoring row order."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = [
    "space_travel_agents", "assignment_history", "bookings", "booking_status_changes", "leads",
    "history_dump_lines",
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object)
    return [tuple(_normalise(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _key(row):
    def part(v):
        if v is None:
            return (1, "", 0)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (0, "number", float(v))
        return (0, type(v).__name__, v)
    return tuple(part(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "__float__") and hasattr(b, "__float__") and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    columns = columns or list(expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns)
    got = sorted(rows_of(actual, columns), key=_key)
    want = sorted(rows_of(expected, columns), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if not all(_close(x, y, rel) for x, y in zip(g, w)):
            raise AssertionError(f"row differs:\n got  {g}\n want {w}")
