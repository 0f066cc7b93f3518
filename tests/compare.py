"""Compare a Spark result with rows from DuckDB or a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(v):
    v = _norm(v)
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (3, 0.0)
        return (2, round(float(v), 6))
    return (4, str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
        return False
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Multiset equality (or sequence equality when ``ordered``) with float tolerance."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
        expected = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: widths differ: {a} vs {e}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y, rel, abs_), f"row {i} col {j}: {x!r} != {y!r}\n  {a}\n  {e}"


def assert_matches_sql(df, con, sql: str, ordered: bool = False, rel: float = 1e-9,
                       abs_: float = 1e-9, columns: list[str] | None = None) -> None:
    """``df`` equals DuckDB's result of ``sql``, column names included."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    if columns is None:
        assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    assert_same_rows(rows_of(df), expected, ordered=ordered, rel=rel, abs_=abs_)
