"""Row filters, feed union and de-duplication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.casts import is_missing
from farebox.functions.predicates import (
    MAX_DISTANCE,
    WINDOW_HI,
    WINDOW_LO,
    in_window,
    valid_trip,
)


def filter_valid(df: DataFrame, pickup: str = "pickup_datetime",
                 dropoff: str = "dropoff_datetime",
                 max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Keep plausible trips: 0 < distance <= 30, 0 < passengers < 5, pickup < drop-off.

    NULL (and a NaN distance) fails; kept rows are unchanged.
    """
    return df.where(valid_trip(pickup, dropoff, max_distance))


def filter_window(df: DataFrame, lo: dt.datetime = WINDOW_LO, hi: dt.datetime = WINDOW_HI,
                  pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> DataFrame:
    """Keep trips whose pickup and drop-off both lie in [lo, hi)."""
    return df.where(in_window(pickup, lo, hi) & in_window(dropoff, lo, hi))


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with NULL, or NaN in a double column, in any chosen column."""
    chosen = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = None
    for c in chosen:
        miss = is_missing(c, types[c])
        cond = miss if cond is None else (cond | miss)
    return df if cond is None else df.where(~cond)


def filter_source(df: DataFrame, sources: Iterable[str] | None = None) -> DataFrame:
    """Keep rows whose ``source`` is one of ``sources``; None keeps all rows."""
    if sources is None:
        return df
    return df.where(F.col("source").isin(list(sources)))


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Bag union by column name, never by position."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dedup_trips(df: DataFrame) -> DataFrame:
    """One row per distinct record over all columns; NULL = NULL, NaN = NaN.

    Planned as a hash aggregate with a map-side partial step, so even a row
    repeated millions of times leaves each map task as a single row.
    """
    return df.dropDuplicates()


def month_range(start: tuple[int, int], end: tuple[int, int]) -> list[tuple[int, int]]:
    """Every (year, month) from start to end, both included."""
    (y, m), out = start, []
    while (y, m) <= end:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def period_range_filter(df: DataFrame, start: tuple[int, int], end: tuple[int, int]) -> DataFrame:
    """Rows whose (year, month) lies in [start, end]; prunes partitions on a layer."""
    key = F.col("year") * 100 + F.col("month")
    return df.where((F.col("year") >= start[0]) & (F.col("year") <= end[0])
                    & key.between(start[0] * 100 + start[1], end[0] * 100 + end[1]))
