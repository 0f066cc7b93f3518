"""Zone-less timestamps as numbers of microseconds since 1970, and back.

Built from the parts of the wall clock, so the session's time zone and its
hours lost to summer time play no role.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.predicates import ntz_literal

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def micros(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_date(ts.cast("date")).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * SECOND + (F.date_part(F.lit("SECOND"), ts) * SECOND).cast("bigint")


def from_micros(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    days = F.floor(value.cast("decimal(20,0)") / DAY).cast("int")
    rest = ((value - days.cast("bigint") * DAY).cast("decimal(20,0)") / SECOND).cast("decimal(18,6)")
    return ntz_literal(dt.datetime(1970, 1, 1)) + F.make_dt_interval(days, F.lit(0), F.lit(0), rest)


def floor_to(value: Column, width: int) -> Column:
    """``value`` rounded down to a multiple of ``width``."""
    return value - F.pmod(value, F.lit(width))
