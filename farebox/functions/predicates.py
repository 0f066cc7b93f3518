"""Row predicates of the trusted and curated layers.

Each predicate is NULL when an input is NULL, and ``where`` drops NULL, so a
missing value fails its rule. NaN compares above every number in Spark, so a
NaN distance fails ``trip_distance <= max``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validity bounds of a trip, as the dashboards assume them.
MAX_DISTANCE = 30.0
MIN_PASSENGERS_EXCLUSIVE = 0
MAX_PASSENGERS_EXCLUSIVE = 5

# Reporting window [lo, hi): the five years 2018 to 2022.
WINDOW_LO = dt.datetime(2018, 1, 1)
WINDOW_HI = dt.datetime(2023, 1, 1)


def valid_distance(max_distance: float = MAX_DISTANCE) -> Column:
    d = F.col("trip_distance")
    return (d > 0) & (d <= max_distance)


def valid_passengers(lo_exclusive: int = MIN_PASSENGERS_EXCLUSIVE,
                     hi_exclusive: int = MAX_PASSENGERS_EXCLUSIVE) -> Column:
    p = F.col("passenger_count")
    return (p > lo_exclusive) & (p < hi_exclusive)


def valid_time_order(pickup: str = "pickup_datetime",
                     dropoff: str = "dropoff_datetime") -> Column:
    return F.col(pickup) < F.col(dropoff)


def valid_trip(pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime",
               max_distance: float = MAX_DISTANCE) -> Column:
    """0 < distance <= max, 0 < passengers < 5 and pickup before drop-off."""
    return valid_distance(max_distance) & valid_passengers() & valid_time_order(pickup, dropoff)


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal; built from text so no session zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_window(column: str, lo: dt.datetime = WINDOW_LO, hi: dt.datetime = WINDOW_HI) -> Column:
    """lo <= column < hi, compared as zone-less timestamps."""
    c = F.col(column)
    return (c >= ntz_literal(lo)) & (c < ntz_literal(hi))
