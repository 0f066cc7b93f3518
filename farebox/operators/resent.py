"""Trips that were sent again with slightly other times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.times import SECOND, micros

#: What two versions of a trip share.
SAME = ("feed", "VendorID", "PULocationID", "DOLocationID", "trip_distance")


def with_partner_slots(versions: DataFrame, seconds: int) -> DataFrame:
    """Each version once for every slot ``ps``, ``ds`` of pickups and drop-offs that a later version of it may lie in."""
    reach = seconds * SECOND
    p, d = micros("pickup"), micros("dropoff")
    return (versions.withColumn("ps", F.explode(F.sequence(slot(p, seconds), slot(p + reach, seconds))))
            .withColumn("ds", F.explode(F.sequence(slot(d - reach, seconds), slot(d + reach, seconds)))))


def slot(at: Column, seconds: int) -> Column:
    """The number of the slot, four times as long as the tolerance, that a time lies in."""
    return F.floor(at / (4 * max(1, seconds) * SECOND))


def resent_trips(trips: DataFrame, seconds: int = 10) -> DataFrame:
    """Pairs of versions that differ only in their times, each by at most ``seconds``.

    A version is a distinct combination of the shared values and both times. Pickups and
    drop-offs fall into slots of four times the tolerance. The earlier version of a pair goes to
    each slot that the later one may lie in, which is mostly one, so versions meet
    only where both times are close. A row with a missing value takes no part, and
    repeated rows change nothing.
    """
    chosen = trips.select(F.col("source").alias("feed"), *SAME[1:-1], (F.col("trip_distance") + 0.0).alias("trip_distance"),
                          F.col("pickup_datetime").alias("pickup"), F.col("dropoff_datetime").alias("dropoff"))
    versions = chosen.dropna().distinct()
    first = with_partner_slots(versions, seconds).withColumnsRenamed({"pickup": "first_pickup", "dropoff": "first_dropoff"})
    second = (versions.withColumns({"ps": slot(micros("pickup"), seconds), "ds": slot(micros("dropoff"), seconds)})
              .withColumnsRenamed({"pickup": "second_pickup", "dropoff": "second_dropoff"}))
    none, reach = (F.make_dt_interval(secs=F.lit(n)) for n in (0, seconds))
    later, longer = (F.col(f"second_{at}").cast("timestamp_ntz") - F.col(f"first_{at}").cast("timestamp_ntz")
                     for at in ("pickup", "dropoff"))
    return (first.join(second, [*SAME, "ps", "ds"])
            .where(later.between(none, reach) & (F.abs(longer) <= reach) & ((later > none) | (longer > none)))
            .select(*SAME, "first_pickup", "first_dropoff", "second_pickup", "second_dropoff"))
