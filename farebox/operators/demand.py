"""Where and when cabs are wanted: trips under way, surges and a forecast.

Trips are counted by zone and time first, with a map-side step. What follows works
on these counts, whose number depends on zones and hours, not on trips, so a
zone with a third of all trips costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.predicates import WINDOW_HI, WINDOW_LO, in_window
from farebox.functions.times import HOUR, floor_to, from_micros, micros

QUARTER = HOUR // 4


def trips_under_way(trips: DataFrame, lo: dt.datetime = WINDOW_LO, hi: dt.datetime = WINDOW_HI) -> DataFrame:
    """Trips under way per pickup zone and quarter hour: at its start, and the most at one moment.

    Every pickup adds one and every drop-off takes one away. The sums run within a
    quarter hour first; then each quarter hour starts from what those before it left.
    Quarter hours without events lie between two with events and keep the number.
    Only trips that begin and end within [lo, hi) count.
    """
    inside = trips.where(in_window("pickup_datetime", lo, hi) & in_window("dropoff_datetime", lo, hi))
    moves = F.explode(F.array(F.struct(micros("pickup_datetime").alias("t"), F.lit(1).cast("bigint").alias("change")),
                              F.struct(micros("dropoff_datetime").alias("t"), F.lit(-1).cast("bigint").alias("change"))))
    events = (inside.select("PULocationID", moves.alias("move")).groupBy("PULocationID", "move.t")
              .agg(F.sum("move.change").alias("change")).withColumn("start", floor_to(F.col("t"), QUARTER)))
    within = Window.partitionBy("PULocationID", "start").orderBy("t")
    quarters = (events.withColumn("level", F.sum("change").over(within)).groupBy("PULocationID", "start")
                .agg(F.sum("change").alias("net"), F.max("level").alias("most"),
                     F.coalesce(F.max(F.when(F.col("t") == F.col("start"), F.col("change"))), F.lit(0)).alias("first")))
    later = Window.partitionBy("PULocationID").orderBy("start")
    held = quarters.withColumns({"after": F.sum("net").over(later), "next": F.lead("start").over(later)})
    before = F.col("after") - F.col("net")
    own = F.struct("start", (before + F.col("first")).alias("at_start"),
                   (before + F.greatest("first", "most")).alias("peak"))
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("start") + QUARTER), F.transform(
        F.sequence(F.col("start") + QUARTER, F.col("next") - QUARTER, F.lit(QUARTER).cast("bigint")),
        lambda s: F.struct(s.alias("start"), F.col("after").alias("at_start"), F.col("after").alias("peak"))))
    return (held.select("PULocationID", F.explode(F.concat(F.array(own), F.coalesce(quiet, F.array().cast(
        "array<struct<start:bigint,at_start:bigint,peak:bigint>>")))).alias("q")).where("q.peak > 0")
            .select("PULocationID", from_micros("q.start").alias("quarter_start"), "q.at_start", "q.peak"))


def demand_surges(trips: DataFrame, factor: int = 3, least: int = 2, lo: dt.datetime = WINDOW_LO,
                  hi: dt.datetime = WINDOW_HI) -> DataFrame:
    """Runs of hours in which a zone has more than ``factor`` times its usual pickups, and at least ``least``.

    The usual level of an hour is the zone's mean at that hour of the day over all
    days of the calendar month. Levels are compared as whole numbers, so exactly
    ``factor`` times never counts.
    """
    inside = trips.where(F.col("PULocationID").isNotNull() & in_window("pickup_datetime", lo, hi))
    hours = (inside.groupBy("PULocationID", floor_to(micros("pickup_datetime"), HOUR).alias("t"))
             .agg(F.count(F.lit(1)).alias("trips")).withColumn("hour", from_micros("t")))
    same = Window.partitionBy("PULocationID", F.year("hour"), F.month("hour"), F.hour("hour"))
    rated = hours.withColumns({"total": F.sum("trips").over(same), "days": F.dayofmonth(F.last_day(F.col("hour").cast("date")))})
    surges = rated.where((F.col("trips") >= least) & (F.col("trips") * F.col("days") > F.col("total") * factor))
    # Hours in a row stay the same distance from their number.
    run = F.col("t") - HOUR * F.row_number().over(Window.partitionBy("PULocationID").orderBy("t"))
    return (surges.withColumn("run", run).groupBy("PULocationID", "run")
            .agg(F.min("t").alias("t"), F.count(F.lit(1)).alias("hours"), F.sum("trips").alias("trips"),
                 F.sum(F.col("total") / F.col("days")).alias("usual_trips"))
            .select("PULocationID", from_micros("t").alias("start_hour"), "hours", "trips", "usual_trips"))


def forecast_demand(trips: DataFrame, first_day: dt.date, days: int = 31, weeks: int = 8) -> DataFrame:
    """Trips per pickup zone and day from ``first_day`` on, and their forecast from the ``weeks`` before.

    A zone's forecast is its mean number of trips a day over these weeks, times how
    far that weekday lies above or below the mean of all zones. Every zone with an
    earlier pickup has a row for each day; later trips never change the forecast.
    """
    daily = (trips.where(F.col("PULocationID").isNotNull() & F.col("pickup_datetime").isNotNull())
             .groupBy("PULocationID", F.col("pickup_datetime").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("trips")))
    start = F.lit(first_day)
    past = daily.where(F.col("day") < start)
    recent = past.where(F.col("day") >= F.date_sub(start, 7 * weeks))
    # Seven rows; a weekday's share of the week's trips, a seventh if there are none.
    weekdays = recent.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("trips").alias("n"))
    share = weekdays.withColumn("share", 7 * F.col("n") / F.sum("n").over(Window.partitionBy())).drop("n")
    zones = (past.groupBy("PULocationID").agg((F.coalesce(F.sum(F.when(
        F.col("day") >= F.date_sub(start, 7 * weeks), F.col("trips"))), F.lit(0)) / (7 * weeks)).alias("level")))
    grid = zones.withColumn("day", F.explode(F.sequence(start, F.date_add(start, days - 1)))).withColumn("weekday", F.weekday("day"))
    actual = daily.where((F.col("day") >= start) & (F.col("day") < F.date_add(start, days)))
    any_trips = F.max("share").over(Window.partitionBy("PULocationID")).isNotNull()
    return (grid.join(F.broadcast(share), "weekday", "left").join(actual, ["PULocationID", "day"], "left")
            .select("PULocationID", "day", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                    (F.col("level") * F.coalesce("share", F.when(any_trips, 0.0).otherwise(1.0))).alias("predicted_trips")))
