"""Zones as a network that trips connect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.enrich import bounded_broadcast
from farebox.session import run_folder


def zone_importance(trips: DataFrame, follow: float = 0.85, precision: float = 1e-6, rounds: int = 8) -> DataFrame:
    """The share of time that an endlessly driving cab spends in each zone.

    With probability ``follow`` the cab takes one of the zone's trips, else it starts
    anew in any zone, as it does from a zone without pickups. Shares are sent on
    along the trips, ``rounds`` times before they are stored and compared, until none
    changes by more than ``precision`` of itself. Shares that end in a zone without
    pickups would be spread evenly, like new starts, so it is enough to scale
    the result to a sum of one. Trips are counted once for each pair of zones; only
    these counts take part in the rounds.
    """
    spark, folder = trips.sparkSession, run_folder(trips.sparkSession, "importance")
    counts = (trips.where("PULocationID is not null and DOLocationID is not null")
              .groupBy(F.col("PULocationID").alias("zone"), F.col("DOLocationID").alias("to")).agg(F.count(F.lit(1)).alias("n")))
    (counts.withColumn("part", follow * F.col("n") / F.sum("n").over(Window.partitionBy("zone"))).drop("n")
     .write.parquet(f"{folder}/flows"))
    flows = spark.read.parquet(f"{folder}/flows")
    # New starts of one a zone; the sum is scaled at the end.
    flows.select(F.explode(F.array("zone", "to")).alias("zone")).distinct().withColumn("share", F.lit(1.0)).write.parquet(f"{folder}/0")
    zones = spark.read.parquet(f"{folder}/0")
    shares, number, change = zones, 0, 1.0
    while change > precision:
        last = shares
        for _ in range(rounds):
            sent = flows.join(bounded_broadcast(shares, known_small=number > 0 or None), "zone").select(F.col("to").alias("zone"), (F.col("part") * F.col("share")).alias("share"))
            shares = sent.union(zones).groupBy("zone").agg(F.sum("share").alias("share"))
        number += 1
        shares.write.parquet(f"{folder}/{number}")
        shares = spark.read.parquet(f"{folder}/{number}")
        change = (shares.join(last.withColumnRenamed("share", "before"), "zone")
                  .agg(F.max(F.abs(F.col("share") / F.col("before") - 1))).first()[0] or 0.0)
    return shares.select(F.col("zone").alias("location_id"), (F.col("share") / F.sum("share").over(Window.partitionBy())).alias("importance"))
