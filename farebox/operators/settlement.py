"""Settle each refund against the one charge it gives back."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.enrich import bounded_broadcast
from farebox.session import ship_package

#: What a refund shares with its charge.
TRIP = ("feed", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID")
#: Equal rows are told apart again in groups of so many.
_GROUP = 10_000

_SETTLED = "array<struct<period:int, charged:double, refunded:double, n:bigint>>"


def settle(rows: list[tuple[int, float, int]]) -> list[tuple[int, float, float, int]]:
    """Match one trip's refunds with its charges; ``rows`` has period, total and how many rows are equal.

    Refunds choose by period, then the largest first. Each takes the free charge with the
    smallest total that covers it, of equal ones that of the latest period.
    """
    free = [list(r) for r in sorted((r for r in rows if r[1] > 0), key=lambda r: (r[1], -r[0]))]
    out = []
    for period, total, left in sorted(r for r in rows if r[1] < 0):
        for charge in free:
            if left and charge[2] and charge[0] <= period and charge[1] >= -total:
                n = min(left, charge[2])
                out.append((charge[0], charge[1], total, n))
                left, charge[2] = left - n, charge[2] - n
        if left:
            out.append((period, 0.0, total, left))
    return out + [(period, total, 0.0, n) for period, total, n in free if n]


def settle_refunds(trips: DataFrame) -> DataFrame:
    """One row for each charge with its refund, and for each refund that no charge covers.

    ``trips`` has the common trip columns of all files and corrections. A refund belongs to a
    charge of the same feed, vendor, times and zones, all known, that was filed no later
    and is no smaller. Rows without a total, or with one of zero, are left out. Equal
    rows are counted first, and only trips with both a charge and a refund are brought
    together, so charges without refunds never wait for others.
    """
    ship_package(trips.sparkSession)
    total = F.col("total_amount")
    counted = (trips.where(total.isNotNull() & ~F.isnan(total) & (total != 0))
               .groupBy(F.col("source").alias("feed"), *TRIP[1:], (F.col("year") * 100 + F.col("month")).cast("int").alias("period"),
                        total.alias("total")).agg(F.count(F.lit(1)).alias("n")))
    refunded = bounded_broadcast(counted.where("total < 0").select(*TRIP).dropna().distinct())
    met = (counted.join(refunded, list(TRIP), "left_semi").groupBy(*TRIP)
           .agg(F.collect_list(F.struct("period", "total", "n")).alias("rows")))

    @F.pandas_udf(_SETTLED)
    def settled(groups: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("period", "charged", "refunded", "n"), r))
                           for r in settle([(int(x["period"]), float(x["total"]), int(x["n"])) for x in group])] for group in groups])

    matched = met.select(*TRIP, F.explode(settled("rows")).alias("s")).select(*TRIP, "s.*")
    alone = (counted.join(refunded, list(TRIP), "left_anti")
             .select(*TRIP, "period", F.greatest("total", F.lit(0.0)).alias("charged"), F.least("total", F.lit(0.0)).alias("refunded"), "n"))
    # Each of the equal rows is a row again.
    groups = F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(_GROUP).cast("bigint"))
    one = F.sequence(F.lit(1).cast("bigint"), F.least(F.col("n") - F.col("g"), F.lit(_GROUP).cast("bigint")))
    return (matched.union(alone).withColumn("g", F.explode(groups)).withColumn("one", F.explode(one))
            .select(*TRIP, F.floor(F.col("period") / 100).cast("int").alias("year"), (F.col("period") % 100).cast("int").alias("month"),
                    "charged", "refunded", (F.col("charged") + F.col("refunded")).alias("net_amount")))
