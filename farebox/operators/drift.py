"""How far the values of one month lie from those of the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import run_folder

DRIFT_COLUMNS = ("trip_distance", "fare_amount", "total_amount")


def monthly_drift(trips: DataFrame, columns: tuple[str, ...] = DRIFT_COLUMNS) -> DataFrame:
    """The largest gap between the cumulative shares of two neighbouring file periods, per feed and column.

    Rows are first counted for each distinct value. The counts are cut into ranges
    of values and stored, so that a busy month is added up by many tasks: each finds the
    smallest and largest gap within its range, as a whole number, and the gap at the
    range's start comes from the totals of those before. NULL and NaN are no values.
    """
    spark, folder = trips.sparkSession, run_folder(trips.sparkSession, "drift")
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns)))
    (trips.select(F.col("source").alias("feed"), (F.col("year") * 12 + F.col("month") - 1).alias("at"), values.alias("of"))
     .where(F.col("of.value").isNotNull() & ~F.isnan("of.value"))
     .groupBy("feed", "at", "of.column_name", (F.col("of.value") + 0.0).alias("value")).agg(F.count(F.lit(1)).alias("n"))
     .write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    # A row for each feed, month and column.
    totals = counts.groupBy("feed", "column_name", "at").agg(F.sum("n").alias("all"))
    before = totals.select("feed", "column_name", (F.col("at") + 1).alias("at"), F.col("all").alias("all_before"))
    pairs = F.broadcast(totals.join(before, ["feed", "column_name", "at"]))
    key = ["feed", "column_name", "at"]
    # Every month is compared twice: with the one before, and with the next.
    sides = F.explode(F.array(F.struct("at", F.col("n").alias("own"), F.lit(0).cast("bigint").alias("other")),
                              F.struct((F.col("at") + 1).alias("at"), F.lit(0).cast("bigint").alias("own"), F.col("n").alias("other"))))
    (counts.select("feed", "column_name", "value", sides.alias("s")).select("feed", "column_name", "value", "s.*")
     .repartitionByRange(*key, "value").withColumn("range", F.spark_partition_id()).write.parquet(f"{folder}/ranges"))
    wide = "decimal(38,0)"
    step = F.col("own").cast(wide) * F.col("all_before").cast("decimal(19,0)") - F.col("other").cast(wide) * F.col("all").cast("decimal(19,0)")
    steps = (spark.read.parquet(f"{folder}/ranges").join(pairs, key).groupBy(*key, "all", "all_before", "range", "value")
             .agg(F.sum(step.cast(wide)).cast(wide).alias("step")))
    gap = F.sum("step").over(Window.partitionBy(*key, "range").orderBy("value")).cast(wide)
    ranges = (steps.withColumn("gap", gap).groupBy(*key, "all", "all_before", "range")
              .agg(F.min("gap").alias("low"), F.max("gap").alias("high"), F.sum("step").cast(wide).alias("net")))
    start = F.sum("net").over(Window.partitionBy(*key).orderBy("range")).cast(wide) - F.col("net")
    far = F.greatest(F.abs(start + F.col("low")), F.abs(start + F.col("high"))).cast("double")
    return (ranges.withColumn("far", far).groupBy(*key, "all", "all_before").agg(F.max("far").alias("far"))
            .select("feed", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
                    "column_name", (F.col("far") / F.col("all") / F.col("all_before")).alias("drift")))
