"""A table laid out so that searches by zone and searches by time each read few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.times import micros
from farebox.session import run_folder

#: Bits of a coordinate on the curve.
BITS = 4


def bands(df: DataFrame, value: Column) -> Column:
    """The number of one of 16 bands of about as many rows each; NULL lies in the first."""
    cuts = df.agg(F.percentile_approx(value, [i / 2 ** BITS for i in range(1, 2 ** BITS)], 10_000)).first()[0]
    return sum((F.coalesce(value > cut, F.lit(False)).cast("int") for cut in cuts or []), F.lit(0))


def along_curve(x: Column, y: Column) -> Column:
    """The place of a cell on a Z-shaped curve: the bits of both coordinates in turn."""
    bit = lambda v, i: F.shiftright(v, i).bitwiseAND(F.lit(1))
    return sum((bit(x, i) * 2 ** (2 * i + 1) + bit(y, i) * 2 ** (2 * i) for i in range(BITS)), F.lit(0))


def write_clustered(df: DataFrame, path: str, files: int = 64, zone: str = "PULocationID", time: str = "pickup_datetime") -> None:
    """Write ``df`` as at most ``files`` Parquet files, each with rows of few zones and a short time.

    Zones and times are cut into bands of about as many rows, so a busy zone or
    season takes its share of the files. Cells of the grid of bands are numbered along a
    space-filling curve and each file gets a stretch of it. Within a busy cell
    rows go by time. An earlier table at ``path`` is replaced.

    The rows are read several times, so they are first stored as they come: whatever
    leads to them is computed once.
    """
    folder = run_folder(df.sparkSession, "unclustered")
    df.write.parquet(folder)
    df = df.sparkSession.read.schema(df.schema).parquet(folder)
    at = micros(time)
    placed = df.withColumns({"_cell": along_curve(bands(df, F.col(zone)), bands(df, at)), "_at": at})
    (placed.repartitionByRange(files, "_cell", "_at", zone).drop("_cell", "_at").sortWithinPartitions(zone, time)
     .write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path))


def file_ranges(spark: SparkSession, path: str, zone: str = "PULocationID", time: str = "pickup_datetime") -> DataFrame:
    """Rows, zones and pickup times that each data file of a clustered table spans."""
    return (spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(zone).alias("min_zone"), F.max(zone).alias("max_zone"),
                 F.min(time).alias("min_pickup"), F.max(time).alias("max_pickup")))
