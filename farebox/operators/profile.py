"""Profiles of whole tables: summaries, missing values, duplicates, time histograms.

Every profile is one or two aggregates over the table with map-side partial
steps; what reaches the Spark driver is a handful of scalars (a histogram's
bounds, a density's bandwidth) or the small result itself.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.casts import is_missing, present
from farebox.functions.labels import daypart_label, pickup_hour, pickup_month
from farebox.functions.predicates import ntz_literal
from farebox.operators.cleaning import drop_incomplete
from farebox.session import run_folder

NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
QUARTILES = (0.25, 0.5, 0.75)

SUMMARY_SCHEMA = ("column_name string, count bigint, mean double, std double, min double, "
                  "q25 double, q50 double, q75 double, max double")


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("year", "month")) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probabilities: tuple[float, ...]) -> DataFrame:
    """Quantiles of ``value`` for each combination of ``keys``: ``n`` rows and the array ``q``.

    Values between two ranks are interpolated linearly; NULL values do not
    count, and a NULL key is a group of its own. Rows are first counted for
    each distinct value. The counts are then cut into ranges of (keys, value)
    and stored, so that a group with many values is ranked by many tasks, each
    starting at the number of values in the ranges before its own.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "quantiles")
    (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_value"))
     .agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(*keys, "_value")
     .withColumn("_range", F.spark_partition_id()).write.parquet(folder))
    counts = spark.read.parquet(folder)
    group = Window.partitionBy(*keys)
    ranges = (counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_at"),
                      (F.sum("_size").over(group.orderBy("_range")) - F.col("_size")).alias("_before"),
                      F.sum("_size").over(group).alias("n")))
    same = F.col("_range") == F.col("_at")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    upto = F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_value"))
    ranked = counts.withColumn("_upto", upto).join(ranges, same).withColumn("_upto", F.col("_upto") + F.col("_before"))

    def at(rank):
        return F.min(F.when(F.col("_upto") > rank, F.col("_value")))

    places = [F.lit(p) * (F.col("n") - 1) for p in probabilities]
    out = ranked.groupBy(*keys, "n").agg(*(
        F.struct(at(F.floor(x)).alias("low"), at(F.ceil(x)).alias("high")).alias(f"_q{i}") for i, x in enumerate(places)))
    between = [F.when(F.col(f"_q{i}.low") == F.col(f"_q{i}.high"), F.col(f"_q{i}.low"))
               .otherwise(F.col(f"_q{i}.low") * (F.floor(x) + 1 - x) + F.col(f"_q{i}.high") * (x - F.floor(x)))
               for i, x in enumerate(places)]
    return out.select(*keys, "n", F.array(*between).alias("q"))


def profile_summary(df: DataFrame, columns: list[str] | None = None, approx: bool = False,
                    accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column.

    NULL and NaN are missing. Exact quartiles interpolate linearly between
    ordered values, as pandas does; they take a shuffle of the distinct
    values. ``approx=True`` uses ``percentile_approx`` (rank error at most
    n/accuracy) within the one aggregate that gives the other figures.
    """
    cols = columns if columns is not None else numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], SUMMARY_SCHEMA)
    types = {f.name: f.dataType for f in df.schema.fields}
    values = {c: present(c, types[c]).cast("double") for c in cols}
    aggs = [F.struct(F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                     F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                     (F.percentile_approx(v, list(QUARTILES), accuracy) if approx
                      else F.lit(None).cast("array<double>")).alias("q"),
                     F.max(v).alias("max")).alias(f"c{i}") for i, (c, v) in enumerate(values.items())]
    rows = df.agg(*aggs).select(F.inline(F.array(*[F.col(f"c{i}") for i in range(len(cols))])))
    if not approx:
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value"))
                                            for c, v in values.items()])))
        rows = rows.drop("q").join(exact_quantiles(long, ["column_name"], "value", QUARTILES), "column_name", "left")
    return rows.select("column_name", "count", "mean", "std", "min", F.col("q")[0].alias("q25"),
                       F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def travel_times(trips: DataFrame) -> DataFrame:
    """Trips, median and 90% travel time in minutes per pickup zone, drop-off zone and part of the day.

    A missing zone id is a group of its own. Trips need both times.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    timed = trips.select("PULocationID", "DOLocationID", daypart_label(pickup_hour()).alias("daypart"),
                         (micros / 60e6).alias("minutes"))
    return (exact_quantiles(timed, ["PULocationID", "DOLocationID", "daypart"], "minutes", (0.5, 0.9))
            .select("PULocationID", "DOLocationID", "daypart", F.col("n").alias("trips"),
                    F.col("q")[0].alias("median_minutes"), F.col("q")[1].alias("p90_minutes")))


def profile_columns(df: DataFrame) -> DataFrame:
    """Name, Spark SQL type, filled and missing (NULL or NaN) counts per column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(f.name, f.dataType)).alias(f"n{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        (F.col("_rows") - F.col(f"n{i}")).alias("non_null"), F.col(f"n{i}").alias("nulls"))
               for i, f in enumerate(fields)]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def surplus_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: ``rows`` and ``surplus_rows``, rows beyond the first of each distinct record.

    NULL equals NULL and NaN equals NaN. Copies collapse in the map-side
    partial aggregate, so a record repeated a billion times costs one row
    per map task in the shuffle.
    """
    cols = columns if columns is not None else df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                      (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"))


def analyze(df: DataFrame, feed_columns: list[str]) -> DataFrame:
    """Notebook-style profile in long form: (column_name, statistic, value).

    Summary statistics of the numeric feed columns, missing values of every
    feed column and one ``('*', 'duplicates')`` row counting surplus copies.
    """
    feed_df = df.select(*feed_columns)
    summary = profile_summary(feed_df)
    stats = summary.select("column_name", F.explode(F.array(
        *[F.struct(F.lit(name).alias("statistic"), F.col(col).cast("double").alias("value"))
          for name, col in (("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                            ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "max"))])).alias("s"))
    stats = stats.select("column_name", "s.statistic", "s.value")
    nulls = profile_columns(feed_df).select("column_name", F.lit("nulls").alias("statistic"),
                                            F.col("nulls").cast("double").alias("value"))
    dups = surplus_rows(feed_df).select(F.lit("*").alias("column_name"), F.lit("duplicates").alias("statistic"),
                                        F.col("surplus_rows").cast("double").alias("value"))
    return stats.unionByName(nulls).unionByName(dups)


def _micros_since(start: Column, ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, ts)


def complete_multi_passenger(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no missing value in the chosen columns and more than one passenger."""
    return drop_incomplete(df, columns).where(F.col("passenger_count") > 1)


def pickup_histogram(df: DataFrame, bins: int = 100, pickup: str = "pickup_datetime") -> DataFrame:
    """Trips per equal-width bin of pickup time; empty bins included.

    The bounds come from one small aggregate; each pickup's bin is then
    integer arithmetic on microseconds, so no precision is lost over years.
    The latest pickup falls in the last bin; if all pickups are equal they
    all fall in bin 1.
    """
    spark = df.sparkSession
    b = df.agg(F.min(pickup).alias("lo"), F.max(pickup).alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        counts = spark.createDataFrame([], "bin int, trips bigint")
        lo_c = hi_c = F.lit(None).cast("timestamp_ntz")
    else:
        lo_c, hi_c = ntz_literal(lo), ntz_literal(hi)
        span = (hi - lo) // dt.timedelta(microseconds=1)
        offset = _micros_since(lo_c, F.col(pickup))
        if span == 0:
            bin_col = F.lit(1)
        else:
            bin_col = F.least(F.lit(bins), F.expr(f"(_off * {bins}) div {span}") + 1)
        counts = (df.select(offset.alias("_off")).select(bin_col.cast("int").alias("bin"))
                  .groupBy("bin").agg(F.count(F.lit(1)).alias("trips")))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", lo_c.alias("lo"), hi_c.alias("hi"),
                    F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"))
            .orderBy("bin"))


def pickup_density(df: DataFrame, points: int = 200, pickup: str = "pickup_datetime") -> DataFrame:
    """Gaussian kernel density of pickup times on an evenly spaced grid.

    x is seconds since 1970-01-01, h = s * n^(-1/5) (Scott's rule, s the
    sample standard deviation), the grid runs from min - 3h to max + 3h.
    Pickups are first counted per distinct second, which bounds the work by
    the time span rather than the number of trips; the density at every grid
    point is then one weighted sum in a single aggregate.
    """
    spark = df.sparkSession
    epoch = ntz_literal(dt.datetime(1970, 1, 1))
    xs = df.select((_micros_since(epoch, F.col(pickup)) / F.lit(1_000_000.0)).alias("x")).where(
        F.col("x").isNotNull())
    s = xs.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
               F.stddev_samp("x").alias("sd")).first()
    schema = "point int, x_seconds double, density double"
    if not s["n"] or s["lo"] == s["hi"]:
        return spark.createDataFrame([], schema)
    n = int(s["n"])
    h = float(s["sd"]) * n ** (-1 / 5)
    start, stop = s["lo"] - 3 * h, s["hi"] + 3 * h
    grid = [start + (stop - start) * k / (points - 1) for k in range(points)]
    per_second = xs.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    points_col = F.posexplode(F.array(*[F.lit(g) for g in grid])).alias("k", "g")
    kernel = F.col("w") * F.exp(F.lit(-0.5) * F.pow((F.col("g") - F.col("x")) / F.lit(h), 2))
    norm = n * h * math.sqrt(2 * math.pi)
    return (per_second.select(points_col, "x", "w")
            .groupBy("k", "g").agg((F.sum(kernel) / F.lit(norm)).alias("density"))
            .select((F.col("k") + 1).cast("int").alias("point"), F.col("g").alias("x_seconds"), "density")
            .orderBy("point"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows sorted by every column in order, NULLs first.

    Spark sorts NaN after every number. A top-n sort: each task keeps its
    best n rows and only those are merged.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def late_arrivals(trips: DataFrame, feed: str, pickup: str) -> DataFrame:
    """Rows filed under another month than their pickup month, per period and pickup month."""
    pm = pickup_month(pickup)
    period_start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    late = trips.where(pm.isNull() | (pm != period_start))
    return (late.groupBy(F.lit(feed).alias("feed"), "year", "month", pm.alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips")))


def cross_period_duplicates(trips: DataFrame, feed: str) -> DataFrame:
    """Records (all columns but the period) found under two or more file periods.

    One row: ``trips``, the number of such records, and ``rows``, all their
    copies. A record spans two periods exactly when its smallest and largest
    period differ, so one aggregate of count, min and max (all with map-side
    partial steps) finds them in a single shuffle.
    """
    record = [c for c in trips.columns if c not in ("year", "month")]
    period = F.col("year") * 100 + F.col("month")
    per_record = (trips.groupBy(*record)
                  .agg(F.count(F.lit(1)).alias("rows"), F.min(period).alias("lo"), F.max(period).alias("hi"))
                  .where(F.col("lo") != F.col("hi")))
    return per_record.agg(F.lit(feed).alias("feed"), F.count(F.lit(1)).alias("trips"),
                          F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
