"""The profiles stated as DuckDB SQL over the source tables.

Compared with :mod:`farebox.plans.profiles` by the tests. Statements that
repeat per column are generated from the column lists below.
"""

from farebox.feeds import TRIP_COLUMN_NAMES
from farebox.plans.checks_sql import GREEN_FEED_COLUMNS, YELLOW_FEED_COLUMNS
from farebox.plans.layers_sql import (
    CURATED_SQL,
    RAW_GREEN_SQL,
    RAW_YELLOW_SQL,
    REFINED_SQL,
    TRUSTED_GREEN_SQL,
    TRUSTED_YELLOW_SQL,
    isnan_sql,
)

# Numeric columns of the yellow table as landed (year and month excluded).
YELLOW_NUMERIC = ("VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
                  "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee")
YELLOW_DOUBLES = ("passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax",
                  "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
                  "airport_fee")
# The 19 yellow feed columns in file order.
YELLOW_ALL = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
              "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
              "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
              "congestion_surcharge", "airport_fee")


def _value(c: str) -> str:
    return f"CASE WHEN {isnan_sql(c)} THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {isnan_sql(c)})" if c in YELLOW_DOUBLES else f"{c} IS NULL"


def _summary(source: str) -> str:
    parts = []
    for c in YELLOW_NUMERIC:
        v = _value(c)
        parts.append(f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
                     f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q25, "
                     f"quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, max({v}) AS max "
                     f"FROM {source}")
    return "\nUNION ALL\n".join(parts)


PROFILE_SUMMARY_SQL = _summary("yellow_trips")

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"(SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    f"WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END "
    f"FROM information_schema.columns WHERE table_name = 'yellow_trips' AND column_name = '{c}') AS data_type, "
    f"count(*) - count_if({_missing(c)}) AS non_null, count_if({_missing(c)}) AS nulls FROM yellow_trips"
    for c in YELLOW_ALL + ("year", "month"))

PROFILE_DUPLICATES_SQL = """
SELECT 'yellow_trips' AS dataset, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips)) AS surplus_rows
FROM yellow_trips
UNION ALL
SELECT 'green_trips', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM green_trips))
FROM green_trips
"""


def _analysis(year: int, month: int) -> str:
    src = f"(SELECT * FROM yellow_trips WHERE year = {year} AND month = {month})"
    parts = []
    for c in YELLOW_NUMERIC:
        v = _value(c)
        for name, expr in (("count", f"count({v})"), ("mean", f"avg({v})"), ("std", f"stddev_samp({v})"),
                           ("min", f"min({v})"), ("25%", f"quantile_cont({v}, 0.25)"),
                           ("50%", f"quantile_cont({v}, 0.5)"), ("75%", f"quantile_cont({v}, 0.75)"),
                           ("max", f"max({v})")):
            parts.append(f"SELECT '{c}' AS column_name, '{name}' AS statistic, CAST({expr} AS DOUBLE) AS value "
                         f"FROM {src}")
    for c in YELLOW_ALL:
        parts.append(f"SELECT '{c}', 'nulls', CAST(count_if({_missing(c)}) AS DOUBLE) FROM {src}")
    cols = ", ".join(YELLOW_ALL)
    parts.append(f"SELECT '*', 'duplicates', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} "
                 f"FROM {src})) AS DOUBLE) FROM {src}")
    return "\nUNION ALL\n".join(parts)


ANALYZE_2023_01_SQL = _analysis(2023, 1)

_COMPLETE_YELLOW = "SELECT * FROM yellow_trips WHERE " + " AND ".join(
    f"NOT {_missing(c)}" for c in YELLOW_ALL + ("year", "month"))

PICKUP_HISTOGRAM_SQL = f"""
WITH c AS (SELECT tpep_pickup_datetime AS t FROM ({_COMPLETE_YELLOW}) WHERE passenger_count > 1),
b AS (SELECT min(t) AS lo, max(t) AS hi FROM c),
k AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE least(100, (100 * (epoch_us(c.t) - epoch_us(b.lo))) // (epoch_us(b.hi) - epoch_us(b.lo)) + 1)
         END AS bin
  FROM c, b
),
bins AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(100))
SELECT bins.bin, b.lo, b.hi, count(k.bin) AS trips
FROM bins CROSS JOIN b LEFT JOIN k ON k.bin = bins.bin
GROUP BY bins.bin, b.lo, b.hi ORDER BY bins.bin
"""

PICKUP_DENSITY_SQL = f"""
WITH c AS (SELECT epoch_us(tpep_pickup_datetime) / 1e6 AS x FROM ({_COMPLETE_YELLOW}) WHERE passenger_count > 1),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM c),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE lo < hi),
g AS (
  SELECT CAST(i + 1 AS INTEGER) AS point,
         (p.lo - 3 * p.h) + ((p.hi + 3 * p.h) - (p.lo - 3 * p.h)) * i / 199 AS x_seconds, p.h, p.n
  FROM p, range(200) t(i)
)
SELECT point, x_seconds, sum(exp(-0.5 * pow((x_seconds - c.x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, c GROUP BY point, x_seconds, h, n ORDER BY point
"""

PREVIEW_SQL = "SELECT * FROM yellow_trips ORDER BY " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in YELLOW_ALL + ("year", "month")) + " LIMIT 5"

LATE_ARRIVALS_SQL = """
SELECT 'yellow' AS feed, year, month, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trips
FROM yellow_trips
WHERE tpep_pickup_datetime IS NULL
   OR CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) <> make_date(year, month, 1)
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'green', year, month, CAST(date_trunc('month', lpep_pickup_datetime) AS DATE), count(*)
FROM green_trips
WHERE lpep_pickup_datetime IS NULL
   OR CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) <> make_date(year, month, 1)
GROUP BY 1, 2, 3, 4
"""


def _cross(feed: str, table: str, cols: str) -> str:
    return (f"SELECT '{feed}' AS feed, count(*) FILTER (WHERE periods >= 2) AS trips, "
            f"coalesce(sum(rows) FILTER (WHERE periods >= 2), 0) AS rows FROM ("
            f"SELECT count(*) AS periods, sum(n) AS rows FROM ("
            f"SELECT {cols}, year, month, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {cols})")


CROSS_PERIOD_DUPLICATES_SQL = (
    _cross("yellow", "yellow_trips", YELLOW_FEED_COLUMNS.format(p="tpep_pickup_datetime", d="tpep_dropoff_datetime"))
    + "\nUNION ALL\n"
    + _cross("green", "green_trips", GREEN_FEED_COLUMNS.format(p="lpep_pickup_datetime", d="lpep_dropoff_datetime")))

LAYER_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT 'yellow' AS feed, year, month, count(*) AS raw_rows FROM ({RAW_YELLOW_SQL}) GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'green', year, month, count(*) FROM ({RAW_GREEN_SQL}) GROUP BY 1, 2, 3
), t AS (
  SELECT 'yellow' AS feed, year, month, count(*) AS trusted_rows FROM ({TRUSTED_YELLOW_SQL}) GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'green', year, month, count(*) FROM ({TRUSTED_GREEN_SQL}) GROUP BY 1, 2, 3
), c AS (
  SELECT source AS feed, year, month, count(*) AS curated_rows FROM ({CURATED_SQL}) GROUP BY 1, 2, 3
)
SELECT r.feed, r.year, r.month, r.raw_rows, coalesce(t.trusted_rows, 0) AS trusted_rows,
       coalesce(c.curated_rows, 0) AS curated_rows
FROM r
LEFT JOIN t ON t.feed = r.feed AND t.year = r.year AND t.month = r.month
LEFT JOIN c ON c.feed = r.feed AND c.year = r.year AND c.month = r.month
"""

_TRIP = ", ".join(TRIP_COLUMN_NAMES)

# DuckDB groups NULL, NaN and 0.0 as Spark does.
FINAL_TABLE_DIFFERENCES_SQL = f"""
SELECT {_TRIP}, CAST(sum(r) AS BIGINT) AS refined_copies, CAST(sum(c) AS BIGINT) AS curated_copies
FROM (SELECT {_TRIP}, 1 AS r, 0 AS c FROM ({REFINED_SQL})
      UNION ALL SELECT {_TRIP}, 0, 1 FROM ({CURATED_SQL}))
GROUP BY ALL HAVING sum(r) <> sum(c)
"""

TRAVEL_TIMES_SQL = f"""
SELECT PULocationID, DOLocationID,
       CASE WHEN hour(pickup_datetime) < 6 THEN 'DAWN' WHEN hour(pickup_datetime) < 13 THEN 'MORNING'
            WHEN hour(pickup_datetime) < 19 THEN 'AFTERNOON' ELSE 'NIGHTIME' END AS daypart,
       count(*) AS trips, quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60e6 AS minutes FROM ({CURATED_SQL}))
GROUP BY 1, 2, 3
"""
