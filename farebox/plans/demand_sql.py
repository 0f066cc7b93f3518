"""The demand and data quality jobs stated as DuckDB SQL over the source tables."""

from farebox.plans.layers_sql import CURATED_SQL, IN_WINDOW_SQL, RAW_GREEN_SQL, RAW_YELLOW_SQL, isnan_sql

TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT PULocationID AS zone, pickup_datetime AS p, dropoff_datetime AS d FROM ({CURATED_SQL}) WHERE {IN_WINDOW_SQL}),
changes AS (
  SELECT zone, t, sum(n) AS n FROM (SELECT zone, p AS t, 1 AS n FROM trips UNION ALL SELECT zone, d, -1 FROM trips) GROUP BY zone, t
), levels AS (
  SELECT zone, t, sum(n) OVER (PARTITION BY zone ORDER BY t) AS level FROM changes
), touched AS (
  SELECT zone, p, d, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, p), d - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)) AS q
  FROM trips
), starts AS (
  SELECT zone, q, count(*) FILTER (WHERE p <= q AND q < d) AS at_start FROM touched GROUP BY zone, q
), highest AS (
  SELECT zone, time_bucket(INTERVAL 15 MINUTE, t) AS q, max(level) AS level FROM levels GROUP BY ALL
)
SELECT s.zone AS PULocationID, s.q AS quarter_start, s.at_start, CAST(greatest(s.at_start, coalesce(h.level, 0)) AS BIGINT) AS peak
FROM starts s LEFT JOIN highest h ON s.zone IS NOT DISTINCT FROM h.zone AND s.q = h.q
"""

DEMAND_SURGES_SQL = f"""
WITH hours AS (
  SELECT PULocationID AS zone, time_bucket(INTERVAL 1 HOUR, pickup_datetime) AS h, count(*) AS n FROM ({CURATED_SQL})
  WHERE PULocationID IS NOT NULL AND pickup_datetime >= TIMESTAMP '2018-01-01' AND pickup_datetime < TIMESTAMP '2023-01-01'
  GROUP BY ALL
), rated AS (
  SELECT *, sum(n) OVER (PARTITION BY zone, year(h), month(h), hour(h)) AS total, day(last_day(h)) AS days FROM hours
), runs AS (
  SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY zone ORDER BY h) AS run FROM rated WHERE n >= 2 AND n * days > 3 * total
)
SELECT zone AS PULocationID, min(h) AS start_hour, count(*) AS hours, CAST(sum(n) AS BIGINT) AS trips, sum(total / days) AS usual_trips
FROM runs GROUP BY zone, run
"""

_DRIFT_SOURCES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, year * 12 + month AS period, '{c}' AS column_name, {c} AS v FROM ({sql}) WHERE {c} IS NOT NULL AND NOT {isnan_sql(c)}"
    for feed, sql in (("yellow", RAW_YELLOW_SQL), ("green", RAW_GREEN_SQL)) for c in ("trip_distance", "fare_amount", "total_amount"))

MONTHLY_DRIFT_SQL = f"""
WITH vals AS ({_DRIFT_SOURCES}),
sides AS (
  SELECT feed, period, column_name, v, 1 AS own, 0 AS other FROM vals
  UNION ALL SELECT feed, period + 1, column_name, v, 0, 1 FROM vals
), steps AS (
  SELECT feed, period, column_name, v, sum(own) AS own, sum(other) AS other FROM sides GROUP BY ALL
), sums AS (
  SELECT feed, period, column_name, sum(own) OVER upto AS own, sum(other) OVER upto AS other,
         sum(own) OVER every AS own_all, sum(other) OVER every AS other_all
  FROM steps WINDOW upto AS (PARTITION BY feed, period, column_name ORDER BY v), every AS (PARTITION BY feed, period, column_name)
)
SELECT feed, CAST((period - 1) // 12 AS INTEGER) AS year, CAST((period - 1) % 12 + 1 AS INTEGER) AS month, column_name,
       max(abs(own / own_all - other / other_all)) AS drift
FROM sums WHERE own_all > 0 AND other_all > 0 GROUP BY feed, period, column_name
"""

_EVERY_ROW_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, VendorID, PULocationID, DOLocationID, trip_distance, {prefix}pickup_datetime AS p, {prefix}dropoff_datetime AS d "
    f"FROM {feed}_{table}" for feed, prefix in (("yellow", "tpep_"), ("green", "lpep_")) for table in ("trips", "corrections"))

RESENT_TRIPS_SQL = f"""
WITH versions AS (
  SELECT DISTINCT feed, VendorID, PULocationID, DOLocationID, trip_distance + 0.0 AS trip_distance, p, d FROM ({_EVERY_ROW_SQL})
  WHERE VendorID IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND p IS NOT NULL AND d IS NOT NULL
    AND trip_distance IS NOT NULL AND NOT {isnan_sql('trip_distance')}
)
SELECT feed, VendorID, PULocationID, DOLocationID, trip_distance, a.p AS first_pickup, a.d AS first_dropoff,
       b.p AS second_pickup, b.d AS second_dropoff
FROM versions a JOIN versions b USING (feed, VendorID, PULocationID, DOLocationID, trip_distance)
WHERE (a.p, a.d) < (b.p, b.d) AND b.p <= a.p + INTERVAL 10 SECOND AND b.d BETWEEN a.d - INTERVAL 10 SECOND AND a.d + INTERVAL 10 SECOND
"""
