"""The layers stated as DuckDB SQL over the source tables.

Views ``yellow_trips``, ``green_trips`` and ``taxi_zones`` hold the source
tables. The tests run these statements in DuckDB and compare them with the
Spark plans in :mod:`farebox.plans.layers`. DuckDB rounds when casting a
double to an integer, so the casts truncate first.
"""


def isnan_sql(expr: str) -> str:
    """A NaN test DuckDB evaluates per row.

    DuckDB folds ``isnan(column)`` to false from Parquet min/max statistics,
    which leave NaN out; a text round trip keeps the test on the values.
    """
    return f"isnan(CAST(CAST({expr} AS VARCHAR) AS DOUBLE))"


RAW_YELLOW_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       TRY_CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
       trip_distance,
       TRY_CAST(trunc(RatecodeID) AS BIGINT) AS RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       year, month
FROM yellow_trips
WHERE year * 100 + month BETWEEN 201801 AND 202212
"""

RAW_GREEN_SQL = """
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       TRY_CAST(trunc(RatecodeID) AS BIGINT) AS RatecodeID,
       PULocationID, DOLocationID,
       TRY_CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
       trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       ehail_fee, improvement_surcharge, total_amount,
       TRY_CAST(trunc(payment_type) AS BIGINT) AS payment_type,
       trip_type, congestion_surcharge, year, month
FROM green_trips
WHERE year * 100 + month BETWEEN 201801 AND 202212
"""

HARMONIZED_YELLOW_SQL = f"""
WITH raw_yellow AS ({RAW_YELLOW_SQL})
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, airport_fee,
       CAST(0 AS INTEGER) AS ehail_fee, CAST(0 AS DOUBLE) AS trip_type, 'yellow' AS source,
       year, month
FROM raw_yellow
"""

HARMONIZED_GREEN_SQL = f"""
WITH raw_green AS ({RAW_GREEN_SQL})
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, CAST(0 AS DOUBLE) AS airport_fee,
       ehail_fee, trip_type, 'green' AS source, year, month
FROM raw_green
"""

UNION_FEEDS_SQL = f"""
SELECT * FROM ({HARMONIZED_YELLOW_SQL})
UNION ALL BY NAME
SELECT * FROM ({HARMONIZED_GREEN_SQL})
"""

# Rule of the trusted and curated layers: 0 < distance <= 30, 0 < passengers < 5, pickup < drop-off.
# NaN lies above every number but outside a file's maximum, which would let it pass the upper bound.
VALID_TRIP_SQL = f"""
trip_distance > 0 AND trip_distance <= 30 AND NOT {isnan_sql('trip_distance')}
AND passenger_count > 0 AND passenger_count < 5
AND pickup_datetime < dropoff_datetime
"""

# Reporting window [2018-01-01, 2023-01-01) on both times.
IN_WINDOW_SQL = """
pickup_datetime >= TIMESTAMP '2018-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
AND dropoff_datetime >= TIMESTAMP '2018-01-01 00:00:00' AND dropoff_datetime < TIMESTAMP '2023-01-01 00:00:00'
"""

TRUSTED_YELLOW_SQL = f"""
SELECT * FROM ({HARMONIZED_YELLOW_SQL}) WHERE {VALID_TRIP_SQL} AND {IN_WINDOW_SQL}
"""

TRUSTED_GREEN_SQL = f"""
SELECT * FROM ({HARMONIZED_GREEN_SQL}) WHERE {VALID_TRIP_SQL} AND {IN_WINDOW_SQL}
"""

# One lookup row per id: the smallest (Longitude, Latitude, borough, zone).
CLEAN_ZONES_SQL = """
SELECT location_id, borough, zone, Longitude, Latitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id
                               ORDER BY Longitude, Latitude, borough, zone) AS rn
  FROM taxi_zones
) WHERE rn = 1
"""

REFINED_SQL = f"""
WITH trusted AS (
  SELECT * FROM ({TRUSTED_YELLOW_SQL})
  UNION ALL BY NAME
  SELECT * FROM ({TRUSTED_GREEN_SQL})
), zones AS ({CLEAN_ZONES_SQL})
SELECT t.*, pz.Longitude AS pu_longitude, pz.Latitude AS pu_latitude,
       dz.borough, dz.zone, dz.Longitude AS do_longitude, dz.Latitude AS do_latitude
FROM trusted t
LEFT JOIN zones pz ON t.PULocationID = pz.location_id
LEFT JOIN zones dz ON t.DOLocationID = dz.location_id
"""

CURATED_SQL = f"""
SELECT DISTINCT * FROM ({UNION_FEEDS_SQL}) WHERE {VALID_TRIP_SQL}
"""

QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, NOT coalesce(trip_distance > 0 AND trip_distance <= 30 AND NOT {isnan_sql('trip_distance')}, false) AS bad_distance,
         NOT coalesce(passenger_count > 0 AND passenger_count < 5, false) AS bad_passengers,
         NOT coalesce(pickup_datetime < dropoff_datetime, false) AS bad_time_order,
         NOT coalesce({IN_WINDOW_SQL}, false) AS outside_window
  FROM ({UNION_FEEDS_SQL}))
WHERE bad_distance OR bad_passengers OR bad_time_order OR outside_window
"""
