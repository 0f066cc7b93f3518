"""The row-level steps stated as DuckDB SQL over the source tables.

Compared with :mod:`farebox.plans.transforms` by the tests.
"""

from farebox.plans.layers_sql import (
    CLEAN_ZONES_SQL,
    CURATED_SQL,
    HARMONIZED_GREEN_SQL,
    HARMONIZED_YELLOW_SQL,
    IN_WINDOW_SQL,
    RAW_YELLOW_SQL,
    REFINED_SQL,
    TRUSTED_GREEN_SQL,
    TRUSTED_YELLOW_SQL,
    UNION_FEEDS_SQL,
    VALID_TRIP_SQL,
    isnan_sql,
)

CONFORM_GREEN_SQL = """
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       TRY_CAST(trunc(RatecodeID) AS BIGINT) AS RatecodeID,
       PULocationID, DOLocationID,
       TRY_CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
       trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       ehail_fee, improvement_surcharge, total_amount,
       TRY_CAST(trunc(payment_type) AS BIGINT) AS payment_type,
       trip_type, congestion_surcharge, year, month
FROM green_trips
"""

FILTER_VALID_SQL = f"SELECT * FROM ({UNION_FEEDS_SQL}) WHERE {VALID_TRIP_SQL}"

FILTER_WINDOW_SQL = f"SELECT * FROM ({UNION_FEEDS_SQL}) WHERE {IN_WINDOW_SQL}"

COMPLETE_RAW_YELLOW_SQL = f"""
SELECT * FROM ({RAW_YELLOW_SQL})
WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND NOT {isnan_sql("trip_distance")}
  AND RatecodeID IS NOT NULL AND store_and_fwd_flag IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
  AND fare_amount IS NOT NULL AND NOT {isnan_sql("fare_amount")}
  AND extra IS NOT NULL AND NOT {isnan_sql("extra")}
  AND mta_tax IS NOT NULL AND NOT {isnan_sql("mta_tax")}
  AND tip_amount IS NOT NULL AND NOT {isnan_sql("tip_amount")}
  AND tolls_amount IS NOT NULL AND NOT {isnan_sql("tolls_amount")}
  AND improvement_surcharge IS NOT NULL AND NOT {isnan_sql("improvement_surcharge")}
  AND total_amount IS NOT NULL AND NOT {isnan_sql("total_amount")}
  AND congestion_surcharge IS NOT NULL AND NOT {isnan_sql("congestion_surcharge")}
  AND airport_fee IS NOT NULL AND NOT {isnan_sql("airport_fee")}
  AND year IS NOT NULL AND month IS NOT NULL
"""

GREEN_REFINED_SQL = f"SELECT * FROM ({REFINED_SQL}) WHERE source = 'green'"

DISTINCT_TRIPS_SQL = f"SELECT DISTINCT * FROM ({UNION_FEEDS_SQL})"

CURATED_2018_2020_SQL = f"SELECT * FROM ({CURATED_SQL}) WHERE year IN (2018, 2020)"

PICKUP_ENRICHED_SQL = f"""
WITH zones AS ({CLEAN_ZONES_SQL})
SELECT t.*, z.Longitude AS pu_longitude, z.Latitude AS pu_latitude
FROM ({UNION_FEEDS_SQL}) t LEFT JOIN zones z ON t.PULocationID = z.location_id
"""

DROPOFF_ENRICHED_SQL = f"""
WITH zones AS ({CLEAN_ZONES_SQL})
SELECT t.*, z.borough, z.zone, z.Longitude AS do_longitude, z.Latitude AS do_latitude
FROM ({PICKUP_ENRICHED_SQL}) t LEFT JOIN zones z ON t.DOLocationID = z.location_id
"""

FANOUT_REFINED_SQL = f"""
WITH trusted AS (
  SELECT * FROM ({TRUSTED_YELLOW_SQL})
  UNION ALL BY NAME
  SELECT * FROM ({TRUSTED_GREEN_SQL})
)
SELECT t.*, pz.Longitude AS pu_longitude, pz.Latitude AS pu_latitude,
       dz.borough, dz.zone, dz.Longitude AS do_longitude, dz.Latitude AS do_latitude
FROM trusted t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.location_id
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.location_id
"""

LOOKUP_DUPLICATES_SQL = """
SELECT location_id, count(*) AS copies, count(DISTINCT (Longitude, Latitude)) AS distinct_points
FROM taxi_zones GROUP BY location_id HAVING count(*) > 1
"""

ZONE_COVERAGE_SQL = f"""
WITH t AS ({UNION_FEEDS_SQL}),
roles AS (
  SELECT source AS feed, 'pickup' AS role, PULocationID AS location_id FROM t
  UNION ALL
  SELECT source AS feed, 'dropoff' AS role, DOLocationID AS location_id FROM t
)
SELECT feed, role, location_id, count(*) AS trips
FROM roles
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM taxi_zones)
GROUP BY 1, 2, 3
"""

LABELLED_TRIPS_SQL = f"""
SELECT source, pickup_datetime, payment_type,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       CASE round(payment_type, 0) WHEN 1 THEN 'CREDIT-CARD' WHEN 2 THEN 'CASH'
            WHEN 3 THEN 'NO-CHARGE' WHEN 4 THEN 'DISPUTE' WHEN 5 THEN 'UNKNOWN'
            WHEN 6 THEN 'VOIDED TRIP' ELSE 'ERROR' END AS payment_label,
       CASE WHEN hour(pickup_datetime) BETWEEN 0 AND 5 THEN 'DAWN'
            WHEN hour(pickup_datetime) BETWEEN 6 AND 12 THEN 'MORNING'
            WHEN hour(pickup_datetime) BETWEEN 13 AND 18 THEN 'AFTERNOON'
            WHEN hour(pickup_datetime) BETWEEN 19 AND 23 THEN 'NIGHTIME'
            ELSE 'ERROR' END AS daypart
FROM ({UNION_FEEDS_SQL})
"""

