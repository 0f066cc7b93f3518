"""The dashboard reports stated as DuckDB SQL over the source tables.

Each statement builds the refined trips from ``yellow_trips``,
``green_trips`` and ``taxi_zones`` and aggregates them with no feed filter.
The tests compare these with :mod:`farebox.plans.reports`.
"""

from farebox.plans.layers_sql import CLEAN_ZONES_SQL, REFINED_SQL

_MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"

MONTHLY_DISTANCE_SQL = f"""
SELECT {_MONTH} AS month, avg(trip_distance) AS avg_trip_distance,
       stddev_samp(trip_distance) AS stddev_trip_distance
FROM ({REFINED_SQL}) WHERE trip_distance <= 30
GROUP BY 1 ORDER BY 1
"""

MONTHLY_TRIPS_SQL = f"""
SELECT source, {_MONTH} AS month, count(*) AS total_trips
FROM ({REFINED_SQL})
GROUP BY 1, 2 ORDER BY 2, 1
"""

MONTHLY_PAYMENTS_SQL = f"""
SELECT CASE round(payment_type, 0) WHEN 1 THEN 'CREDIT-CARD' WHEN 2 THEN 'CASH' END AS payment_type,
       {_MONTH} AS month, count(*) AS total_usage
FROM ({REFINED_SQL}) WHERE round(payment_type, 0) IN (1, 2)
GROUP BY 1, 2 ORDER BY 2, 1
"""

MONTHLY_DAYPARTS_SQL = f"""
SELECT {_MONTH} AS month,
       CASE WHEN hour(pickup_datetime) BETWEEN 0 AND 5 THEN 'DAWN'
            WHEN hour(pickup_datetime) BETWEEN 6 AND 12 THEN 'MORNING'
            WHEN hour(pickup_datetime) BETWEEN 13 AND 18 THEN 'AFTERNOON'
            WHEN hour(pickup_datetime) BETWEEN 19 AND 23 THEN 'NIGHTIME'
            ELSE 'ERROR' END AS hour_of_the_day,
       count(*) AS total_trips
FROM ({REFINED_SQL})
GROUP BY 1, 2 ORDER BY 1, 2
"""

DROPOFF_DENSITY_SQL = f"""
SELECT round(CAST(do_latitude AS DOUBLE), 8) AS lat, round(CAST(do_longitude AS DOUBLE), 8) AS lon,
       count(*) AS total
FROM ({REFINED_SQL})
WHERE pu_longitude IS NOT NULL AND pu_latitude IS NOT NULL
  AND do_longitude IS NOT NULL AND do_latitude IS NOT NULL
GROUP BY 1, 2 ORDER BY 3, 1, 2
"""

MONTHLY_AMOUNT_SQL = f"""
SELECT source, {_MONTH} AS month, avg(total_amount) AS avg_total_amount
FROM ({REFINED_SQL})
GROUP BY 1, 2 ORDER BY 2, 1
"""

ZONE_TRIP_MATRIX_SQL = f"""
WITH zones AS ({CLEAN_ZONES_SQL})
SELECT pz.borough AS pickup_borough, r.borough AS dropoff_borough, {_MONTH} AS month, count(*) AS trips
FROM ({REFINED_SQL}) r LEFT JOIN zones pz ON r.PULocationID = pz.location_id
GROUP BY 1, 2, 3 ORDER BY 3 NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST
"""
