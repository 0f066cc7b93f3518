"""Results of the storage jobs stated as DuckDB SQL over the source tables.

Compared with :mod:`farebox.plans.storage` by the tests: what a job writes,
read back, must equal these rows.
"""

from farebox.plans.layers_sql import (
    CURATED_SQL,
    RAW_GREEN_SQL,
    RAW_YELLOW_SQL,
    REFINED_SQL,
    TRUSTED_GREEN_SQL,
    TRUSTED_YELLOW_SQL,
)
from farebox.plans.reports_sql import MONTHLY_TRIPS_SQL

SCAN_LAYER_SQL = RAW_YELLOW_SQL

CURATED_2020_SQL = f"SELECT * FROM ({CURATED_SQL}) WHERE year = 2020"

EXPORTED_TRUSTED_GREEN_SQL = TRUSTED_GREEN_SQL

EXPORTED_YEARS_SQL = f"SELECT * FROM ({CURATED_SQL}) WHERE year IN (2018, 2020)"

TRIPS_PER_SOURCE_AND_YEAR_SQL = f"""
SELECT source, year, count(*) AS trips FROM ({CURATED_SQL}) WHERE year IN (2018, 2020) GROUP BY 1, 2
"""

TRIPS_BY_MONTH_TABLE_SQL = MONTHLY_TRIPS_SQL

RUN_END_TO_END_SQL = f"""
SELECT 'raw' AS layer, 'yellow' AS entity, count(*) AS rows FROM ({RAW_YELLOW_SQL})
UNION ALL SELECT 'raw', 'green', count(*) FROM ({RAW_GREEN_SQL})
UNION ALL SELECT 'trusted', 'yellow', count(*) FROM ({TRUSTED_YELLOW_SQL})
UNION ALL SELECT 'trusted', 'green', count(*) FROM ({TRUSTED_GREEN_SQL})
UNION ALL SELECT 'refined', 'trip_data', count(*) FROM ({REFINED_SQL})
"""

REGISTERED_LAYERS_SQL = f"""
SELECT 'trusted' AS database, 'yellow' AS table_name, count(*) AS rows FROM ({TRUSTED_YELLOW_SQL})
UNION ALL SELECT 'trusted', 'green', count(*) FROM ({TRUSTED_GREEN_SQL})
UNION ALL SELECT 'refined', 'trip_data', count(*) FROM ({REFINED_SQL})
UNION ALL SELECT 'curated', 'trip_data', count(*) FROM ({CURATED_SQL})
"""

_MONTH = "date_trunc('month', pickup_datetime)"

PUBLISHED_REPORTS_SQL = f"""
WITH r AS ({REFINED_SQL})
SELECT 'monthly_distance' AS table_name,
       (SELECT count(DISTINCT {_MONTH}) FROM r WHERE trip_distance <= 30) AS rows
UNION ALL SELECT 'monthly_trips', (SELECT count(*) FROM (SELECT DISTINCT source, {_MONTH} FROM r))
UNION ALL SELECT 'monthly_payments',
       (SELECT count(*) FROM (SELECT DISTINCT round(payment_type, 0), {_MONTH} FROM r
                              WHERE round(payment_type, 0) IN (1, 2)))
UNION ALL SELECT 'monthly_dayparts',
       (SELECT count(*) FROM (SELECT DISTINCT {_MONTH},
               CASE WHEN hour(pickup_datetime) BETWEEN 0 AND 5 THEN 0
                    WHEN hour(pickup_datetime) BETWEEN 6 AND 12 THEN 1
                    WHEN hour(pickup_datetime) BETWEEN 13 AND 18 THEN 2
                    WHEN hour(pickup_datetime) BETWEEN 19 AND 23 THEN 3 ELSE 4 END FROM r))
UNION ALL SELECT 'dropoff_density',
       (SELECT count(*) FROM (SELECT DISTINCT round(do_latitude, 8), round(do_longitude, 8) FROM r
                              WHERE pu_longitude IS NOT NULL AND pu_latitude IS NOT NULL
                                AND do_longitude IS NOT NULL AND do_latitude IS NOT NULL))
UNION ALL SELECT 'monthly_amount', (SELECT count(*) FROM (SELECT DISTINCT source, {_MONTH} FROM r))
"""
