"""The quality checks stated as DuckDB SQL over the source tables.

Compared with :mod:`farebox.plans.checks` by the tests. The raw and trusted
statements cast to the contract types, so their schema check holds by
construction and is stated as such.
"""

from farebox.plans.layers_sql import (
    RAW_GREEN_SQL,
    RAW_YELLOW_SQL,
    REFINED_SQL,
    TRUSTED_GREEN_SQL,
    TRUSTED_YELLOW_SQL,
    UNION_FEEDS_SQL,
    isnan_sql,
)

YELLOW_FEED_COLUMNS = ("VendorID, {p}, {d}, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, "
                       "PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
                       "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee")
GREEN_FEED_COLUMNS = ("VendorID, {p}, {d}, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, "
                      "passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                      "ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, "
                      "congestion_surcharge")


def _bound(kind: str, column: str, op: str, value: int) -> str:
    obs = f"CAST({kind}({column}) AS DOUBLE)"
    return (f"SELECT '{kind}({column}) {op} {value}' AS name, {obs} AS observed, "
            f"coalesce({obs} {op} {value} AND NOT {isnan_sql(obs)}, false) AS passed FROM t")


def _suite(source_sql: str, dataset: str, pickup: str, dropoff: str, feed_columns: str,
           distance: bool, kinds: tuple[str, ...], severity_dup: str, severity_other: str,
           with_severity: bool) -> str:
    parts = []
    if "row_count" in kinds:
        parts.append("SELECT 'row_count > 0' AS name, CAST(count(*) AS DOUBLE) AS observed, "
                     "count(*) > 0 AS passed FROM t")
    if "bounds" in kinds:
        if distance:
            parts += [_bound("max", "trip_distance", "<=", 30), _bound("min", "trip_distance", ">", 0)]
        parts += [_bound("min", "passenger_count", ">", 0), _bound("max", "passenger_count", "<", 5)]
    if "date_floor" in kinds:
        parts.append(f"SELECT 'no_datetime_less_than_2018 = 0' AS name, CAST(count(*) AS DOUBLE) AS observed, "
                     f"count(*) = 0 AS passed FROM t WHERE {pickup} < TIMESTAMP '2018-01-01 00:00:00' "
                     f"OR {dropoff} < TIMESTAMP '2018-01-01 00:00:00'")
    if "time_order" in kinds:
        parts.append(f"SELECT 'pickup_lower_than_dropoff = 0' AS name, CAST(count(*) AS DOUBLE) AS observed, "
                     f"count(*) = 0 AS passed FROM t WHERE {pickup} > {dropoff}")
    if "duplicates" in kinds:
        cols = feed_columns.format(p=pickup, d=dropoff)
        parts.append(f"SELECT 'duplicate_lines_lower_than = 0' AS name, CAST(count(*) AS DOUBLE) AS observed, "
                     f"count(*) = 0 AS passed FROM (SELECT {cols} FROM t GROUP BY ALL HAVING count(*) > 1)")
    if "schema" in kinds:
        parts.append("SELECT 'schema' AS name, CAST(0 AS DOUBLE) AS observed, true AS passed")
    body = "\nUNION ALL\n".join(parts)
    sev = (f", CASE WHEN name = 'duplicate_lines_lower_than = 0' THEN '{severity_dup}' "
           f"ELSE '{severity_other}' END AS severity") if with_severity else ""
    return (f"WITH t AS ({source_sql})\n"
            f"SELECT '{dataset}' AS dataset, name AS \"check\", observed, passed{sev} FROM ({body})")


_YP, _YD = "tpep_pickup_datetime", "tpep_dropoff_datetime"
_GP, _GD = "lpep_pickup_datetime", "lpep_dropoff_datetime"
_TP, _TD = "pickup_datetime", "dropoff_datetime"
_ALL = ("row_count", "bounds", "date_floor", "time_order", "duplicates", "schema")


def _raw_pair(kinds: tuple[str, ...]) -> str:
    y = _suite(RAW_YELLOW_SQL, "yellow_raw", _YP, _YD, YELLOW_FEED_COLUMNS, True, kinds, "", "", False)
    g = _suite(RAW_GREEN_SQL, "green_raw", _GP, _GD, GREEN_FEED_COLUMNS, False, kinds, "", "", False)
    return f"SELECT * FROM ({y})\nUNION ALL\nSELECT * FROM ({g})"


CHECK_ROW_COUNT_SQL = _raw_pair(("row_count",))
CHECK_BOUNDS_SQL = _raw_pair(("bounds",))
CHECK_DATE_FLOOR_SQL = _raw_pair(("date_floor",))
CHECK_TIME_ORDER_SQL = _raw_pair(("time_order",))
CHECK_DUPLICATES_SQL = _raw_pair(("duplicates",))

CHECK_RAW_YELLOW_SQL = _suite(RAW_YELLOW_SQL, "yellow_raw", _YP, _YD, YELLOW_FEED_COLUMNS, True, _ALL,
                              "warn", "warn", True)
CHECK_RAW_GREEN_SQL = _suite(RAW_GREEN_SQL, "green_raw", _GP, _GD, GREEN_FEED_COLUMNS, False, _ALL,
                             "warn", "warn", True)
CHECK_TRUSTED_YELLOW_SQL = _suite(TRUSTED_YELLOW_SQL, "yellow", _TP, _TD, YELLOW_FEED_COLUMNS, True, _ALL,
                                  "warn", "fail", True)
CHECK_TRUSTED_GREEN_SQL = _suite(TRUSTED_GREEN_SQL, "green", _TP, _TD, GREEN_FEED_COLUMNS, False, _ALL,
                                 "warn", "fail", True)

REFINED_SUITE_SQL = f"""
WITH t AS ({REFINED_SQL})
SELECT 'trip_data' AS dataset, 'row_count > 0' AS "check", CAST(count(*) AS DOUBLE) AS observed,
       count(*) > 0 AS passed, 'fail' AS severity FROM t
UNION ALL
SELECT 'trip_data', 'min(passenger_count) > 0', CAST(min(passenger_count) AS DOUBLE),
       coalesce(min(passenger_count) > 0, false), 'fail' FROM t
UNION ALL
SELECT 'trip_data', 'max(passenger_count) < 5', CAST(max(passenger_count) AS DOUBLE),
       coalesce(max(passenger_count) < 5, false), 'fail' FROM t
UNION ALL
SELECT 'trip_data', 'missing_coordinates = 0', CAST(count(*) AS DOUBLE), count(*) = 0, 'warn' FROM t
WHERE pu_longitude IS NULL OR pu_latitude IS NULL OR do_longitude IS NULL OR do_latitude IS NULL
UNION ALL
SELECT 'trip_data', 'negative_total = 0', CAST(count(*) AS DOUBLE), count(*) = 0, 'warn' FROM t
WHERE total_amount < 0
"""

CHECK_SCHEMA_SQL = """
WITH contract(dataset, column_name, expected_type, pos) AS (VALUES
  ('yellow_trips', 'VendorID', 'bigint', 1), ('yellow_trips', 'tpep_pickup_datetime', 'timestamp_ntz', 2),
  ('yellow_trips', 'tpep_dropoff_datetime', 'timestamp_ntz', 3), ('yellow_trips', 'passenger_count', 'bigint', 4),
  ('yellow_trips', 'trip_distance', 'double', 5), ('yellow_trips', 'RatecodeID', 'bigint', 6),
  ('yellow_trips', 'store_and_fwd_flag', 'string', 7), ('yellow_trips', 'PULocationID', 'bigint', 8),
  ('yellow_trips', 'DOLocationID', 'bigint', 9), ('yellow_trips', 'payment_type', 'bigint', 10),
  ('yellow_trips', 'fare_amount', 'double', 11), ('yellow_trips', 'extra', 'double', 12),
  ('yellow_trips', 'mta_tax', 'double', 13), ('yellow_trips', 'tip_amount', 'double', 14),
  ('yellow_trips', 'tolls_amount', 'double', 15), ('yellow_trips', 'improvement_surcharge', 'double', 16),
  ('yellow_trips', 'total_amount', 'double', 17), ('yellow_trips', 'congestion_surcharge', 'double', 18),
  ('yellow_trips', 'airport_fee', 'double', 19),
  ('green_trips', 'VendorID', 'bigint', 1), ('green_trips', 'lpep_pickup_datetime', 'timestamp_ntz', 2),
  ('green_trips', 'lpep_dropoff_datetime', 'timestamp_ntz', 3), ('green_trips', 'store_and_fwd_flag', 'string', 4),
  ('green_trips', 'RatecodeID', 'bigint', 5), ('green_trips', 'PULocationID', 'bigint', 6),
  ('green_trips', 'DOLocationID', 'bigint', 7), ('green_trips', 'passenger_count', 'bigint', 8),
  ('green_trips', 'trip_distance', 'double', 9), ('green_trips', 'fare_amount', 'double', 10),
  ('green_trips', 'extra', 'double', 11), ('green_trips', 'mta_tax', 'double', 12),
  ('green_trips', 'tip_amount', 'double', 13), ('green_trips', 'tolls_amount', 'double', 14),
  ('green_trips', 'ehail_fee', 'int', 15), ('green_trips', 'improvement_surcharge', 'double', 16),
  ('green_trips', 'total_amount', 'double', 17), ('green_trips', 'payment_type', 'bigint', 18),
  ('green_trips', 'trip_type', 'double', 19), ('green_trips', 'congestion_surcharge', 'double', 20)
), actual AS (
  SELECT table_name AS dataset, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name IN ('yellow_trips', 'green_trips')
)
SELECT c.dataset, c.column_name, c.expected_type, a.actual_type,
       coalesce(c.expected_type = a.actual_type, false) AS passed
FROM contract c LEFT JOIN actual a ON a.dataset = c.dataset AND a.column_name = c.column_name
ORDER BY c.dataset, c.pos
"""

REJECTION_SUMMARY_SQL = f"""
WITH y AS ({RAW_YELLOW_SQL}), g AS ({RAW_GREEN_SQL}),
t AS (
  SELECT 'yellow' AS feed, year, month, trip_distance AS d, passenger_count AS p,
         tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dr FROM y
  UNION ALL
  SELECT 'green', year, month, trip_distance, passenger_count, lpep_pickup_datetime, lpep_dropoff_datetime FROM g
), r AS (
  SELECT feed, year, month,
         NOT coalesce(d > 0 AND d <= 30, false) AS bd,
         NOT coalesce(p > 0 AND p < 5, false) AS bp,
         NOT coalesce(pu < dr, false) AS bt,
         NOT coalesce(pu >= TIMESTAMP '2018-01-01' AND pu < TIMESTAMP '2023-01-01'
                      AND dr >= TIMESTAMP '2018-01-01' AND dr < TIMESTAMP '2023-01-01', false) AS bw
  FROM t
)
SELECT feed, year, month, count(*) AS rows, count_if(bd) AS bad_distance, count_if(bp) AS bad_passengers,
       count_if(bt) AS bad_time_order, count_if(bw) AS outside_window,
       count_if(NOT (bd OR bp OR bt OR bw)) AS kept
FROM r GROUP BY 1, 2, 3
"""

REFUND_SUMMARY_SQL = f"""
WITH t AS ({UNION_FEEDS_SQL}),
r AS (SELECT * FROM t WHERE total_amount < 0),
c AS (SELECT DISTINCT source, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
                      trip_distance, total_amount FROM t WHERE total_amount > 0)
SELECT r.source AS feed, r.year, r.month, count(*) AS refunds, sum(r.total_amount) AS refunded_amount,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM c WHERE c.source = r.source AND c.VendorID = r.VendorID
           AND c.pickup_datetime = r.pickup_datetime AND c.dropoff_datetime = r.dropoff_datetime
           AND c.PULocationID = r.PULocationID AND c.DOLocationID = r.DOLocationID
           AND c.trip_distance = r.trip_distance AND c.total_amount = -r.total_amount)) AS matched
FROM r GROUP BY 1, 2, 3
"""
