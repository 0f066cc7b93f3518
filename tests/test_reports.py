"""The six dashboard reports against their DuckDB statements, and report laws."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_matches_sql
from farebox.plans import reports, reports_sql

CASES = [
    ("monthly_distance", reports.monthly_distance, reports_sql.MONTHLY_DISTANCE_SQL),
    ("monthly_trips", reports.monthly_trips, reports_sql.MONTHLY_TRIPS_SQL),
    ("monthly_payments", reports.monthly_payments, reports_sql.MONTHLY_PAYMENTS_SQL),
    ("monthly_dayparts", reports.monthly_dayparts, reports_sql.MONTHLY_DAYPARTS_SQL),
    ("dropoff_density", reports.dropoff_density, reports_sql.DROPOFF_DENSITY_SQL),
    ("monthly_amount", reports.monthly_amount, reports_sql.MONTHLY_AMOUNT_SQL),
    ("zone_trip_matrix", reports.zone_trip_matrix, reports_sql.ZONE_TRIP_MATRIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, duck001, name, job, sql):
    assert_matches_sql(job(spark, sf001), duck001, sql, ordered=True, rel=1e-9)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql, ordered=False, rel=1e-9)


def _trip(pickup, source="yellow", payment=1, distance=1.0, total=10.0, pu=(1.0, 2.0), do=(3.0, 4.0)):
    return (source, pickup, payment, distance, total, pu[0], pu[1], do[0], do[1])


SCHEMA = ("source string, pickup_datetime timestamp_ntz, payment_type bigint, trip_distance double, "
          "total_amount double, pu_longitude double, pu_latitude double, do_longitude double, "
          "do_latitude double")
