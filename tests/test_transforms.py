"""Row-level steps against DuckDB, plus the edge rows of each rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_same_rows, rows_of
from farebox.feeds import GREEN, YELLOW
from farebox.operators import cleaning, enrich, harmonize
from farebox.operators.conform import ContractError, conform, drift
from farebox.plans import layers, layers_sql, transforms as J, transforms_sql as S

CASES = [
    ("conform_schema", J.conform_schema, S.CONFORM_GREEN_SQL),
    ("harmonize_yellow", J.harmonize_yellow, S.HARMONIZED_YELLOW_SQL),
    ("harmonize_green", J.harmonize_green, S.HARMONIZED_GREEN_SQL),
    ("union_feeds", J.union_feeds, S.UNION_FEEDS_SQL),
    ("filter_valid", J.filter_valid, S.FILTER_VALID_SQL),
    ("filter_window", J.filter_window, S.FILTER_WINDOW_SQL),
    ("drop_incomplete", J.drop_incomplete, S.COMPLETE_RAW_YELLOW_SQL),
    ("filter_source", J.filter_source, S.GREEN_REFINED_SQL),
    ("dedup_trips", J.dedup_trips, S.DISTINCT_TRIPS_SQL),
    ("union_years", J.union_years, S.CURATED_2018_2020_SQL),
    ("enrich_pickup", J.enrich_pickup, S.PICKUP_ENRICHED_SQL),
    ("enrich_dropoff", J.enrich_dropoff, S.DROPOFF_ENRICHED_SQL),
    ("clean_zones", J.clean_zones, S.CLEAN_ZONES_SQL),
    ("enrich_fanout", J.enrich_fanout, S.FANOUT_REFINED_SQL),
    ("lookup_duplicates", J.lookup_duplicates, S.LOOKUP_DUPLICATES_SQL),
    ("zone_coverage", J.zone_coverage, S.ZONE_COVERAGE_SQL),
    ("label_trips", J.label_trips, S.LABELLED_TRIPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_step_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in
                                          ("union_feeds", "dedup_trips", "enrich_fanout", "zone_coverage")],
                         ids=lambda c: c if isinstance(c, str) else "")
def test_step_matches_sql(spark, sf001, duck001, name, job, sql):
    assert_matches_sql(job(spark, sf001), duck001, sql)


def test_cast_edges(spark):
    df = spark.createDataFrame([(1.9,), (-1.9,), (float("nan"),), (1e30,), (float("inf"),), (None,)], "x double")
    out = [r[0] for r in conform(df, (("x", "bigint"),)).collect()]
    assert out == [1, -1, None, None, None, None]


def test_conform_keeps_order_case_and_extras(spark):
    df = spark.createDataFrame([(1.0, "a", 7)], "X double, keep string, extra int")
    out = conform(df, (("keep", "string"), ("x", "bigint")))
    assert out.columns == ["x", "keep", "extra"]
    assert out.first() == (1, "a", 7)
    with pytest.raises(ContractError):
        conform(df, (("missing", "string"),))
    statuses = {r["column_name"]: r["status"] for r in drift([("X", "double"), ("keep", "string"), ("extra", "int")],
                                                             (("keep", "string"), ("x", "bigint"), ("gone", "int")))}
    assert statuses == {"X": "case", "keep": "ok", "gone": "missing", "extra": "extra"}


def _trips(spark, rows):
    schema = ("trip_distance double, passenger_count bigint, pickup_datetime timestamp_ntz, "
              "dropoff_datetime timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_valid_and_window_edges(spark):
    t0, t1 = dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 11)
    dists = [0.0, 0.01, 30.0, 30.01, None, float("nan")]
    kept = rows_of(cleaning.filter_valid(_trips(spark, [(d, 1, t0, t1) for d in dists])))
    assert sorted(r[0] for r in kept) == [0.01, 30.0]
    kept = rows_of(cleaning.filter_valid(_trips(spark, [(1.0, p, t0, t1) for p in (0, 1, 4, 5, None)])))
    assert sorted(r[1] for r in kept) == [1, 4]
    assert rows_of(cleaning.filter_valid(_trips(spark, [(1.0, 1, t0, t0)]))) == []
    lo, hi = dt.datetime(2018, 1, 1), dt.datetime(2023, 1, 1)
    kept = rows_of(cleaning.filter_window(_trips(spark, [(1.0, 1, lo, t1), (1.0, 1, t0, hi)])))
    assert [r[2] for r in kept] == [lo]


def test_dedup_nulls_and_periods(spark):
    rows = [(None, 1.0, 2019, 1)] * 3 + [(None, 1.0, 2019, 2), (float("nan"), None, 2019, 1),
                                         (float("nan"), None, 2019, 1)]
    df = spark.createDataFrame(rows, "a double, b double, year int, month int")
    out = rows_of(cleaning.dedup_trips(df))
    assert len(out) == 3


def test_union_by_name_ignores_column_order(spark, sf001):
    y = harmonize.harmonize(layers.source_raw(spark, sf001, YELLOW), YELLOW)
    g = harmonize.harmonize(layers.source_raw(spark, sf001, GREEN), GREEN)
    shuffled = g.select(*reversed(g.columns))
    a = cleaning.union_feeds(y, g)
    b = cleaning.union_feeds(y, shuffled)
    assert a.columns == b.columns
    assert_same_rows(rows_of(a), rows_of(b))


def test_enrichment_edges(spark):
    zones = spark.createDataFrame(
        [("B", 56, "Z56", -74.0, 40.7), ("B", 56, "Z56", -73.9, 40.6),
         ("B", 103, "Z103", -73.8, 40.5), ("B", 103, "Z103", -73.7, 40.4), ("B", 103, "Z103", -73.6, 40.3)],
        "borough string, location_id bigint, zone string, Longitude double, Latitude double")
    trips = spark.createDataFrame([(56, 103), (103, 103), (57, None), (None, 56)],
                                  "PULocationID bigint, DOLocationID bigint")
    out = rows_of(enrich.enrich(trips, zones))
    assert len(out) == 4
    by_pu = {r[0]: r for r in out}
    assert by_pu[56][2:4] == (-74.0, 40.7)
    assert by_pu[57][2] is None and by_pu[57][6] is None
    assert by_pu[None][2] is None and by_pu[None][6] == -74.0
    fan = enrich.enrich(trips, zones, on_duplicate="keep")
    assert fan.where((F.col("PULocationID") == 103) & (F.col("DOLocationID") == 103)).count() == 9
    with pytest.raises(ValueError):
        enrich.enrich(trips, zones, on_duplicate="error")


def test_enrichment_keeps_row_count(spark, sf001):
    trusted = cleaning.union_feeds(layers.source_trusted(spark, sf001, YELLOW),
                                   layers.source_trusted(spark, sf001, GREEN))
    assert layers.source_refined(spark, sf001).count() == trusted.count()


def test_nan_distance_is_dropped(spark):
    t0, t1 = dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 11)
    df = _trips(spark, [(math.nan, 2, t0, t1)])
    assert cleaning.filter_valid(df).count() == 0
    assert cleaning.drop_incomplete(df).count() == 0
