"""Fleet planning and data quality jobs against their SQL, direct computations and laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import assert_matches_sql, assert_same_rows, rows_of
from farebox.operators.resent import with_partner_slots
from farebox.operators.settlement import settle
from farebox.plans import demand, demand_sql, layers_sql
from farebox.sources import lake
from farebox.sources.clustered import write_clustered

CASES = [
    (demand.trips_under_way, demand_sql.TRIPS_UNDER_WAY_SQL),
    (demand.demand_surges, demand_sql.DEMAND_SURGES_SQL),
    (demand.monthly_drift, demand_sql.MONTHLY_DRIFT_SQL),
    (demand.resent_trips, demand_sql.RESENT_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, odd, duck_odd, sf001, duck001, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)
    assert_matches_sql(job(spark, sf001), duck001, sql)


def settled_one_by_one(rows):
    """Every refund in turn takes the charge it may settle; ``rows`` has trip, period and total."""
    free, out = defaultdict(list), []
    for i, (trip, period, total) in enumerate(rows):
        if total > 0:
            free[trip].append((total, -period, i))
    taken = {}
    for trip, period, total in sorted((r for r in rows if r[2] < 0), key=lambda r: (r[1], r[2])):
        fits = [c for c in free[trip] if c[2] not in taken and -c[1] <= period and c[0] >= -total] if None not in trip else []
        if fits:
            taken[min(fits)[2]] = total
        else:
            out.append((trip, period, 0.0, total))
    return out + [(trip, period, total, taken.get(i, 0.0)) for i, (trip, period, total) in enumerate(rows) if total > 0]


def test_refunds_against_one_at_a_time(spark, odd, duck_odd):
    trip = "VendorID, {0}pickup_datetime, {0}dropoff_datetime, PULocationID, DOLocationID, year * 100 + month, total_amount"
    parts = [f"SELECT '{feed}', {trip.format(p)} FROM {feed}_{t}" for feed, p in (("yellow", "tpep_"), ("green", "lpep_")) for t in ("trips", "corrections")]
    rows = [(r[:6], r[6], r[7]) for r in duck_odd.execute(" UNION ALL ".join(parts)).fetchall() if r[7] and not np.isnan(r[7])]
    expected = settled_one_by_one(rows)
    assert sum(charged > 0 > refunded for _, _, charged, refunded in expected) > 20
    got = rows_of(demand.settle_refunds(spark, odd))
    assert_same_rows(got, [(*t, p // 100, p % 100, c, r, c + r) for t, p, c, r in expected])


def test_versions_meet_in_few_slots(spark):
    versions = spark.range(10_000).selectExpr(
        "timestamp_ntz'2020-01-01' + make_dt_interval(0, 0, 0, id * 7) pickup", "timestamp_ntz'2020-01-02' + make_dt_interval(0, 0, 0, id * 11) dropoff")
    assert with_partner_slots(versions, 10).count() < 2 * 10_000


def test_equal_refunds_and_charges():
    assert sorted(settle([(1, 10.0, 3), (2, 10.0, 1), (2, -10.0, 2), (1, -12.0, 1), (3, -4.0, 5)])) == [
        (1, 0.0, -12.0, 1), (1, 10.0, -10.0, 1), (1, 10.0, -4.0, 2), (2, 10.0, -10.0, 1), (3, 0.0, -4.0, 3)]


def test_zone_importance_against_its_equations(spark, odd, duck_odd):
    flows = duck_odd.execute(f"SELECT PULocationID, DOLocationID FROM ({layers_sql.CURATED_SQL}) "
                             "WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL").fetchall()
    zones = sorted({z for pair in flows for z in pair})
    at = {z: i for i, z in enumerate(zones)}
    moves = np.zeros((len(zones), len(zones)))
    for (a, b), n in Counter(flows).items():
        moves[at[a], at[b]] = n
    out = moves.sum(1, keepdims=True)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(zones))
    exact = np.linalg.solve(np.eye(len(zones)) - 0.85 * moves.T, np.full(len(zones), 0.15 / len(zones)))
    got = rows_of(demand.zone_importance(spark, odd))
    assert_same_rows(got, list(zip(zones, exact.tolist())), rel=1e-5, abs_=0)
    assert sum(r[1] for r in got) == pytest.approx(1)


def test_forecast_beats_a_plain_guess(spark, sf01):
    got = demand.forecast_demand(spark, sf01).collect()
    zones = {r.PULocationID for r in got}
    assert len(got) == 31 * len(zones) and all(r.predicted_trips >= 0 for r in got)
    past = {(r.PULocationID, r.day): r.trips for r in demand.forecast_demand(spark, sf01, dt.date(2022, 10, 27)).collect()}
    guess = [past.get((r.PULocationID, r.day - dt.timedelta(35)), 0) for r in got]
    error = lambda values: np.sqrt(np.mean([(v - r.trips) ** 2 for v, r in zip(values, got)]))
    assert error([r.predicted_trips for r in got]) < 0.9 * error(guess)


def test_clustered_trips(spark, sf01, scratch):
    for _ in range(2):
        files = demand.cluster_trips(spark, sf01, lake_root=scratch).collect()
    assert 16 < len(files) <= 64 and min(f.rows for f in files) >= 1
    stored = spark.read.parquet(lake.layer_path(scratch, "clustered", "trip_data"))
    curated = demand.source_curated(spark, sf01)
    assert stored.columns == curated.columns and stored.exceptAll(curated).isEmpty() and curated.exceptAll(stored).isEmpty()
    zones = [r[0] for r in stored.select("PULocationID").distinct().collect() if r[0] is not None]
    days = [r[0] for r in stored.selectExpr("date(pickup_datetime) d").distinct().collect() if r[0] is not None]
    by_zone = np.mean([sum(f.min_zone <= z <= f.max_zone for f in files) for z in zones])
    by_day = np.mean([sum(f.min_pickup.date() <= d <= f.max_pickup.date() for f in files) for d in days])
    assert max(by_zone, by_day) <= len(files) / 3


def test_clustering_computes_its_rows_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    trips = spark.range(1000).selectExpr("id % 50 PULocationID", "timestamp_ntz'2020-01-01' + make_dt_interval(0, id) pickup_datetime")
    write_clustered(trips.mapInPandas(counted, trips.schema), f"{scratch}/clustered", 8)
    assert computed.value == spark.read.parquet(f"{scratch}/clustered").count() == 1000
