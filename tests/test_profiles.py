"""Profiles against DuckDB, brute-force checks of the approximate ones, and edges."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from compare import assert_same_rows, rows_of
from farebox.operators import profile as P
from farebox.sources.tables import read_table


def test_histogram_edges(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2020, 1, 1),), (t(2020, 1, 2),), (t(2020, 1, 1, 12),)], "pickup_datetime timestamp_ntz")
    rows = rows_of(P.pickup_histogram(df))
    assert len(rows) == 100 and sum(r[3] for r in rows) == 3
    assert rows[-1][3] == 1 and rows[0][3] == 1 and rows[50][3] == 1
    same = spark.createDataFrame([(t(2020, 1, 1),)] * 4, "pickup_datetime timestamp_ntz")
    rows = rows_of(P.pickup_histogram(same))
    assert rows[0][3] == 4 and sum(r[3] for r in rows) == 4


def test_density_brute_force(spark):
    t = dt.datetime
    times = [t(2020, 1, 1), t(2020, 1, 1), t(2020, 1, 3, 5), t(2020, 2, 1, 7, 30)]
    df = spark.createDataFrame([(x,) for x in times], "pickup_datetime timestamp_ntz")
    got = rows_of(P.pickup_density(df, points=20))
    x = np.array([(v - t(1970, 1, 1)).total_seconds() for v in times])
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 20)
    dens = [np.exp(-0.5 * ((g - x) / h) ** 2).sum() / (n * h * np.sqrt(2 * np.pi)) for g in grid]
    assert_same_rows(got, [(i + 1, g, d) for i, (g, d) in enumerate(zip(grid, dens))], ordered=True, rel=1e-9)
    one = spark.createDataFrame([(t(2020, 1, 1),)] * 3, "pickup_datetime timestamp_ntz")
    assert rows_of(P.pickup_density(one)) == []


def test_surplus_counts_copies(spark):
    df = spark.createDataFrame([(None, 1.0)] * 3 + [(float("nan"), 2.0)] * 2 + [(1.0, 1.0)], "a double, b double")
    assert rows_of(P.surplus_rows(df)) == [(6, 3)]
