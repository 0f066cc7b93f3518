"""Corrections, quarantine, table comparison and travel times against their SQL and laws."""

from __future__ import annotations

import numpy as np
import pytest

from compare import assert_same_rows
from farebox.operators.profile import exact_quantiles
from farebox.sources import lake


def test_quantiles_of_groups_cut_into_ranges(spark):
    rng = np.random.default_rng(5)
    groups = {"hot": rng.integers(0, 4000, 9000) / 7, None: rng.normal(size=500), "one": [3.5], "tied": [1.0] * 40}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("none", None), ("one", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", (0.0, 0.25, 0.5, 0.9, 1.0))
    expected = [(k, len(v), *map(float, np.quantile(v, [0, 0.25, 0.5, 0.9, 1]))) for k, v in groups.items()]
    assert_same_rows([(r.k, r.n, *r.q) for r in got.collect()], expected)
