"""Late-file alerts over an invented landing log that arrives in random order."""

from __future__ import annotations

import datetime as dt
import random

from compare import assert_same_rows, rows_of
from farebox.streaming.late_files import LOG_SCHEMA, final_alerts, watch_files

START = dt.datetime(2024, 3, 10, 1, 59, 50)


def test_alerts_do_not_depend_on_the_order_of_the_log(spark, scratch):
    rng, log = random.Random(2), []
    for month in range(1, 13):
        first = START + dt.timedelta(seconds=rng.randrange(600))
        for attempt in range(1, rng.randrange(2, 6)):
            log.append(("green", 2024, month, attempt, rng.choice(["failed", "failed", "landed", "LANDED"]),
                        first + dt.timedelta(seconds=15 * (attempt - 1))))
    expected = []
    for month in range(1, 13):
        own = [r for r in log if r[2] == month]
        deadline = min(r[5] for r in own) + dt.timedelta(seconds=30)
        known = [r for r in own if r[5] <= deadline]
        if all(r[4] != "landed" for r in known):
            expected.append(("green", 2024, month, deadline, len({r[3] for r in known})))
    assert 2 < len(expected) < 12
    for order in range(2):
        work, rows = f"{scratch}/{order}", [*log, *log[:7]]
        random.Random(order).shuffle(rows)
        for part in range(3):
            spark.createDataFrame(rows[part::3], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/log")
            watch_files(spark, f"{work}/log", f"{work}/out", f"{work}/checkpoint", max_files_per_trigger=1)
        assert_same_rows(rows_of(final_alerts(spark, f"{work}/out")), expected)
        raised = spark.read.parquet(f"{work}/out/alerts").where("raised").count()
        assert raised == sum(r[3] < max(x[5] for x in log) for r in expected)
