"""Lake, catalog and database jobs: what they write, read back."""

from __future__ import annotations

from pathlib import Path

import os

import pytest

from compare import assert_same_rows, rows_of
from farebox.feeds import GREEN, YELLOW
from farebox.plans import layers
from farebox.sources import catalog, lake


def _raw_layer(spark, sf001, root):
    return layers.load_raw(layers.read_feed(spark, sf001, YELLOW), YELLOW, root)


def test_replace_partitions_rejects_rows_outside_list(spark, scratch):
    df = spark.createDataFrame([(1, 2020, 1), (2, 2020, 2)], "v int, year int, month int")
    with pytest.raises(ValueError):
        lake.replace_partitions(df, f"{scratch}/t", [(2020, 1)])
    assert rows_of(spark.read.parquet(f"{scratch}/t")) == [(1, 2020, 1)]


def test_write_layer_overwrite_and_append(spark, sf001, scratch):
    raw = layers.source_raw(spark, sf001, GREEN)
    lake.write_layer(raw, scratch, "raw", "green", partition_by=["year", "month"])
    lake.write_layer(raw.where("year = 2019"), scratch, "raw", "green", mode="append", partition_by=["year", "month"])
    back = lake.scan_layer(spark, lake.layer_path(scratch, "raw", "green"))
    assert back.count() == raw.count() + raw.where("year = 2019").count()
    lake.write_layer(raw.where("year = 2020"), scratch, "raw", "green", partition_by=["year", "month"])
    assert lake.scan_layer(spark, lake.layer_path(scratch, "raw", "green")).select("year").distinct().collect() == \
        [(2020,)]


def test_raw_build_is_idempotent(spark, sf001, scratch):
    a = rows_of(layers.build_raw_yellow(spark, sf001, scratch))
    b = rows_of(layers.build_raw_yellow(spark, sf001, scratch))
    assert_same_rows(a, b)


def test_materialize_keeps_existing_unless_dropped(spark, scratch):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    catalog.materialize_query(spark, "mq_test", "t", a, location=f"{scratch}/db")
    catalog.materialize_query(spark, "mq_test", "t", b)
    assert rows_of(spark.table("mq_test.t")) == [(1,)]
    catalog.materialize_query(spark, "mq_test", "t", b, drop_on_create=True)
    assert rows_of(spark.table("mq_test.t")) == [(2,)]
    with pytest.raises(ValueError):
        catalog.materialize_query(spark, "bad-name", "t", a)


def test_auto_file_count_grows_with_input(spark, sf001, scratch):
    raw = lake.scan_layer(spark, layers.load_raw(layers.read_feed(spark, sf001, YELLOW), YELLOW, scratch))
    assert lake.input_bytes(raw) > 0
    assert lake.files_for(raw, layers.DEFAULT_PERIODS, 1) > lake.files_for(raw, layers.DEFAULT_PERIODS, 10 ** 12) == 1
    one = lake.input_bytes(raw, [(2019, 3)])
    assert 0 < one < lake.input_bytes(raw) / 20
    path = f"{scratch}/auto"
    lake.replace_partitions(raw, path, layers.DEFAULT_PERIODS, files_per_period="auto")
    assert spark.read.parquet(path).count() == raw.count()


def test_sized_replacement_empties_and_bounds_files(spark, sf001, scratch):
    raw = layers.source_raw(spark, sf001, YELLOW)
    path = f"{scratch}/sized"
    lake.replace_partitions(raw.where("year = 2019"), path, [(2019, m) for m in range(1, 13)], 3, "zstd")
    emptied = lake.replace_partitions(raw.where("year = 2019 AND month = 1"), path, [(2019, 1), (2019, 2)], 3, "zstd")
    assert emptied == [(2019, 2)]
    stats = {(r[0], r[1]): r for r in rows_of(lake.period_files(spark, path))}
    assert (2019, 2) not in stats and len(stats) == 11
    for _, _, rows, files, codec in stats.values():
        assert 1 <= files <= min(3, rows) and codec == "zstd"


def test_small_periods_get_all_their_files(spark, scratch):
    rows = [(i, 2020, month) for month, count in ((1, 3), (2, 5), (3, 6), (4, 9), (5, 400)) for i in range(count)]
    path = f"{scratch}/layer"
    lake.replace_partitions(spark.createDataFrame(rows, "a int, year int, month int"), path, [(2020, m) for m in range(1, 7)], files_per_period=5)
    assert {r.month: (r.rows, min(r.files, 5)) for r in lake.period_files(spark, path).collect() if r.month > 1} == {
        2: (5, 5), 3: (6, 5), 4: (9, 5), 5: (400, 5)}
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("a", "year", "month").collect()) == sorted(rows)
