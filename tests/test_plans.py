"""Physical plans: pushed filters, pruned columns, broadcast joins, pruned partitions."""

from __future__ import annotations

import re

from farebox.feeds import GREEN, YELLOW
from farebox.plans import layers, reports


def _explain(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_report_scans_are_pruned_and_filtered(spark, sf001):
    text = _explain(reports.monthly_distance(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas, text
    for s in schemas:
        assert len(s.split(",")) <= 6, s
        assert "fare_amount" not in s
    assert "GreaterThan(trip_distance,0.0)" in text
    assert "LessThanOrEqual(trip_distance,30.0)" in text


def test_refined_joins_are_broadcast(spark, sf001):
    text = _explain(layers.source_refined(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_union_feeds_keeps_one_scan_per_feed(spark, sf001):
    from farebox.operators.cleaning import union_feeds
    from farebox.operators.harmonize import harmonize

    df = union_feeds(harmonize(layers.source_raw(spark, sf001, YELLOW), YELLOW),
                     harmonize(layers.source_raw(spark, sf001, GREEN), GREEN))
    text = _explain(df)
    assert len(re.findall(r"\(\d+\) Scan parquet", text)) == 2
    assert "Exchange" not in text
