"""Jobs over both feeds' trips that plan fleets and find what is unusual in the data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.feeds import GREEN, YELLOW
from farebox.operators import demand, drift, network, resent, settlement
from farebox.operators.cleaning import union_feeds
from farebox.operators.harmonize import harmonize
from farebox.plans.corrections import corrected_feed
from farebox.plans.layers import lake_root_for, source_curated, source_raw
from farebox.sources import lake
from farebox.sources.clustered import file_ranges, write_clustered


def _all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of both feeds and their corrections under the common names, as sent."""
    return union_feeds(*(harmonize(corrected_feed(spark, tables_dir, f), f) for f in (YELLOW, GREEN)))


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated trips under way at once, per pickup zone and quarter hour."""
    return demand.trips_under_way(source_curated(spark, tables_dir))


def demand_surges(spark: SparkSession, tables_dir: str, factor: int = 3, least: int = 2) -> DataFrame:
    """Stretches of hours with far more pickups in a zone than usual."""
    return demand.demand_surges(source_curated(spark, tables_dir), factor, least)


def forecast_demand(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2022, 12, 1), days: int = 31) -> DataFrame:
    """Trips per pickup zone and day, as they were and as earlier trips let expect."""
    return demand.forecast_demand(source_curated(spark, tables_dir), first_day, days)


def zone_importance(spark: SparkSession, tables_dir: str, follow: float = 0.85) -> DataFrame:
    """How much of its time a cab that keeps taking trips spends in each zone."""
    return network.zone_importance(source_curated(spark, tables_dir), follow)


def monthly_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's distances and fares moved from the month before."""
    return drift.monthly_drift(union_feeds(*(harmonize(source_raw(spark, tables_dir, f), f) for f in (YELLOW, GREEN))))


def resent_trips(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    """Pairs of rows, corrections included, that are one trip sent again with other times."""
    return resent.resent_trips(_all_rows(spark, tables_dir), seconds)


def settle_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was finally paid for each trip, refunds in later files and corrections included."""
    return settlement.settle_refunds(_all_rows(spark, tables_dir))


def cluster_trips(spark: SparkSession, tables_dir: str, files: int = 64, lake_root: str | None = None) -> DataFrame:
    """Store the curated trips by zone and time beside the curated layer; what each file spans."""
    path = lake.layer_path(lake_root_for(spark, lake_root), "clustered", "trip_data")
    write_clustered(source_curated(spark, tables_dir), path, files)
    return file_ranges(spark, path)
