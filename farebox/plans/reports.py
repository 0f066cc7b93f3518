"""Dashboard report jobs over a folder of source tables.

Each job builds the refined trips as one lazy plan from the source tables
(no intermediate layer is written) and aggregates it. Pass ``sources`` to
apply the dashboard's feed filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import reports as R
from farebox.plans.layers import source_refined
from farebox.sources.tables import read_zones


def monthly_distance(spark: SparkSession, tables_dir: str,
                     sources: Iterable[str] | None = None) -> DataFrame:
    """Mean and sample standard deviation of trip distance per pickup month."""
    return R.monthly_distance(source_refined(spark, tables_dir), sources)


def monthly_trips(spark: SparkSession, tables_dir: str,
                  sources: Iterable[str] | None = None) -> DataFrame:
    """Trips per feed and pickup month."""
    return R.monthly_trips(source_refined(spark, tables_dir), sources)


def monthly_payments(spark: SparkSession, tables_dir: str,
                     sources: Iterable[str] | None = None) -> DataFrame:
    """Card and cash trips per pickup month."""
    return R.monthly_payments(source_refined(spark, tables_dir), sources)


def monthly_dayparts(spark: SparkSession, tables_dir: str,
                     sources: Iterable[str] | None = None) -> DataFrame:
    """Trips per pickup month and part of the day."""
    return R.monthly_dayparts(source_refined(spark, tables_dir), sources)


def dropoff_density(spark: SparkSession, tables_dir: str,
                    sources: Iterable[str] | None = None) -> DataFrame:
    """Trips per drop-off point for trips with both ends' coordinates known."""
    return R.dropoff_density(source_refined(spark, tables_dir), sources)


def monthly_amount(spark: SparkSession, tables_dir: str,
                   sources: Iterable[str] | None = None) -> DataFrame:
    """Mean total amount per feed and pickup month."""
    return R.monthly_amount(source_refined(spark, tables_dir), sources)


def zone_trip_matrix(spark: SparkSession, tables_dir: str,
                     sources: Iterable[str] | None = None) -> DataFrame:
    """Trips between boroughs per pickup month."""
    return R.zone_trip_matrix(source_refined(spark, tables_dir), read_zones(spark, tables_dir), sources)
