"""Row-level steps of the lake as jobs over a folder of source tables.

Each job reads what it needs from ``tables_dir`` and returns a lazy
DataFrame; nothing is written. They expose one step of the layer plans at a
time, for inspection and for reuse in notebooks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.feeds import GREEN, YELLOW
from farebox.operators import cleaning, enrich, harmonize as H, reports
from farebox.operators.conform import conform_feed
from farebox.plans.layers import (
    source_curated,
    source_raw,
    source_refined,
    source_trusted,
)
from farebox.sources.tables import read_feed, read_zones


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green rows as landed, cast to the green contract; file column order kept."""
    return conform_feed(read_feed(spark, tables_dir, GREEN), GREEN)


def harmonize_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow rows under the common trip columns."""
    return H.harmonize(source_raw(spark, tables_dir, YELLOW), YELLOW)


def harmonize_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw green rows under the common trip columns."""
    return H.harmonize(source_raw(spark, tables_dir, GREEN), GREEN)


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both harmonized feeds stacked by column name."""
    return cleaning.union_feeds(harmonize_yellow(spark, tables_dir), harmonize_green(spark, tables_dir))


def filter_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of both feeds passing the distance, passenger and time-order rules."""
    return cleaning.filter_valid(union_feeds(spark, tables_dir))


def filter_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of both feeds with pickup and drop-off inside 2018-2022."""
    return cleaning.filter_window(union_feeds(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str,
                    columns: Iterable[str] | None = None) -> DataFrame:
    """Raw yellow rows with no missing value in the chosen columns (all by default)."""
    return cleaning.drop_incomplete(source_raw(spark, tables_dir, YELLOW), columns)


def filter_source(spark: SparkSession, tables_dir: str,
                  sources: Iterable[str] | None = ("green",)) -> DataFrame:
    """Refined trips of the chosen feeds (green by default here)."""
    return cleaning.filter_source(source_refined(spark, tables_dir), sources)


def dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct trip record within a feed and file period."""
    return cleaning.dedup_trips(union_feeds(spark, tables_dir))


def union_years(spark: SparkSession, tables_dir: str,
                years: Iterable[int] = (2018, 2020)) -> DataFrame:
    """Curated trips of the chosen file-period years, period columns kept.

    The year filter is on a grouping column of the de-duplication, so
    Catalyst pushes it below the shuffle and into the scans.
    """
    return source_curated(spark, tables_dir).where(F.col("year").isin(list(years)))


def enrich_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds with the pickup zone's coordinates."""
    return enrich.enrich_pickup(union_feeds(spark, tables_dir), read_zones(spark, tables_dir))


def enrich_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds with pickup coordinates and the drop-off zone's coordinates and names."""
    zones = enrich.clean_zones(read_zones(spark, tables_dir))
    picked = enrich.enrich_pickup(union_feeds(spark, tables_dir), zones, lookup_is_clean=True)
    return enrich.enrich_dropoff(picked, zones, lookup_is_clean=True)


def clean_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with one row per location_id."""
    return enrich.clean_zones(read_zones(spark, tables_dir))


def enrich_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted trips joined to every lookup copy of their zone ids (multiplied rows)."""
    trusted = cleaning.union_feeds(source_trusted(spark, tables_dir, YELLOW),
                                   source_trusted(spark, tables_dir, GREEN))
    return enrich.enrich(trusted, read_zones(spark, tables_dir), on_duplicate="keep")


def lookup_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids with more than one lookup row."""
    return enrich.lookup_duplicates(read_zones(spark, tables_dir))


def zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips per feed, role and zone id where the id is not in the lookup."""
    return enrich.zone_coverage(union_feeds(spark, tables_dir), read_zones(spark, tables_dir))


def label_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip of both feeds with the report labels."""
    return reports.label_trips(union_feeds(spark, tables_dir))
