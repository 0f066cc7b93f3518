"""Layer builders: raw, trusted, refined and curated trips.

Two kinds of functions live here. The ``*_rows`` functions are lazy
DataFrame plans with no I/O of their own; a whole chain of them (scan,
conform, harmonize, filter, union, two broadcast joins) is one Spark plan
that Catalyst prunes and pushes filters through. The ``build_*`` jobs take
the folder of source tables, write their layer under a lake root and return
the layer read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.feeds import GREEN, YELLOW, FeedSpec
from farebox.functions.predicates import WINDOW_HI, WINDOW_LO
from farebox.operators.cleaning import (
    dedup_trips,
    filter_valid,
    filter_window,
    month_range,
    period_range_filter,
    union_feeds,
)
from farebox.operators.conform import conform_feed
from farebox.operators.enrich import enrich
from farebox.operators.harmonize import harmonize
from farebox.operators.reconcile import rejected_trips
from farebox.session import run_folder
from farebox.sources import lake
from farebox.sources.tables import read_feed, read_zones

# File periods the lake loads by default: 2018-01 to 2022-12.
FIRST_PERIOD = (2018, 1)
LAST_PERIOD = (2022, 12)
DEFAULT_PERIODS = tuple(month_range(FIRST_PERIOD, LAST_PERIOD))

# Files per period and codec of the curated layer.
CURATED_FILES_PER_PERIOD = 5
CURATED_CODEC = "snappy"


def lake_root_for(spark: SparkSession, lake_root: str | None) -> str:
    """The given lake root, or a new folder under the shared checkpoint root."""
    return lake_root or run_folder(spark, "lake")


# ---------------------------------------------------------------- row plans

def raw_rows(landed: DataFrame, feed: FeedSpec,
             first: tuple[int, int] = FIRST_PERIOD, last: tuple[int, int] = LAST_PERIOD) -> DataFrame:
    """Landed rows of the chosen file periods, cast to the feed contract."""
    return conform_feed(period_range_filter(landed, first, last), feed)


def trusted_rows(raw: DataFrame, feed: FeedSpec, lo: dt.datetime = WINDOW_LO,
                 hi: dt.datetime = WINDOW_HI) -> DataFrame:
    """Common names and fillers, valid trips inside [lo, hi); no de-duplication."""
    return filter_window(filter_valid(harmonize(raw, feed)), lo, hi)


def refined_rows(trusted_yellow: DataFrame, trusted_green: DataFrame, zones: DataFrame,
                 on_duplicate: str = "first") -> DataFrame:
    """Both feeds by name, with pickup and drop-off zone coordinates."""
    return enrich(union_feeds(trusted_yellow, trusted_green), zones, on_duplicate)


def curated_rows(raw_yellow: DataFrame, raw_green: DataFrame) -> DataFrame:
    """Both raw feeds harmonized, valid, one row per distinct record and period.

    The validity filter is row-wise, so applying it before the distinct
    gives the same rows as after it and shrinks the shuffle.
    """
    both = union_feeds(harmonize(raw_yellow, YELLOW), harmonize(raw_green, GREEN))
    return dedup_trips(filter_valid(both))


def rejected_rows(raw_yellow: DataFrame, raw_green: DataFrame) -> DataFrame:
    """Rows of both raw feeds that their trusted tables leave out, with the rules they break."""
    return rejected_trips(union_feeds(harmonize(raw_yellow, YELLOW), harmonize(raw_green, GREEN)))


def source_raw(spark: SparkSession, tables_dir: str, feed: FeedSpec) -> DataFrame:
    return raw_rows(read_feed(spark, tables_dir, feed), feed)


def source_trusted(spark: SparkSession, tables_dir: str, feed: FeedSpec) -> DataFrame:
    return trusted_rows(source_raw(spark, tables_dir, feed), feed)


def source_refined(spark: SparkSession, tables_dir: str, on_duplicate: str = "first") -> DataFrame:
    return refined_rows(source_trusted(spark, tables_dir, YELLOW),
                        source_trusted(spark, tables_dir, GREEN),
                        read_zones(spark, tables_dir), on_duplicate)


def source_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated_rows(source_raw(spark, tables_dir, YELLOW), source_raw(spark, tables_dir, GREEN))


# ------------------------------------------------------------ layer writers

def load_raw(landed: DataFrame, feed: FeedSpec, root: str,
             periods: Iterable[tuple[int, int]] | None = None) -> str:
    """Conform landed rows and replace their periods in ``raw/<feed>``.

    Without ``periods``, those of 2018-01 to 2022-12 that have rows are
    rewritten. A period that is named and has no rows is emptied; all others
    stay, so rerunning never appends copies and never removes other months.
    """
    path = lake.layer_path(root, "raw", feed.name)
    if periods is None:
        lake.replace_partitions(raw_rows(landed, feed), path)
    else:
        periods = sorted(periods)
        rows = raw_rows(landed, feed, periods[0], periods[-1])
        lake.replace_partitions(rows.where(_in_periods(periods)), path, periods)
    return path


def _in_periods(periods):
    keys = sorted({y * 100 + m for y, m in periods})
    return (F.col("year") * 100 + F.col("month")).isin(keys)


def _write_periods(rows: Callable[..., DataFrame], inputs: list[DataFrame], root: str, layer: str, entity: str,
                   periods: Iterable[tuple[int, int]] | None) -> str:
    """Write ``rows(*inputs)`` by period: the whole layer, or only the named periods of it."""
    if periods is None:
        return lake.write_layer(rows(*inputs), root, layer, entity, partition_by=lake.PERIOD)
    periods = list(periods)
    path = lake.layer_path(root, layer, entity)
    lake.replace_partitions(rows(*(df.where(_in_periods(periods)) for df in inputs)), path, periods)
    return path


def write_trusted(raw: DataFrame, feed: FeedSpec, root: str,
                  periods: Iterable[tuple[int, int]] | None = None) -> str:
    """Trusted table of one feed, partitioned by file period; with ``periods``, only these are rewritten."""
    return _write_periods(lambda df: trusted_rows(df, feed), [raw], root, "trusted", feed.name, periods)


def write_refined(trusted_yellow: DataFrame, trusted_green: DataFrame, zones: DataFrame, root: str,
                  on_duplicate: str = "first", periods: Iterable[tuple[int, int]] | None = None) -> str:
    """Refined table, partitioned by file period; with ``periods``, only these are rewritten."""
    return _write_periods(lambda y, g: refined_rows(y, g, zones, on_duplicate), [trusted_yellow, trusted_green],
                          root, "refined", "trip_data", periods)


def write_quarantine(raw_yellow: DataFrame, raw_green: DataFrame, root: str,
                     periods: Iterable[tuple[int, int]] | None = None) -> str:
    """Rejected trips, partitioned by file period; with ``periods``, only these are rewritten."""
    return _write_periods(rejected_rows, [raw_yellow, raw_green], root, "quarantine", "trip_data", periods)


def write_curated(raw_yellow: DataFrame, raw_green: DataFrame, root: str,
                  periods: tuple[tuple[int, int], ...] = DEFAULT_PERIODS,
                  files_per_period: int | str = CURATED_FILES_PER_PERIOD,
                  codec: str = CURATED_CODEC) -> str:
    """Curated layer: replaces only the processed periods, at most n files each.

    Five files per period suits monthly files of a few gigabytes; pass
    ``files_per_period="auto"`` to size the count from the input instead.
    """
    path = lake.layer_path(root, "curated", "trip_data")
    rows = curated_rows(raw_yellow.where(_in_periods(periods)), raw_green.where(_in_periods(periods)))
    lake.replace_partitions(rows, path, periods, files_per_period=files_per_period, compression=codec)
    return path


# ------------------------------------------------------- jobs over a folder

def build_raw(spark: SparkSession, tables_dir: str, feed: FeedSpec,
              lake_root: str | None = None) -> DataFrame:
    root = lake_root_for(spark, lake_root)
    return lake.scan_layer(spark, load_raw(read_feed(spark, tables_dir, feed), feed, root))


def build_raw_yellow(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Yellow files of 2018-01 to 2022-12 cast to the contract in ``raw/yellow``."""
    return build_raw(spark, tables_dir, YELLOW, lake_root)


def build_raw_green(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Green files of 2018-01 to 2022-12 cast to the contract in ``raw/green``."""
    return build_raw(spark, tables_dir, GREEN, lake_root)


def build_trusted(spark: SparkSession, tables_dir: str, feed: FeedSpec,
                  lake_root: str | None = None) -> DataFrame:
    root = lake_root_for(spark, lake_root)
    return lake.scan_layer(spark, write_trusted(source_raw(spark, tables_dir, feed), feed, root))


def build_trusted_yellow(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Valid yellow trips of 2018-2022 under the common column names."""
    return build_trusted(spark, tables_dir, YELLOW, lake_root)


def build_trusted_green(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Valid green trips of 2018-2022 under the common column names."""
    return build_trusted(spark, tables_dir, GREEN, lake_root)


def build_refined(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Both trusted feeds with zone coordinates, written to ``refined/trip_data``."""
    root = lake_root_for(spark, lake_root)
    path = write_refined(source_trusted(spark, tables_dir, YELLOW), source_trusted(spark, tables_dir, GREEN),
                         read_zones(spark, tables_dir), root)
    return lake.scan_layer(spark, path).select(source_refined(spark, tables_dir).columns)


def build_curated(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Curated trips partitioned by period, five Snappy files per period."""
    root = lake_root_for(spark, lake_root)
    path = write_curated(source_raw(spark, tables_dir, YELLOW), source_raw(spark, tables_dir, GREEN), root)
    return lake.scan_layer(spark, path)


def quarantine_trips(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Raw trips that the trusted layer rejects, written to ``quarantine/trip_data`` with the rules they break."""
    root = lake_root_for(spark, lake_root)
    raw = [source_raw(spark, tables_dir, feed) for feed in (YELLOW, GREEN)]
    rows = rejected_rows(*raw)
    return spark.read.schema(rows.schema).parquet(write_quarantine(*raw, root)).select(rows.columns)
