"""The source tables a job starts from: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.feeds import FeedSpec

YELLOW_TRIPS = "yellow_trips"
GREEN_TRIPS = "green_trips"
TAXI_ZONES = "taxi_zones"
LANDED_FILES = "landed_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def feed_table_name(feed: FeedSpec) -> str:
    """Table holding a feed's landed rows, each row stamped with its file period."""
    return f"{feed.name}_trips"


def read_feed(spark: SparkSession, folder: str, feed: FeedSpec) -> DataFrame:
    """A feed's landed rows, values as sent, with year and month of their file."""
    return read_table(spark, folder, feed_table_name(feed))


def read_corrections(spark: SparkSession, folder: str, feed: FeedSpec) -> DataFrame:
    """Rows sent after a feed's monthly files, with year and month of the file they belong to."""
    return read_table(spark, folder, f"{feed.name}_corrections")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TAXI_ZONES)


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED_FILES)
