"""Reading corpus tables, and joins whose broadcast depends on a counted size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a key table (a few hundred bytes each at most) that may be broadcast.
BROADCAST_ROWS = 200_000
#: Single hashes or places (8 to 24 bytes each) that may be broadcast.
BROADCAST_KEYS = 1_000_000
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of a corpus, whatever else it carries; null text reads as empty."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows.

    A larger one is returned as it is, and its join shuffles. Pass a stored or
    cheap table: the count runs at once and stops at the limit.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def fold(modulus: int):
    """Stable fold of a document: CRC-32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    The shuffle files that led to it are removed then: nothing reads them again,
    and the steps of a long job would otherwise fill the executors' disks.
    """
    from farebox.session import checkpoint_root

    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        # A query follows the setting that holds when it is made.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(_CLEANUP, before)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
