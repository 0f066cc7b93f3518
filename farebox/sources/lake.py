"""Layered Parquet lake: ``<root>/<layer>/<entity>``, partitioned by file period."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

PERIOD = ("year", "month")

# Parquet writers name files "<part>.<codec extension>.parquet".
_CODEC_BY_EXTENSION = {"gz": "gzip", "snappy": "snappy", "zstd": "zstd", "lz4": "lz4",
                       "lz4raw": "lz4_raw", "brotli": "brotli"}


def layer_path(root: str, layer: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{entity}"


def write_layer(df: DataFrame, root: str, layer: str, entity: str, mode: str = "overwrite",
                partition_by: Iterable[str] | None = None,
                compression: str | None = None) -> str:
    """Write ``df`` as Parquet under ``<root>/<layer>/<entity>``; returns the path.

    ``overwrite`` (the default) leaves only the rows just written, in every
    partition; ``append`` adds files beside the existing ones.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    path = layer_path(root, layer, entity)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return path


def scan_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer table; partition folders come back as typed columns.

    Hidden files and marker files (names starting with ``.`` or ``_``) are
    not data and are skipped by the reader.
    """
    return spark.read.parquet(path)


def scan_periods(spark: SparkSession, path: str, year: int | None = None,
                 month: int | None = None) -> DataFrame:
    """One month, one year or all periods of a partitioned layer.

    The period is a filter on partition columns, so only the matching
    folders are listed and read; year and month stay in the result.
    """
    if month is not None and year is None:
        raise ValueError("a month needs a year")
    df = spark.read.parquet(path)
    if year is not None:
        df = df.where(F.col("year") == year)
    if month is not None:
        df = df.where(F.col("month") == month)
    return df


def period_key(year="year", month="month"):
    """yyyymm as one integer, so a set of periods is one hash-set lookup."""
    return F.col(year) * 100 + F.col(month)


def _period_condition(periods: list[tuple[int, int]]):
    return period_key().isin(sorted({y * 100 + m for y, m in periods}))


def sized(df: DataFrame, files_per_period: int, periods: list[tuple[int, int]], by_rank: bool = False) -> DataFrame:
    """Spread each of ``periods`` over ``files_per_period`` write tasks of its own.

    Rows go to one of n buckets by a hash of their whole content, so the
    layout is deterministic (a rerun task writes the same rows) and a hot
    period is still split over n tasks. Each bucket is a shuffle partition
    named by number, so no two share a task and a period has n files unless a
    bucket gets no row. Identical rows share a bucket, so write de-duplicated
    rows this way (as the curated layer does): a record repeated a billion
    times would otherwise land in one task. ``by_rank`` deals the rows out in turn
    instead, so that no file stays empty; it sorts a period in one task and suits
    periods of few rows.
    """
    months = [y * 12 + m for y, m in periods]
    first = min(months)
    content = F.xxhash64(*[F.col(c) for c in df.columns])
    place = F.row_number().over(Window.partitionBy(*PERIOD).orderBy(content)) if by_rank else content
    salt = F.pmod(place, F.lit(files_per_period))
    bucket = (F.col("year") * 12 + F.col("month") - first) * files_per_period + salt
    partitions = (max(months) - first + 1) * files_per_period
    return df.withColumn("_bucket", bucket.cast("int")).repartitionById(partitions, "_bucket").drop("_bucket")


def short_periods(spark: SparkSession, path: str, periods: list[tuple[int, int]], files: int) -> list[tuple[int, int]]:
    """Those of ``periods`` that have fewer than ``files`` files though they have as many rows.

    Rows dealt out by hash leave a file empty only where there are few of them. The
    counts come from the files' own statistics.
    """
    held = spark.read.parquet(path).where(_period_condition(periods)).groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_metadata.file_name").alias("files"))
    return sorted((r["year"], r["month"]) for r in held.where((F.col("files") < files) & (F.col("rows") >= files)).collect())


# Target size of one written file when the file count is derived from the input.
TARGET_FILE_BYTES = 512 * 1024 * 1024


def input_bytes(df: DataFrame, periods: Iterable[tuple[int, int]] | None = None) -> int:
    """Total size of the files ``df`` reads; of a partitioned layer, only those of ``periods`` if given.

    Sizes come from one listing of each folder, not from a request for each file.
    """
    from urllib.parse import unquote

    wanted = None if periods is None else {(int(y), int(m)) for y, m in periods}
    folders: dict[str, set[str]] = {}
    for f in df.inputFiles():
        period = re.search(r"/year=(\d+)/month=(\d+)/", f)
        if wanted is None or period is None or (int(period[1]), int(period[2])) in wanted:
            folder, name = unquote(f).rsplit("/", 1)
            folders.setdefault(folder, set()).add(name)
    jvm, total = df.sparkSession._jvm, 0
    conf = df.sparkSession._jsc.hadoopConfiguration()
    for folder, names in folders.items():
        path = jvm.org.apache.hadoop.fs.Path(folder)
        for status in path.getFileSystem(conf).listStatus(path):
            if status.getPath().getName() in names:
                total += status.getLen()
    return total


def files_for(df: DataFrame, periods: Iterable[tuple[int, int]], target_file_bytes: int = TARGET_FILE_BYTES,
              minimum: int = 1) -> int:
    """Files per period so that an average period's files are about ``target_file_bytes``."""
    periods = list(periods)
    per_period = input_bytes(df, periods) / max(1, len(periods))
    return max(minimum, -(-int(per_period) // target_file_bytes))


def replace_partitions(df: DataFrame, path: str, periods: Iterable[tuple[int, int]] | None = None,
                       files_per_period: int | str | None = None,
                       compression: str | None = None) -> list[tuple[int, int]]:
    """Rewrite the listed (year, month) periods of a layer and leave all others.

    Without a list, the periods that ``df`` has rows of are replaced and no
    period is emptied.

    Rows of the listed periods replace those periods (dynamic partition
    overwrite). A listed period that receives no rows is emptied, since a
    dynamic overwrite alone would leave its old files. Which periods got
    rows is observed during the write itself, so the input is read once.
    Rows outside the listed periods are not written and raise afterwards.
    Returns the listed periods that were emptied. Repeating the same call
    changes nothing. ``files_per_period`` bounds the files each period gets;
    ``"auto"`` derives it from the size of the files the input reads, for
    inputs too large for a fixed small count.
    """
    if periods is None:
        if files_per_period:
            raise ValueError("name the periods to write them in a given number of files")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD)
        (writer.option("compression", compression) if compression else writer).parquet(path)
        return []
    listed = sorted(set((int(y), int(m)) for y, m in periods))
    in_list = _period_condition(listed)
    obs = Observation("written_periods")
    observed = df.observe(
        obs,
        F.collect_set(F.when(in_list, F.struct("year", "month"))).alias("periods"),
        F.count_if(~in_list | F.col("year").isNull() | F.col("month").isNull()).alias("outside"),
    )
    out = observed.where(in_list)
    if files_per_period == "auto":
        files_per_period = files_for(df, listed)

    def write(rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD)
        (writer.option("compression", compression) if compression else writer).parquet(path)

    write(sized(out, files_per_period, listed) if files_per_period else out)
    short = short_periods(df.sparkSession, path, listed, files_per_period) if files_per_period else []
    if short:
        write(sized(df.where(_period_condition(short)), files_per_period, short, by_rank=True))
    metrics = obs.get
    written = {(int(r["year"]), int(r["month"])) for r in (metrics.get("periods") or [])}
    emptied = [p for p in listed if p not in written]
    if emptied:
        data_schema = df.drop(*PERIOD).schema
        empty = df.sparkSession.createDataFrame([], data_schema)
        for y, m in emptied:
            ew = empty.write.mode("overwrite")
            if compression:
                ew = ew.option("compression", compression)
            ew.parquet(f"{path.rstrip('/')}/year={y}/month={m}")
    outside = metrics.get("outside") or 0
    if outside:
        raise ValueError(f"{outside} rows lie outside the listed periods and were not written")
    return emptied


def period_files(spark: SparkSession, path: str) -> DataFrame:
    """Per period of a layer: rows, Parquet data files holding them and their codec."""
    df = spark.read.parquet(path).select("year", "month", F.col("_metadata.file_name").alias("f"))
    ext = F.regexp_extract(F.col("f"), r"\.([A-Za-z0-9_]+)\.parquet$", 1)
    codec_map = F.create_map(*[x for kv in _CODEC_BY_EXTENSION.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    codec = F.coalesce(codec_map[ext], F.when(ext == "", F.lit("uncompressed")).otherwise(ext))
    return (df.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("f").cast("int").alias("files"),
                 F.min(codec).alias("codec"))
            .orderBy("year", "month"))
