"""Alerts for source files that have not landed in time, raised while the landing log grows.

The log is read as a stream. What is known of each file is kept in a small table: its
attempts up to its deadline, which lies a set time after the first attempt. Each
micro-batch adds its rows to the table of the batch before and stores the result beside it,
so a batch that is repeated after a stop starts from the same table. Rows may arrive in
any order: an earlier first attempt moves the deadline forward, never back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FILE = ("feed", "year", "month")
LOG_SCHEMA = "feed string, year int, month int, attempt int, status string, landed_at timestamp_ntz"
#: Seconds from a file's first attempt to its deadline: as long as a failed fetch waits before the next try.
LIMIT_SECONDS = 30


def attempts_in_time(log: DataFrame, seconds: int) -> DataFrame:
    """Distinct attempts up to their file's ``deadline``; later ones can never matter again."""
    first = F.min("landed_at").over(Window.partitionBy(*FILE))
    return (log.withColumn("deadline", first + F.make_dt_interval(secs=F.lit(seconds)))
            .where(F.col("landed_at") <= F.col("deadline")).distinct())


def late_files(attempts: DataFrame) -> DataFrame:
    """Files without a landing by their deadline, and the number of attempts until then."""
    return (attempts.groupBy(*FILE, "deadline")
            .agg(F.count_distinct("attempt").alias("attempts"), F.bool_or(F.col("status") == "landed").alias("landed"))
            .where(~F.coalesce("landed", F.lit(False))).select(*FILE, "deadline", "attempts"))


def watch_files(spark: SparkSession, log_root: str, path: str, checkpoint: str, seconds: int = LIMIT_SECONDS,
                processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``<path>/alerts`` current while Parquet files with rows of the landing log arrive in ``log_root``.

    It has a row for each file that has not landed by its deadline. An alert is
    ``raised`` once the log has a row later than the deadline, and stays when
    the file lands after all. ``<path>/0`` and ``<path>/1`` hold the attempts in turn.
    """
    root, columns = path.rstrip("/"), [c.split()[0] for c in LOG_SCHEMA.split(", ")]

    def update(batch: DataFrame, number: int) -> None:
        rows = batch.select(*columns, F.col("landed_at").alias("now"))
        if number > 0:
            rows = rows.unionByName(spark.read.parquet(f"{root}/{(number - 1) % 2}").select(*columns, "now"))
        # The latest time in the log so far, kept on every row.
        now = F.lit(rows.agg(F.max("now").cast("string")).first()[0]).cast("timestamp_ntz")
        attempts_in_time(rows.select(*columns), seconds).withColumn("now", now).write.mode("overwrite").parquet(f"{root}/{number % 2}")
        late = late_files(spark.read.parquet(f"{root}/{number % 2}"))
        late.withColumn("raised", F.col("deadline") < now).write.mode("overwrite").parquet(f"{root}/alerts")

    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(log_root).writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def final_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Alerts of a log that has ended: every deadline has passed."""
    return spark.read.parquet(f"{path.rstrip('/')}/alerts").drop("raised")
