"""From raw documents to a training mix, one stored stage after the other.

Each stage takes the documents that the stage before it kept and returns them with
the columns of ``documents``; the last adds the number of each copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import leaks, lines, mixing, quality, simhash
from farebox.llm.tables import table
from farebox.session import run_folder


def accept_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier learned from ``labels`` accepts."""
    return quality.accepted(docs, quality.fit(docs, table(spark, tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those with nothing left go."""
    return lines.distinct_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    return leaks.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated at random so that every source weighs the same, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the cluster's shared checkpoint folder.

    A null text is judged like an empty one and goes or stays with it. Of rows that
    repeat a text the first stays, whatever their ids; rows without a ``doc_id``
    count as the last. An empty table gives an empty result.
    """
    docs = table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
