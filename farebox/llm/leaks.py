"""Find benchmark items inside corpus documents, to keep test data out of training.

Few shingles of a long document belong to a short item it contains, so the
documents' own minima say nothing about the item. The search is therefore one
of containment: each item is represented by its MinHash values, the shingles
that are smallest under ``SLOTS`` hash functions, and each of them lies in the
document with a probability equal to the contained share of the item. With 16
values and a share of 0.8, all but one miss with a chance of one in a billion.
Long documents meet a value by chance more often, so documents are
partitioned by size and the longer ones must hold two values. Pairs found this
way are then verified by the exact share of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.shingles import shingle_hashes
from farebox.llm.tables import small, stored, table, texts

SHINGLE_WORDS = 5
CONTAINED = 0.8
SLOTS = 16
#: Documents of more shingles than this must hold two of an item's values.
LONG = 4096
#: Columns that tell documents apart.
KEY = ["__id", "__unnamed"]


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that punctuation and layout do not hide a copy."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")


def benchmark_shingles(benchmark: DataFrame) -> DataFrame:
    """Distinct shingles ``s`` of each item and their number ``m``; items without words are left out.

    ``item`` tells texts apart that share an ``item_id`` or have none.
    """
    items = benchmark.select(F.col("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    made = (items.withColumn("words", words(F.col("text"))).where("words[0] <> ''")
            .select("item_id", F.xxhash64("item_id", "text").alias("item"),
                    F.array_distinct(shingle_hashes(F.col("words"), SHINGLE_WORDS)).alias("all")))
    return made.select("item_id", "item", F.size("all").alias("m"), F.explode("all").alias("s")).distinct()


def document_key() -> list[Column]:
    """``__id`` and ``__unnamed`` of a document: its doc_id, or the hash of its text if it has none."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text)).alias("__id"),
            F.col("doc_id").cast("bigint").isNull().alias("__unnamed")]


def find_leaks(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every document that holds an item.

    ``containment`` is the share of the item's five-word shingles found in the
    document, at least ``contained``. An item of fewer than five words only
    matches a document that consists of just these words. Null texts hold
    nothing. Rows that repeat a doc_id count as one document; those without one
    are searched text by text and found with a null ``doc_id``. Texts that share an ``item_id`` are searched
    one by one and give the largest share; a null ``item_id`` is found as null.
    """
    return keyed_leaks(docs, benchmark, contained).select(
        F.when(~F.col("__unnamed"), F.col("__id")).alias("doc_id"), "item_id", "containment")


def keyed_leaks(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """The rows of ``find_leaks`` with the document's key in place of its doc_id."""
    items = stored(benchmark_shingles(benchmark))
    slots = F.explode(F.sequence(F.lit(1), F.lit(SLOTS))).alias("slot")
    values = (items.select("item", "s", "m", slots).groupBy("item", "slot")
              .agg(F.min_by("s", F.xxhash64("s", "slot")).alias("s"), F.first("m").alias("m"))
              .groupBy("item", "s").agg(F.first("m").alias("m")))
    shingled = (texts(docs).select(*document_key(), shingle_hashes(words(F.col("text")), SHINGLE_WORDS).alias("all"))
                .select(*KEY, F.size("all").alias("n"), F.explode("all").alias("s")))
    pairs = stored(
        shingled.join(small(stored(values)), "s").groupBy(*KEY, "item")
        .agg(F.count_distinct("s").alias("hits"), F.max("n").alias("n"), F.first("m").alias("m"))
        .where((F.col("hits") >= 2) | (F.col("n") <= LONG) | (F.col("m") <= 2)).select(*KEY, "item"))
    # Only documents of some pair are read again, and their shingles meet only these pairs' items.
    held = (texts(docs).select(*document_key(), "text").join(small(pairs.select(*KEY).distinct()), KEY, "left_semi")
            .select(*KEY, F.explode(F.array_distinct(
                shingle_hashes(words(F.col("text")), SHINGLE_WORDS))).alias("s")))
    return (held.join(small(items), "s").join(small(pairs), [*KEY, "item"], "left_semi")
            .groupBy(*KEY, "item_id", "item").agg((F.count_distinct("s") / F.first("m")).alias("containment"))
            .where(F.col("containment") >= contained)
            .groupBy(*KEY, "item_id").agg(F.max("containment").alias("containment")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their own columns."""
    found = stored(keyed_leaks(docs, benchmark).select(*KEY).distinct())
    return docs.select("*", *document_key()).join(small(found), KEY, "left_anti").select(docs.columns)


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of ``documents`` that contain an item of ``benchmark``."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
