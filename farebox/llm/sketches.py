"""Document fingerprints: the shingle hashes below a fixed fraction of the hash range.

The threshold is the same for every document, however long. So sketches of parts
merge into the sketch of the whole, and the share of a short document's shingles
that a long one contains can be read from the two sketches. A text of a few words
keeps a hash or two, or none, and compares coarsely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.shingles import shingle_hashes
from farebox.llm.tables import shuffle_partitions, table, texts

SHINGLE_WORDS = 5
#: One in so many shingle hashes is kept; few enough that texts of some twenty words still compare.
SCALE = 2

_THRESHOLD = -(2 ** 63) + 2 ** 64 // SCALE
_BLANK = " \t\n\x0b\x0c\r"


def sketch(text: Column) -> Column:
    """Sorted hashes that stand for a text; a text without words counts as one word without letters."""
    words = F.split(F.btrim(F.lower(text), F.lit(_BLANK)), "[\\x09-\\x0D ]+")
    return F.sort_array(F.array_distinct(F.filter(shingle_hashes(words, SHINGLE_WORDS), lambda h: h < F.lit(_THRESHOLD))))


def merged(a: Column, b: Column) -> Column:
    """The sketch of everything that two sketches stand for."""
    return F.sort_array(F.array_union(a, b))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles behind sketch ``a`` that are also behind ``b``.

    An empty sketch is contained in another empty one only.
    """
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a)).otherwise((F.size(b) == 0).cast("double"))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: its scale, then 16 hexadecimal digits for each hash."""
    return F.concat(F.lit(f"{SCALE}:"), F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


#: Ranges of ids for each shuffle partition, so that these come out about equal.
_RANGES = 8


def followed(docs: DataFrame, parts: int | None = None) -> tuple[DataFrame, Window]:
    """``docs`` (``doc_id``, ``text``) laid out so that a window sees each document's successor.

    Documents are cut into ranges of doc_id of about equal size. The first
    document of a range also goes to the range before it, that of the first
    range to the last, with ``guard`` set: successors never lie in another
    range, and no task sorts more than a range. Drop the guard rows afterwards.
    """
    parts = parts or shuffle_partitions(docs.sparkSession)
    keyed = docs.withColumn("id", F.coalesce("doc_id", F.lit(-(2 ** 63))))
    # Ids are first cut into ranges, a task for each, which then names the starts of smaller ones.
    steps = [i / _RANGES for i in range(1, _RANGES)]
    found = (keyed.select("id").repartitionByRange(parts, "id").groupBy(F.spark_partition_id())
             .agg(F.min("id"), F.percentile_approx("id", steps, 100 * _RANGES)).collect())
    starts = sorted({x for _, low, cuts in found for x in (low, *cuts)}) or [0]
    bounds = F.lit(starts)
    jumps = F.lit([2 ** k for k in reversed(range(len(starts).bit_length()))])
    # Binary search: how many ranges start at or before the id.
    upto = F.aggregate(jumps, F.lit(0), lambda n, jump: F.when(
        (n + jump <= len(starts)) & (F.get(bounds, n + jump - 1) <= F.col("id")), n + jump).otherwise(n))
    placed = keyed.withColumn("range", upto - 1)
    copies = F.array(F.struct(F.col("range").alias("bucket"), F.lit(0).alias("guard")), F.when(
        F.get(bounds, F.col("range")) == F.col("id"),
        F.struct(F.pmod(F.col("range") - 1, F.lit(len(starts))).alias("bucket"), F.lit(1).alias("guard"))))
    spread = (placed.withColumn("copy", F.explode(F.array_compact(copies)))
              .select("doc_id", "text", "id", F.xxhash64("text").alias("th"), "copy.*"))
    return spread, Window.partitionBy("bucket").orderBy("guard", "id", "th")


def sketch_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare them.

    The edit replaces the last quarter of a text (rounded down, in code points)
    by the beginning of the next document by doc_id; the last document is
    followed by the first. ``near_edited`` and ``near_next`` are the share of
    the document's shingles that its edited text and the next document hold.
    Null text counts as empty; rows without a doc_id come first; rows that
    repeat one follow each other in the order of their text hashes.
    """
    spread, order = followed(texts(docs))
    chars, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - cut), F.substring("following", F.lit(1), cut))
    made = (spread.withColumn("following", F.coalesce(F.lead("text").over(order), F.lit("")))
            .withColumn("edited", edited)
            .select("doc_id", "id", "th", "bucket", "guard", chars.cast("bigint").alias("n_chars"),
                    F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"),
                    sketch(F.col("text")).alias("own"),
                    F.when(F.col("guard") == 0, sketch(F.col("edited"))).alias("changed")))
    return (made.withColumn("next", F.lead("own").over(order)).where("guard = 0")
            .select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                    fingerprint(F.col("changed")).alias("edited_fingerprint"),
                    containment(F.col("own"), F.col("changed")).alias("near_edited"),
                    containment(F.col("own"), F.col("next")).alias("near_next")))


def document_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text of ``documents`` and of its edited text."""
    return sketch_edits(table(spark, tables_dir, "documents"))
