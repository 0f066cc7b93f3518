"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word in five.

Lines may be one word edit apart for every five words of the shorter one. Those of
``LONG_WORDS`` or more, which may have several edits, are compared in
``edited_lines``. If one line is shorter, a single edit is allowed, and near
repeats are found by deletion neighbourhoods. Every line of ``MIN_WORDS`` to
``LONG_WORDS`` words gives one hashed key for itself without each of its words. Two
lines that differ in one replaced word share the key that leaves out that word;
a line with one word more shares the key without it with the shorter line's own.
Only the earliest line of each key is kept as a partner, so a common pattern
never yields pairs of all its lines, and the word edit distance to the
partner is checked on the texts.

Few lines have such a partner, so keys are made only for lines that share half
of their words, from the start or the end, with another line. One edit leaves
one half as it was, so no partner is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.edited_lines import LONG_WORDS, edited_lines
from farebox.llm.tables import BROADCAST_KEYS, small, stored, table, texts
from farebox.session import ship_package

#: One edit in five words keeps a similarity of 0.8; shorter lines only match exactly.
MIN_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def deletion_keys(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a line without each word in turn, then of the line itself, and the positions left out (-1)."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in line.encode("utf-8", "replace").split(b" ")], np.uint64)
    n = len(hashes)
    terms = hashes * np.cumprod(np.full(n, _BASE, np.uint64))
    upto = np.cumsum(terms)
    shorter = upto - terms + (upto[-1] - upto) * _BACK
    keys = np.r_[shorter + np.uint64(n - 1), upto[-1] + np.uint64(n)]
    keys ^= keys >> np.uint64(31)
    return keys.astype(np.int64), np.r_[np.arange(n), -1].astype(np.int32)


def one_edit(a: str, b: str) -> bool:
    """Whether two lines are at most one inserted, removed or replaced word apart."""
    x, y = a.split(" "), b.split(" ")
    if abs(len(x) - len(y)) > 1:
        return False
    same = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
    return x[same + (len(x) >= len(y)):] == y[same + (len(y) >= len(x)):]


def document_key() -> list:
    """``id`` and ``th`` tell documents apart, also those that share a doc_id or have none."""
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2 ** 63 - 1)).alias("id"),
            F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("th")]


def line_table(docs: DataFrame) -> DataFrame:
    """Every non-blank line with its document's ``id`` and text hash ``th``.

    ``at`` is its position from 0, ``h`` and ``g`` are its hashes, and ``start`` is
    the document's part of :func:`place_of`. That orders the lines of the corpus by
    doc_id, text hash and position, so that no two documents share a place; null ids come last. Half of the hash tells texts of
    one doc_id apart, and all of it those without one, which may be many.
    """
    half = F.shiftrightunsigned("th", 32)
    hashed = F.when(F.col("id") < 2 ** 63 - 1, half.cast("decimal(20,0)")).otherwise(
        half.cast("decimal(20,0)") * F.lit(2 ** 32).cast("decimal(10,0)") + F.col("th").bitwiseAND(2 ** 32 - 1))
    place = (F.col("id").cast("decimal(19,0)") * F.lit(str(2 ** 63)).cast("decimal(19,0)")
             + hashed * F.lit(2 ** 31).cast("decimal(10,0)"))
    # What belongs to a document is worked out before its lines are told apart, not for each of them.
    own = texts(docs).select(*document_key(), "text").withColumn("start", place.cast("decimal(38,0)"))
    return (own.select("id", "th", "start", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(F.trim("line") != "")
            .select("id", "th", "start", "at", "line", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g")))


def place_of() -> Column:
    """Where a row of :func:`line_table` stands in the corpus."""
    return (F.col("start") + F.col("at")).cast("decimal(38,0)")


def near_lines(docs: DataFrame, known: DataFrame) -> DataFrame:
    """First ``place`` of the lines that are one word edit from an earlier line.

    ``known`` has a row for each distinct line of ``docs``: its first ``place``, the
    ``id`` of the document there and half keys ``k0`` to ``k3``.
    """
    halves = known.where("k0 is not null").select("id", "place", F.explode(F.array("k0", "k1", "k2", "k3")).alias("k"))
    # A line's four keys differ, so a key that occurs twice belongs to two lines.
    shared = halves.groupBy("k").count().where("count > 1")
    hopeful = stored(halves.join(small(stored(shared.select("k")), BROADCAST_KEYS), "k", "left_semi")
                     .select("id", "place").distinct())
    # Only the documents that such a line comes from are taken apart again.
    hopeful = small(hopeful, BROADCAST_KEYS)
    own = texts(docs).withColumn("id", document_key()[0]).join(hopeful.select("id"), "id", "left_semi")
    held = stored(line_table(own).withColumn("place", place_of()).join(hopeful.select("place"), "place", "left_semi")
                  .groupBy("place").agg(F.first("line").alias("line")))

    def variants(batches):
        for batch in batches:
            made = [deletion_keys(x) for x in batch.line]
            if made:
                counts = [len(k) for k, _ in made]
                yield pd.DataFrame({"key": np.concatenate([k for k, _ in made]),
                                    "gap": np.concatenate([g for _, g in made]),
                                    "place": np.repeat(batch.place.to_numpy(), counts)})

    keys = held.select("place", "line").mapInPandas(variants, "key bigint, gap int, place decimal(38,0)")
    first = keys.groupBy("key", "gap").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    # The partner of a whole line is the earliest line without a word. That of a line without a word
    # is the earliest line without the same word, or the earliest whole line.
    same = Window.partitionBy("key")
    partners = stored(first.withColumns({"whole": F.min(F.expr("if(gap = -1, first, null)")).over(same),
                                         "without": F.min(F.expr("if(gap >= 0, first, null)")).over(same)})
                      .select("key", "gap", "last", F.expr("if(gap = -1, without, least(first, whole))").alias("partner"))
                      .where("partner < last").drop("last"))
    found = (keys.join(small(partners, BROADCAST_KEYS), ["key", "gap"]).where("partner < place")
             .select("place", "partner").distinct())
    b = held.select(F.col("place").alias("partner"), F.col("line").alias("other"))

    @F.pandas_udf("boolean")
    def verified(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([one_edit(p, q) for p, q in zip(x, y)], dtype=bool)

    return found.join(held, "place").join(b, "partner").where(verified("line", "other")).select("place").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``id``, ``th`` and ``gone``, the positions of the lines to remove, for each document that has any."""
    ship_package(docs.sparkSession)
    lines = line_table(docs)
    # Words are counted up to one more than LONG_WORDS, which spares reading long lines to their end.
    n = F.when(F.octet_length("head") < F.octet_length("line"), LONG_WORDS + 1).otherwise(
        F.octet_length("head") - F.octet_length(F.replace("head", F.lit(" "))) + 1)
    sized = lines.withColumn("head", F.substring_index("line", " ", LONG_WORDS + 1)).withColumn("n", n).withColumn("place", place_of())

    def half(words, side):
        head = F.floor(words / 2).cast("int")
        part = F.call_function("substring_index", "line", F.lit(" "), head if side == 0 else head - words)
        return F.when(F.col("n").between(MIN_WORDS, LONG_WORDS), F.xxhash64(words, F.lit(side), part))

    known = stored(sized.select("h", "g", "id", "place", half(F.col("n"), 0).alias("k0"), half(F.col("n"), 1).alias("k1"),
                                half(F.col("n") - 1, 0).alias("k2"), half(F.col("n") - 1, 1).alias("k3"))
                   .groupBy("h", "g").agg(F.min("place").alias("place"), F.max("place").alias("last"),
                                          *(F.min(k).alias(k) for k in ("id", "k0", "k1", "k2", "k3"))))
    again = known.where("place < last").select("h", "g", F.col("place").alias("first"))
    distinct = (sized.where(F.col("n") >= LONG_WORDS).join(small(again, BROADCAST_KEYS), ["h", "g"], "left")
                .where("first is null or place = first").select("place", "line"))
    near = stored(near_lines(docs, known).union(edited_lines(distinct, texts(docs))).distinct().withColumn("near", F.lit(True)))
    repeats = (known.join(small(near, BROADCAST_KEYS), "place", "left").where("near or place < last")
               .select("h", "g", F.col("place").alias("first"), F.coalesce("near", F.lit(False)).alias("near")))
    return (lines.drop("line").join(small(stored(repeats), BROADCAST_KEYS), ["h", "g"])
            .where(F.col("near") | (F.col("first") < place_of()))
            .groupBy("id", "th").agg(F.collect_set("at").alias("gone")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its repeated lines taken out of ``text``, and two counts more.

    ``__lines`` counts the lines before, ``__gone`` those removed. Blank lines
    and texts without repeats stay as they are; null text stays null. Rows
    that repeat a doc_id and text count as one document.
    """
    gone = stored(repeated_lines(docs)).withColumnsRenamed({"id": "__id", "th": "__th", "gone": "__at"})
    size = gone.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("__at")), F.lit(0))).first()
    # Rows of two numbers, and four bytes for each position: texts then stay where they are.
    gone = F.broadcast(gone) if size[0] + size[1] <= BROADCAST_KEYS else gone
    left = F.expr("array_join(filter(__each, (x, i) -> not array_contains(__at, i)), '\\n')")
    keyed = docs.select("*", *(c.alias(n) for c, n in zip(document_key(), ("__id", "__th"))))
    return (keyed.join(gone, ["__id", "__th"], "left")
            .withColumn("__each", F.split(F.coalesce("text", F.lit("")), "\n"))
            .withColumns({"__lines": F.size("__each"),
                          "__gone": F.coalesce(F.size("__at"), F.lit(0)),
                          "text": F.when(F.col("__at").isNull(), F.col("text")).otherwise(left)})
            .select(*docs.columns, "__lines", "__gone"))


def distinct_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, its columns kept and ``n_chars`` counted anew.

    A document that loses every line with words has nothing of its own and goes.
    """
    out = without_repeats(docs).where("__gone = 0 or trim(translate(text, '\\n', ' ')) <> ''")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("__gone") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` after line removal: ``doc_id``, ``n_lines``, ``n_removed`` and the text left."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", F.col("__lines").alias("n_lines"),
                                        F.col("__gone").alias("n_removed"), "text")
