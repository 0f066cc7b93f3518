"""Audit how the sources of a language differ in the words they use.

Every document becomes a sparse vector of term counts. A language's vocabulary is
every term of at least ``min_documents`` of its documents, without an upper size. The
vectors are summed for each source, and the sums give each term a smoothed share of
its source's words. Two sources are compared over the whole vocabulary, but only
terms that one of them uses are looked at; the others all add the same. The vectors and
sums lie in Spark's tables, so a vocabulary may be larger than any task or the driver can hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored, table
from farebox.session import ship_package

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Shares are whole numbers in so many parts.
PARTS = 10 ** 9

#: Terms that a task counts before it hands them on, and cells of a comparison.
_HELD_TERMS = 500_000
_CELLS = 2_000_000
#: ASCII letters in lower case; other ASCII characters separate terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: how often each source uses a term, and in how many documents; a null term names the source."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted():
        for (lang, source), (uses, documents) in held.items():
            terms = list(uses)
            yield pa.record_batch([pa.array([lang] * (len(terms) + 1)), pa.array([source] * (len(terms) + 1)),
                                   pa.array([*terms, None], pa.binary()).cast(pa.string()),
                                   pa.array([*uses.values(), 0], pa.int64()),
                                   pa.array([*(documents[t] for t in terms), 0], pa.int64())],
                                  names=["lang", "source", "term", "n", "documents"])
        held.clear()

    size = 0
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            if (lang, source) not in held:
                held[lang, source] = Counter(), Counter()
            uses, documents = held[lang, source]
            terms = text.as_py().translate(_LETTERS).split()
            before = len(uses)
            uses.update(terms)
            documents.update(set(terms))
            size += len(uses) - before
            if size > _HELD_TERMS:
                yield from counted()
                size = 0
    yield from counted()


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(PARTS * (counts + 2) / total), exact for totals up to 2 ** 53."""
    out, rest = np.divmod(counts + 2, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares lie apart: their squared difference over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def compare_sources(langs: dict[str, tuple[list[str], list[int], int]], top: int) -> Callable:
    """Task: for every two sources of a language their distance over some terms, and the most typical of these.

    ``langs`` has the sources of each language, their numbers of words and the size of the vocabulary.
    """
    def compare(lang: str, terms: pa.Array, held: pa.Array, sums: np.ndarray, best: dict) -> None:
        sources, words, size = langs[lang]
        smooth = np.array(words) + 2 * size
        sizes = pc.list_value_length(held).to_numpy(zero_copy_only=False)
        flat = held.flatten()
        at = pc.index_in(flat.field("source"), pa.array(sources, pa.string())).to_numpy(zero_copy_only=False)
        counts = np.zeros((len(terms), len(sources)), np.int64)
        counts[np.repeat(np.arange(len(terms)), sizes), at] = flat.field("n").to_numpy(zero_copy_only=False)
        used, share = counts > 0, shares(counts, smooth)
        typical = shares(counts.sum(1), int(sum(words)) + 2 * size)
        unused = shares(np.zeros(len(sources), np.int64), smooth)
        number = used.sum(0)
        for i in range(len(sources)):
            rows = np.flatnonzero(used[:, i])
            apart, both = gap(share[rows, i, None], share[rows]), used[rows]
            sums[i] += apart.sum(0) + (len(terms) - number - number[i] + both.sum(0)) * gap(unused[i], unused)
            sums[:, i] += (apart * ~both).sum(0)
            more = rows[share[rows, i] > typical[rows]]
            value = gap(share[more, i], typical[more])
            if len(value) > top:
                chosen = value >= np.partition(value, -top)[-top]
                more, value = more[chosen], value[chosen]
            found = [(-v, t.encode()) for v, t in zip(value.tolist(), terms.take(pa.array(more)).to_pylist())]
            best[lang, i] = sorted(best.get((lang, i), []) + found)[:top]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        best: dict[tuple[str, int], list] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                sources = langs[lang][0]
                total = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                rows = batch.filter(pc.and_(pc.equal(batch["lang"], lang), pc.is_valid(batch["term"])))
                step = max(1, _CELLS // len(sources))
                for start in range(0, rows.num_rows, step):
                    part = rows.slice(start, step)
                    compare(lang, part["term"], part["held"], total, best)
        names = ["lang", "source", "part", "item", "value"]
        for lang, total in sums.items():
            sources = langs[lang][0]
            for i, source in enumerate(sources):
                others = [j for j in range(len(sources)) if j != i]
                terms = best.get((lang, i), [])
                yield pa.record_batch([pa.array([lang] * (len(others) + len(terms)), pa.string()),
                                       pa.array([source] * (len(others) + len(terms)), pa.string()),
                                       pa.array(["pair"] * len(others) + ["term"] * len(terms), pa.string()),
                                       pa.array([sources[j] for j in others] + [t.decode() for _, t in terms], pa.string()),
                                       pa.array([int(total[i, j]) for j in others] + [-v for v, _ in terms], pa.int64())], names=names)

    return run


def diverging_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of a language.

    Part ``pair`` has the distance to each other source of the language, farthest
    first, part ``term`` the ``top`` terms that the source uses most above the
    language's share. Terms are runs of letters and of characters beyond ASCII, with
    A to Z in lower case. Null texts, languages and sources count as empty ones; a source without
    terms is compared like any other. Repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = read.mapInArrow(count_terms, "lang string, source string, term string, n bigint, documents bigint")
    # Both groupings find their rows where this puts them.
    sums = (parts.repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    terms = stored(sums.groupBy("lang", "term").agg(F.sum("documents").alias("documents"),
                                                    F.collect_list(F.struct("source", "n")).alias("held"))
                   .where((F.col("documents") >= min_documents) | F.col("term").isNull()).drop("documents"))
    # One row for each source; the result has one for every two of them.
    words = (terms.select("lang", "term", F.explode("held").alias("of")).groupBy("lang", "of.source").agg(F.sum("of.n").alias("n"))
             .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("held")))
    sizes = terms.groupBy("lang").agg(F.count("term").alias("size"))
    langs = {r.lang: ([s.source for s in r.held], [s.n for s in r.held], r["size"]) for r in words.join(sizes, "lang").collect()}
    found = terms.mapInArrow(compare_sources(langs, top), "lang string, source string, part string, item string, value bigint")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ within each language."""
    return diverging_sources(table(spark, tables_dir, "documents"))
