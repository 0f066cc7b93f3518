"""SimHash near-duplicates: fingerprints of word shingles, linked by Hamming distance.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles. Two fingerprints link when few bits differ. The links
are found by walking a binary trie of the fingerprints against itself: a pair of
nodes carries the number of bits in which their paths differ and is dropped
once that exceeds the budget.

To spread the walk over tasks, the 64 bits are cut into one block more than the
budget. Linked fingerprints agree in at least one whole block, so there is one
trie for each block, with that block's bits first, and its subtries below
those bits are walked apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import components, forest
from farebox.llm.tables import stored, table, texts
from farebox.session import ship_package

BITS = 64
#: Node pairs that are extended at once; more wait on a stack.
FRONTIER = 1 << 20


def shingle_hashes(text: str, words: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included; of the whole text if it has fewer."""
    parts = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII space separates
    if not parts:
        return np.zeros(0, np.uint64)
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    if len(parts) <= words:
        return np.array([digest(joined, seed)], np.uint64)
    ends = np.cumsum([len(p) + 1 for p in parts]).tolist()
    starts = [0, *ends]
    return np.array([digest(joined[s:e - 1], seed) for s, e in zip(starts, ends[words - 1:])], np.uint64)


def fingerprint(text: str, words: int) -> int:
    """The majority of each bit over the shingle hashes; zero without words."""
    hashes = shingle_hashes(text, words)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = np.ascontiguousarray(hashes[i:i + (1 << 14)].astype("<u8")).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def trie_links(keys: np.ndarray, shared: int, budget: int):
    """Links between the sorted, distinct 64-bit ``keys`` that agree in their first ``shared`` bits.

    Yields arrays (i, j) of positions whose keys differ in at most ``budget``
    bits. A node is a range of positions with equal leading bits.
    """
    heads = np.flatnonzero(np.r_[True, (keys[1:] ^ keys[:-1]) >> np.uint64(BITS - shared) != 0])
    ends = np.r_[heads[1:], len(keys)]
    many = ends - heads > 1
    heads, ends = heads[many], ends[many]
    stack = [(shared, heads, ends, heads, ends, np.zeros(len(heads), np.int8))]

    def split(low, high, bit):
        """Where in each node the next bit turns from 0 to 1."""
        prefix = keys[low] >> np.uint64(bit) | np.uint64(1)
        return np.clip(np.searchsorted(keys, prefix << np.uint64(bit)), low, high)

    while stack:
        depth, a0, a1, b0, b1, differ = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(depth, *(x[half:] for x in (a0, a1, b0, b1, differ))),
                      (depth, *(x[:half] for x in (a0, a1, b0, b1, differ)))]
            continue
        if depth == BITS:
            yield a0, b0
            continue
        if not len(a0):
            continue
        am, bm, same = split(a0, a1, BITS - 1 - depth), split(b0, b1, BITS - 1 - depth), a0 == b0
        parts = [(a0, am, b0, bm, differ, ~same | (am - a0 > 1)), (am, a1, bm, b1, differ, ~same | (a1 - am > 1)),
                 (a0, am, bm, b1, differ + 1, np.ones(len(a0), bool)), (am, a1, b0, bm, differ + 1, ~same)]
        kept = []
        for *columns, wanted in parts:
            x0, x1, y0, y1, d = columns
            at = wanted & (x0 < x1) & (y0 < y1) & (d <= budget)
            kept.append([c[at] for c in columns])
        stack.append((depth + 1, *(np.concatenate(c) for c in zip(*kept))))


def link_fingerprints(prints: DataFrame, budget: int) -> DataFrame:
    """``node`` and ``root`` for the fingerprints (``fp``, distinct longs) that link to another.

    A task sends on at most one edge for each fingerprint it holds: the links
    that it finds are merged as they come, so a dense group is never written
    out pair by pair.
    """
    ship_package(prints.sparkSession)
    edges_of = [round(i * BITS / (budget + 1)) for i in range(budget + 2)]
    blocks = F.array(*(F.struct(F.lit(i).alias("block"),
                                (F.shiftrightunsigned("fp", BITS - edges_of[i + 1])
                                 .bitwiseAND(F.lit((1 << edges_of[i + 1] - edges_of[i]) - 1))).alias("head"))
                       for i in range(budget + 1)))

    def walk(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        held = pd.concat(frames)
        for block, rows in held.groupby("block"):
            turn = edges_of[block]
            fp = np.unique(rows.fp.to_numpy().astype(np.uint64))
            keys = fp if not turn else fp << np.uint64(turn) | fp >> np.uint64(BITS - turn)
            keys.sort()
            root = np.arange(len(keys))
            for a, b in trie_links(keys, edges_of[block + 1] - turn, budget):
                root = forest(np.r_[np.arange(len(keys)), a], np.r_[root, b], len(keys))
            fp = keys if not turn else keys >> np.uint64(turn) | keys << np.uint64(BITS - turn)
            at = np.flatnonzero(root != np.arange(len(keys)))
            yield pd.DataFrame({"a": fp[at].astype(np.int64), "b": fp[root[at]].astype(np.int64)})

    spread = prints.select("fp", F.explode(blocks).alias("at")).select("fp", "at.*").repartition("block", "head")
    return components(spread.mapInPandas(walk, "a bigint, b bigint"))


def grouped(docs: DataFrame, words: int, budget: int) -> DataFrame:
    """``doc_id``, ``fp``, hash ``th`` of the text and ``component_id`` of every row."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def fp(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in text], np.uint64).astype(np.int64))

    marked = stored(texts(docs).select("doc_id", fp("text").alias("fp"), F.xxhash64("text").alias("th")))
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = link_fingerprints(prints, budget)
    named = (prints.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
             .withColumn("root", F.coalesce("root", "fp")))
    ids = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = named.join(ids, "root").select("fp", "root", "component_id")
    return marked.join(classes, "fp")


def near_duplicates(docs: DataFrame, words: int = 3, budget: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``budget`` differing bits; a lone document has its own. Texts without words
    (null, empty, blank) have fingerprint zero and link like any other. Rows
    with a null doc_id take part, but never name a component unless all of it
    lacks ids.
    """
    return grouped(docs, words, budget).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, words: int = 3, budget: int = 3) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with its own columns.

    It is the row with the smallest doc_id; of rows that repeat that id, the
    one with the smallest text hash. Null ids come last.
    """
    last = F.lit(2 ** 63 - 1)
    rows = grouped(docs, words, budget).withColumn("doc_id", F.coalesce("doc_id", last))
    first = rows.groupBy("root").agg(F.min("doc_id").alias("doc_id"))
    winners = (rows.join(first, ["root", "doc_id"]).groupBy("root", "doc_id").agg(F.min("th").alias("__th"))
               .select(F.col("doc_id").alias("__id"), "__th").distinct())
    keyed = docs.withColumns({"__id": F.coalesce(docs["doc_id"].cast("bigint"), last),
                              "__th": F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))})
    return keyed.join(winners, ["__id", "__th"], "left_semi").dropDuplicates(["__id", "__th"]).select(docs.columns)


def simhash_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, at most three differing bits."""
    return near_duplicates(table(spark, tables_dir, "documents"))
