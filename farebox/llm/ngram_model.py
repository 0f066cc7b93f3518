"""A word-pair language model with interpolation weights learned on held-out counts.

The probability of a word after another mixes three estimates: the share of the
pair among the pairs of the first word, the word's share of all words, and an
equal share for every word of the vocabulary and one unknown word. How far the
pair can be trusted depends on how often its first word was seen, so there is a
set of weights for each doubling of that count. The weights come from
expectation-maximisation (deleted interpolation): one part of the training
documents is left out of the counts, and the weights are those under which the
remaining counts predict it best. The final model uses the counts of all training
documents with these weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.chunks import (
    bucket_edges, chunk_count, chunk_of, mix, pack, pack_sorted, unpack, unpack_sorted,
)
from farebox.llm.tables import fold, table, texts
from farebox.session import run_folder, ship_package

FOLDS = 5
#: Fold whose documents are scored but never counted.
HELD_OUT = 1
#: Fold of the training documents that the weights are learned on.
TUNING = 0
#: Steps of held-out probabilities for a doubling, when they are counted for the weights.
STEPS = 4
SCORED = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
_NEVER = -64 * STEPS
#: Keys have 55 bits of a hash and one that marks words; the rest is zero and costs nothing to send.
_HASH, _WORD = np.uint64((1 << 64) - (1 << 9)), np.uint64(1 << 8)
_END = np.uint64(0x5E17D)
_START = np.uint64(0x57A27)


def squeeze(counts: np.ndarray) -> bytes:
    """Counts in few bytes, so that a batch of long texts stays small."""
    return pa.compress(pack(counts), "zstd", asbytes=True)


def spread(data: bytes, size: int) -> np.ndarray:
    return unpack(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint64)


def word_keys(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words and its end, marked as words, and of each with the word before it."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII space separates
    single = np.array([*map(xxhash.xxh64_intdigest, words), _END], np.uint64)
    before = np.r_[_START, single[:-1]]
    pairs = mix(mix(before) + single)
    return single & _HASH | _WORD, pairs & _HASH


def start_key() -> np.uint64:
    """Key under which texts are counted, as the context of their first words."""
    return mix(np.array([_START], np.uint64))[0] & _HASH


def chunk_keys(table: pa.Table) -> tuple[pd.DataFrame, list, np.ndarray, np.ndarray]:
    """A chunk's documents in fixed order, their keys, and all distinct keys with each occurrence's place there."""
    docs = table.to_pandas().sort_values(["id", "text"], ignore_index=True)
    keys = [word_keys(t) for t in docs.text]
    every = np.concatenate([np.r_[start_key(), single, pairs] for single, pairs in keys])
    distinct, places = np.unique(every, return_inverse=True)
    return docs, keys, distinct, places


def count_chunk(buckets: int):
    """Task: the keys of a chunk with their training and tuning counts, for each bucket."""
    def run(table: pa.Table) -> pa.Table:
        docs, keys, distinct, places = chunk_keys(table)
        lengths = np.array([1 + 2 * len(single) for single, _ in keys])
        of = np.repeat(docs.fold.to_numpy(), lengths)
        trained = np.bincount(places[of != HELD_OUT], minlength=len(distinct)).astype(np.uint64)
        tuning = np.bincount(places[of == TUNING], minlength=len(distinct)).astype(np.uint64)
        edges = bucket_edges(distinct, buckets)
        spans = [(b, s, e) for b, (s, e) in enumerate(zip(edges, edges[1:])) if s < e]
        return pa.table({
            "bucket": pa.array([b for b, _, _ in spans], pa.int32()),
            "chunk": pa.array([int(docs.chunk[0])] * len(spans), pa.int32()),
            "keys": pa.array([pack_sorted(distinct[s:e]) for _, s, e in spans], pa.binary()),
            "trained": pa.array([squeeze(trained[s:e]) for _, s, e in spans], pa.binary()),
            "tuning": pa.array([squeeze(tuning[s:e]) for _, s, e in spans], pa.binary())})

    return run


def sum_bucket(table: pa.Table) -> pa.Table:
    """Task: corpus counts of every chunk's keys, in its order, and the bucket's totals as chunk -1."""
    rows = table.to_pydict()
    parts = [unpack_sorted(x) for x in rows["keys"]]
    distinct, places = np.unique(np.concatenate(parts), return_inverse=True)
    totals, answers = [], []
    for name in ("trained", "tuning"):
        counts = np.concatenate([spread(x, len(part)) for x, part in zip(rows[name], parts)])
        totals.append(np.bincount(places, weights=counts, minlength=len(distinct)).astype(np.uint64))
        at = np.cumsum([0, *map(len, parts)])
        answers.append([squeeze(totals[-1][places[s:e]]) for s, e in zip(at, at[1:])])
    words = distinct & _WORD > 0
    sums = np.array([f(x[words]) for x in (totals[0], totals[0] - totals[1]) for f in (np.sum, np.count_nonzero)], np.uint64)
    bucket = rows["bucket"][0]
    return pa.table({"chunk": pa.array([*rows["chunk"], -1], pa.int32()),
                     "bucket": pa.array([bucket] * (len(parts) + 1), pa.int32()),
                     "size": pa.array([*map(len, parts), 0], pa.int32()),
                     "trained": pa.array([*answers[0], sums.tobytes()], pa.binary()),
                     "tuning": pa.array([*answers[1], b""], pa.binary())})


def place_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Task: the counts behind each word of a chunk's documents; the corpus totals for chunk -1.

    ``words``, ``pairs`` and ``before`` are a document's word, pair and context
    counts; ``part`` tells training counts (0) from those without the tuning
    documents (1, only for these documents) and from totals (2).
    """
    out = {"part": [], "id": [], "fold": [], "size": [], "words": [], "pairs": [], "first": []}

    def add(*values):
        for column, value in zip(out.values(), values):
            column.append(value)

    if not docs.num_rows:
        sums = np.sum([np.frombuffer(x, np.uint64) for x in counts["trained"].to_pylist()], axis=0, dtype=np.uint64)
        add(2, None, None, 0, sums.tobytes(), b"", 0)
    else:
        held, keys, distinct, places = chunk_keys(docs)
        answers = counts.sort_by("bucket")
        trained, tuning = (np.concatenate([spread(x, n) for x, n in zip(answers[k].to_pylist(), answers["size"].to_pylist())])
                           for k in ("trained", "tuning"))
        reduced = trained - tuning
        at = 0
        for doc_id, in_fold, (single, _) in zip(held.id, held.fold, keys):
            n = len(single)
            for part, source in ((0, trained), (1, reduced))[:1 + (in_fold == TUNING)]:
                found = source[places[at:at + 1 + 2 * n]]
                add(part, int(doc_id), int(in_fold), n,
                    squeeze(found[1:n + 1]), squeeze(found[n + 1:]), int(found[0]))
            at += 1 + 2 * n
    kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64())
    return pa.table({k: pa.array(v, t) for (k, v), t in zip(out.items(), kinds)})


def estimates(size: int, words: bytes, pairs: bytes, first: int, total: int, vocabulary: int):
    """The three probabilities of each word of a text, the level of its context count, and its word counts."""
    single, both = spread(words, size).astype(float), spread(pairs, size).astype(float)
    before = np.r_[float(first), single[:-1]]
    p = np.stack([both / np.maximum(before, 1), single / max(total, 1), np.full(len(single), 1 / (vocabulary + 1))])
    return p, np.log2(before + 1).astype(np.int64), single


def learn_weights(cells: pd.DataFrame, vocabulary: int, rounds: int = 100) -> np.ndarray:
    """Weights of the three estimates for each context level, by expectation-maximisation.

    ``cells`` counts held-out words ``n`` by context ``level`` and by the steps
    of their pair and word probability. Levels without held-out words use
    those of all words together.
    """
    start = np.array([0.3, 0.6, 0.1])

    def fit(part: pd.DataFrame) -> np.ndarray:
        p = np.stack([np.where(part[k] > _NEVER, 2.0 ** (part[k] / STEPS), 0.0) for k in ("pair", "word")]
                     + [np.full(len(part), 1 / (vocabulary + 1))])
        weights = start
        for _ in range(rounds):
            mixed = weights[:, None] * p
            weights = (mixed / mixed.sum(axis=0) * part.n.to_numpy()).sum(axis=1) / part.n.sum()
        return np.maximum(weights, 1e-9) / np.maximum(weights, 1e-9).sum()

    common = fit(cells) if len(cells) else start
    out = np.tile(common, (65, 1))
    for level, part in cells.groupby("level"):
        out[level] = fit(part)
    out[0] = [0.0, *(out[0][1:] / out[0][1:].sum())]  # an unseen context has no pairs
    return out


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of the training folds.

    Returns a row for each document: ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one-half word frequencies) and
    ``score``. Null and empty texts consist of their end. Documents in fold
    ``HELD_OUT`` are never learned from; without any training document every
    token is equally likely. The counts of each text are stored once in the
    shared checkpoint folder, and the weights and scores are taken from there.
    """
    spark = docs.sparkSession
    ship_package(spark)
    clean, no_id = texts(docs), F.lit(2 ** 63 - 1)
    chunks = chunk_count(clean)
    grouped = clean.select(F.coalesce("doc_id", no_id).alias("id"), "text", fold(FOLDS).cast("int").alias("fold"),
                           chunk_of(chunks, "doc_id", "text"))
    counted = grouped.groupBy("chunk").applyInArrow(
        count_chunk(chunks), "bucket int, chunk int, keys binary, trained binary, tuning binary")
    answers = counted.groupBy("bucket").applyInArrow(
        sum_bucket, "chunk int, bucket int, size int, trained binary, tuning binary")
    placed = grouped.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        place_counts, "part int, id bigint, fold int, size bigint, words binary, pairs binary, first bigint")
    folder = run_folder(spark, "word-counts")
    placed.write.option("compression", "none").parquet(folder)
    known = spark.read.parquet(folder)
    sums = known.where("part = 2").select("words").first()
    total, vocabulary, tuned_total, tuned_vocabulary = (
        np.frombuffer(bytes(sums[0]), np.uint64).tolist() if sums else (0, 0, 0, 0))

    def steps(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-18)) * STEPS), _NEVER).astype(np.int64)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [estimates(*text, tuned_total, tuned_vocabulary) for text in batch.itertuples(index=False)]
            if found:
                yield (pd.DataFrame({"level": np.concatenate([x[1] for x in found]),
                                     "pair": np.concatenate([steps(x[0][0]) for x in found]),
                                     "word": np.concatenate([steps(x[0][1]) for x in found])})
                       .value_counts().reset_index(name="n"))

    counts = (known.where("part = 1").select("size", "words", "pairs", "first")
              .mapInPandas(cells, "level bigint, pair bigint, word bigint, n bigint")
              .groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(counts.sort_values(["level", "pair", "word"]), tuned_vocabulary)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, in_fold, *text in batch.itertuples(index=False):
                p, level, single = estimates(*text, total, vocabulary)
                rows.append((doc_id, in_fold == HELD_OUT, len(single), int((single > 0).sum()), total,
                             float(np.log10((single + 0.5) / (total + 0.5 * (vocabulary + 1))).sum()),
                             float(np.log10((weights[level].T * p).sum(axis=0)).sum())))
            if rows:
                yield pd.DataFrame(rows, columns=SCORED)

    kinds = ("bigint", "boolean", "bigint", "bigint", "bigint", "double", "double")
    return (known.where("part = 0").select("id", "fold", "size", "words", "pairs", "first")
            .mapInPandas(score, ", ".join(map(" ".join, zip(SCORED, kinds))))
            .withColumn("doc_id", F.nullif("doc_id", no_id)))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model score of every text of ``documents``."""
    return score_texts(table(spark, tables_dir, "documents"))
