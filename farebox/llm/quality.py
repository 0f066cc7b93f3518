"""Document quality scores learned from preferences between labelled documents.

The model is Bradley-Terry: a document's strength is a weighted sum of surface
features, and the chance that a good document beats a bad one is the logistic
function of the difference of their strengths. The weights minimise the
logistic loss over all pairs of one good and one bad document. Strengths have no
zero point of their own, so the acceptance threshold is a quantile of the
strengths of all labelled documents: as many of them fall below it as are
labelled bad.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import BROADCAST_KEYS, fold, table, texts
from farebox.session import ship_package

#: A score of at least this accepts a document.
ACCEPT = 0.7
#: Documents whose strengths lie in the same eighth are compared with others together.
STEPS = 8
#: Strengths beyond this share the outermost step.
REACH = 20

_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_LETTER = np.zeros(256, bool)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = _LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,;:?'\""]] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def features(text: str) -> list[float]:
    """Surface features of a whole text; an empty text has zeros and the first set."""
    words = text.split()
    if not words:
        return [1.0] + [0.0] * 12
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    total, letters, n = raw.sum(), raw[_LETTER].sum(), len(words)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x]
    symbols = total - letters - raw[_DIGIT].sum() - raw[_STOP].sum() - raw[_SPACE].sum()
    return [
        0.0,
        raw[_UPPER].sum() / max(letters, 1),
        raw[_DIGIT].sum() / total,
        min(1.0, 4.0 * symbols / total),
        np.sqrt(symbols / total),
        raw[_STOP].sum() / n,
        np.log1p(letters / n),
        sum(map(eq, words, words[1:])) / n,
        np.sqrt(sum(map(eq, words, words[1:])) / n),
        max(counts.values()) / n,
        np.log(len(counts)) / np.log(n + 1),
        1.0 - len(set(lines)) / max(len(lines), 1),
        np.log1p(n) / 10.0,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, weights and the strength at which a document is accepted."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``ACCEPT`` is reached exactly at the threshold strength."""
        strength = ((x - self.mean) / self.scale) @ self.weights - self.threshold
        return 1.0 / (1.0 + np.exp(-np.clip(strength + np.log(ACCEPT / (1 - ACCEPT)), -50, 50)))


def by_strength(z: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Documents of almost equal strength added up, the bad before the good.

    A row holds their number, the sums of their features and of the products of two features.
    """
    steps = 2 * REACH * STEPS + 1
    step = np.floor(np.clip(z @ weights, -REACH, REACH) * STEPS).astype(int) + REACH * STEPS
    products = (z[:, :, None] * z[:, None, :]).reshape(len(z), -1)
    out = np.zeros((2 * steps, 1 + z.shape[1] + products.shape[1]))
    np.add.at(out, good * steps + step, np.hstack([np.ones((len(z), 1)), z, products]))
    return out


def newton_step(sums: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The Newton step of the logistic loss over every pair of a good and a bad document.

    ``sums`` comes from :func:`by_strength`. All pairs of two of its groups count with
    the difference of the groups' mean strengths.
    """
    width = len(weights)
    (m, y, yy), (n, x, xx) = ((held[:, 0], held[:, 1:width + 1], held[:, width + 1:].reshape(-1, width, width))
                              for side in np.split(sums, 2) for held in [side[side[:, 0] > 0]])
    pairs = n.sum() * m.sum()
    p = 1.0 / (1.0 + np.exp(-np.clip((x @ weights / n)[:, None] - (y @ weights / m)[None, :], -50, 50)))
    spread = p * (1 - p)
    # How features go with strength inside a group, which the means leave out.
    within = ((spread @ m) @ (xx @ weights - x * (x @ weights / n)[:, None])
              + (n @ spread) @ (yy @ weights - y * (y @ weights / m)[:, None]))
    gradient = ((p - 1) @ m @ x - n @ (p - 1) @ y + within) / pairs + penalty * weights
    mixed = x.T @ spread @ y
    curvature = np.tensordot(spread @ m, xx, 1) + np.tensordot(n @ spread, yy, 1) - mixed - mixed.T
    return np.linalg.solve(curvature / pairs + penalty * np.eye(width), gradient)


def fit_blocks(blocks: RDD, penalty: float = 1e-3) -> QualityModel:
    """Bradley-Terry weights from blocks of features and of flags that mark good documents.

    Every Newton step adds up all documents in tasks. Without both kinds of labels
    there is nothing to prefer: all documents then score alike, 1 unless every label is bad.
    """
    def total(measure):
        return blocks.treeAggregate(0.0, lambda held, block: held + measure(*block), lambda a, b: a + b)

    width = len(features(""))
    sums = total(lambda x, good: np.array([len(x), good.sum(), *x.sum(axis=0)])) + np.zeros(width + 2)
    rows, good = sums[:2]
    if good in (0, rows):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -50.0 if good or not rows else 50.0)
    # Rounded, as the last digits depend on the order in which tasks are added up.
    mean = np.round(sums[2:] / rows, 9)
    scale = np.round(np.sqrt(total(lambda x, _: ((x - mean) ** 2).sum(axis=0)) / rows), 9)
    scale = np.where(scale > 1e-8, scale, 1.0)
    weights = np.zeros(width)
    for _ in range(25):
        step = newton_step(total(lambda x, good: by_strength((x - mean) / scale, good, weights)), weights, penalty)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    weights = np.round(weights, 6)
    # The strength that as many documents fall below as are bad, by counts over ever narrower ranges.
    low, high = -1e6, 1e6
    for _ in range(5):
        edges = np.linspace(low, high, 1001)
        below = total(lambda x, _: np.searchsorted(np.sort((x - mean) / scale @ weights), edges))
        at = min(np.searchsorted(below, rows - good, side="right"), 1000)
        low, high = edges[at - 1], edges[at]
    return QualityModel(mean, scale, weights, float(low))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every labelled document of the training folds (3 of 4)."""
    ship_package(docs.sparkSession)
    known = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
             .where("quality is not null and doc_id is not null").where(fold(4) != 2)
             .groupBy("doc_id").agg((F.min("quality") > 0).alias("good")))

    def measured(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "x": [features(t) for t in batch.text]})

    def blocks(rows):
        while block := list(islice(rows, 10_000)):
            yield np.array([r.x for r in block]), np.array([r.good for r in block])

    # Texts never move: few labels are sent to them, many meet their features.
    chosen = texts(docs).where("doc_id is not null").where(fold(4) != 2)
    ids = known.select("doc_id")
    if ids.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        chosen = chosen.join(F.broadcast(ids), "doc_id", "left_semi")
    held = (chosen.mapInPandas(measured, "doc_id bigint, x array<double>").join(known, "doc_id")
            .rdd.mapPartitions(blocks).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return fit_blocks(held)
    finally:
        held.unpersist()


def scorer(model: QualityModel):
    """Column function: the score of a text."""
    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in text])) if len(text) else [], dtype=float)

    return score


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row; null text scores as empty."""
    ship_package(docs.sparkSession)
    return (texts(docs).select("doc_id", (fold(4) == 2).alias("held_out"), scorer(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the model accepts, with their own columns; null text is judged as empty."""
    ship_package(docs.sparkSession)
    return docs.where(scorer(model)(F.coalesce(docs["text"].cast("string"), F.lit(""))) >= ACCEPT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document of ``documents``, learned from ``labels``."""
    docs = table(spark, tables_dir, "documents")
    return score_documents(docs, fit(docs, table(spark, tables_dir, "labels")))
