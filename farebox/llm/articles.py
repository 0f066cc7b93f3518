"""Extract the article of a web page with a conditional random field over its blocks.

A page is a chain of leaf blocks. Each belongs to the article or not, which its
surrounding elements, their names and the look of its text suggest, and so do its
neighbours. The weights are those under which labelled pages are likeliest; the
likeliest labels of a new page are found by Viterbi's algorithm.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.page_blocks import leaf_blocks
from farebox.llm.page_layouts import labelled_pages
from farebox.llm.tables import table
from farebox.session import ship_package

#: A weight for every feature, for an article block; and for each pair of neighbouring labels.
Model = tuple[dict[str, float], list[list[float]]]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit(pages: list[tuple[str, set[str]]], steps: int = 150, rate: float = 0.2, decay: float = 2e-4) -> Model:
    """Weights learned from pages and the texts of their article blocks, which must fit the Spark driver.

    Gradient ascent on the likelihood of the labels given the blocks, less a small
    penalty on large weights.
    """
    chains = [leaf_blocks(html) for html, _ in pages]
    names = sorted({f for chain in chains for _, features in chain for f in features})
    number = {f: i for i, f in enumerate(names)}
    longest = max(map(len, chains))
    labels, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    cells, held = [], []
    for i, (chain, (_, kept)) in enumerate(zip(chains, pages)):
        for j, (text, features) in enumerate(chain):
            labels[i, j], real[i, j] = text in kept, True
            cells += [i * longest + j] * len(features)
            held += [number[f] for f in features]
    cells, held = np.array(cells), np.array(held)
    blocks = real.sum()
    pairs = real[:, 1:]
    seen = np.array([[((labels[:, :-1] == a) & (labels[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    weights = np.zeros(len(names) + 4)
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        links = weights[-4:].reshape(2, 2)
        score = np.zeros((*labels.shape, 2))
        score[:, :, 1] = np.bincount(cells, weights[held], labels.size).reshape(labels.shape)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for j in range(1, longest):
            # Beyond its last block a chain keeps its sums.
            one = _log_sum(ahead[:, j - 1, :, None] + links, 1) + score[:, j]
            ahead[:, j] = np.where(real[:, j, None], one, ahead[:, j - 1])
        for j in range(longest - 2, -1, -1):
            one = _log_sum(links + (score[:, j + 1] + behind[:, j + 1])[:, None, :], 2)
            behind[:, j] = np.where(real[:, j + 1, None], one, 0)
        total = _log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * real
        both = np.exp(ahead[:, :-1, :, None] + links + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.r_[np.bincount(held, (labels - chance).ravel()[cells], len(names)),
                      (seen - (both * pairs[:, :, None, None]).sum((0, 1))).ravel()] / blocks - decay * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        weights = weights + rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return dict(zip(names, weights[:-4].tolist())), weights[-4:].reshape(2, 2).tolist()


def article_text(html: str, model: Model) -> str:
    """The blocks of a page that belong to its article, one on a line."""
    weights, links = model
    chain = leaf_blocks(html)
    other, article, back = 0.0, 0.0, []
    for _, features in chain:
        own = sum(weights.get(f, 0.0) for f in features)
        back.append((article + links[1][0] > other + links[0][0], article + links[1][1] > other + links[0][1]))
        other, article = (max(other + links[0][0], article + links[1][0]),
                          max(other + links[0][1], article + links[1][1]) + own)
    kept, label = [], article > other
    for (text, _), before in zip(reversed(chain), reversed(back)):
        if label:
            kept.append(text)
        label = before[label]
    return "\n".join(reversed(kept))


@lru_cache(maxsize=1)
def default_model() -> Model:
    """Weights learned from the built-in layouts, once for each Spark driver."""
    return fit(labelled_pages())


def extract(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments; it is empty if the page has none, also for null
    or empty ``html``. Repeated rows stay.
    """
    ship_package(pages.sparkSession)
    model = model or default_model()

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return pd.Series([article_text(h, model) if h else "" for h in html], dtype=object)

    return (pages.select("page_id", "url", text_of(F.col("html").cast("string")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page of ``pages``."""
    return extract(table(spark, tables_dir, "pages"))
