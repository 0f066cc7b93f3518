"""Mix sources to target weights by repeating documents at random.

The number of copies of a document follows a Poisson distribution whose mean is
the repetition rate of its source: the source's share of the target over its
share of the corpus. The draw inverts the distribution at a number hashed from
the document, so a rerun or a retried task draws the same copies. The result is
in global random order.
"""

from __future__ import annotations

from math import exp, lgamma, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import small, stored, table
from farebox.session import ship_package


def poisson_inverse(u: np.ndarray, rate: float) -> np.ndarray:
    """Smallest k with P(X <= k) > u, for a Poisson variable of mean ``rate``.

    Terms are taken from a window of 12 standard deviations around the mean
    and computed as logarithms, so large rates neither underflow nor cost
    more than their square root.
    """
    if not rate > 0:
        return np.zeros(len(u), dtype=np.int64)
    spread = 12 * sqrt(rate) + 30
    first = max(0, int(rate - spread))
    terms = [exp(k * log(rate) - rate - lgamma(k + 1)) for k in range(first, int(rate + spread) + 1)]
    return first + np.minimum(np.searchsorted(np.cumsum(terms), u, side="right"), len(terms) - 1)


def repetition_rates(docs: DataFrame, targets: dict[str, float] | None = None, rows: float = 1.0) -> DataFrame:
    """Mean copies per document of each source: ``source`` and ``rate``.

    ``targets`` gives relative weights by source; sources it leaves out get
    none. Without it every source gets the same weight. The expected number of
    rows is ``rows`` times the corpus. A null source is a source of its own,
    with the weight of the key "" if ``targets`` is given.
    """
    counts = stored(docs.groupBy(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")).count())
    if targets is None:
        weighted = counts.withColumn("weight", F.lit(1.0))
    else:
        listed = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in targets.items()] or [("", 0.0)], "source string, weight double")
        weighted = counts.join(F.broadcast(listed), "source", "left").na.fill(0.0, ["weight"])
    total = weighted.agg(F.sum("count").alias("rows"), F.sum("weight").alias("weight")).first()
    share = float(rows) * (total["rows"] or 0) / (total["weight"] or 1.0)
    return weighted.select("source", (F.lit(share) * F.col("weight") / F.col("count")).alias("rate"))


def mix_sources(docs: DataFrame, targets: dict[str, float] | None = None, rows: float = 1.0,
                seed: int = 17) -> DataFrame:
    """Each row of ``docs`` repeated by its draw, with its ``copy`` number from 1, shuffled globally.

    Rows keep their columns; a column named ``copy`` is replaced. Rows that
    repeat a doc_id and text draw the same count. An empty corpus stays empty.
    """
    ship_package(docs.sparkSession)
    rates = small(repetition_rates(docs, targets, rows).withColumnsRenamed(
        {"source": "__source", "rate": "__rate"}))

    @F.pandas_udf("int")
    def copies(u: pd.Series, rate: pd.Series) -> pd.Series:
        out = np.zeros(len(u), dtype=np.int32)
        for value, at in rate.groupby(rate).indices.items():
            out[at] = poisson_inverse(u.to_numpy()[at], value)
        return pd.Series(out)

    key = F.xxhash64(F.lit(seed), docs["doc_id"], F.coalesce(docs["text"].cast("string"), F.lit("")))
    uniform = F.shiftrightunsigned(key, 11) * F.lit(2.0 ** -53)
    drawn = (docs.drop("copy").withColumns({"__u": uniform, "__key": key})
             .join(rates, F.coalesce(docs["source"].cast("string"), F.lit("")) == F.col("__source"))
             .withColumn("__n", copies("__u", "__rate")).where("__n > 0"))
    repeated = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__n"))))
    place = F.xxhash64(F.lit(seed + 1), "__key", "copy")
    return (repeated.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place")
            .drop("__u", "__key", "__source", "__rate", "__n", "__place"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` with every source at the same weight."""
    return mix_sources(table(spark, tables_dir, "documents"))
