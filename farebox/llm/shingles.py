"""Word shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row, also where ``use`` refers to it in a loop."""
    return F.transform(F.array(value), use).getItem(0)


def shingle_hashes(words: Column, size: int) -> Column:
    """Hashes of every run of ``size`` words, in text order; of all words if there are fewer."""
    def runs(hashes):
        last = F.greatest(F.size(hashes) - (size - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(hashes, i, size)))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), runs)
