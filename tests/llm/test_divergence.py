"""Distances and typical terms of sources against a computation over every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from farebox.llm.divergence import diverging_sources, shares


def brute(rows, least, top):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in {k[0] for k in uses}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (x, s), c in uses.items() if x == lang}

        def share(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        p = {s: share(c) for s, c in groups.items()}
        q = share(sum(groups.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def test_against_every_term(spark):
    rng = random.Random(4)
    words = ["The", "the", "É", "é", "漢字", "x-y", "a1b", "don't", "_", "😀", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(" ".join(rng.choice(words[:5 + 9 * (i % 4)]) for _ in range(rng.randrange(30))), rng.choice(["en", "de", "", None]),
             rng.choice(["a", "b", "ü", "", None, "z"])) for i in range(300)]
    rows += [(None, "en", "quiet"), ("only one", "fr", "f"), ("", "fr", "g"), ("the " * 5000, "en", "a"), *[("same same", "en", "b")] * 30]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string").repartition(5)
    for least, top in ((10, 10), (2, 3)):
        got = diverging_sources(docs, least, top).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == brute(rows, least, top)
    assert diverging_sources(docs.limit(0)).collect() == []


def test_shares_of_large_counts():
    counts, total = [0, 7, 10 ** 13 + 3, 2 ** 50], 2 ** 51 + 1
    assert shares(np.array(counts), total).tolist() == [1 + 10 ** 9 * (c + 2) // total for c in counts]
