"""Fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from corpus import ODD, documents, prose
from farebox.llm.simhash import keep_first, link_fingerprints, near_duplicates, trie_links


def fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest reachable position for a list of fingerprints, by comparing all pairs."""
    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [top(i) for i in range(len(prints))]


def test_documents_against_all_pairs(spark):
    rng, rows = random.Random(1), []
    for i in range(120):
        words = prose(i % 30, 300).split(" ")
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "Changed"
        rows.append((i, " ".join(words)))
    rows = [r for r in rows] + [(200, None), (201, " "), (202, "Á b"), (203, "á b")]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(spark, rows)).collect()}
    prints = [fingerprint(t) for _, t in rows]
    expected = {rows[i][0]: (f"{p:016x}", rows[g][0]) for i, (p, g) in enumerate(zip(prints, groups(prints)))}
    assert got == expected
    assert len({c for _, c in got.values()}) < 100


def test_dense_fingerprints(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(25)})
    signed = sorted((p - (1 << 64) if p >> 63 else p for p in prints))
    df = spark.createDataFrame([(p,) for p in signed], "fp bigint")
    linked = {r.node: r.root for r in link_fingerprints(df, 3).collect()}
    expected = groups([p % (1 << 64) for p in signed])
    assert [linked.get(p, p) for p in signed] == [signed[g] for g in expected]


def test_trie_finds_every_link_once():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 1 << 14, 400).astype(np.uint64) | np.uint64(1 << 63))
    found = sorted((min(i, j), max(i, j)) for a, b in trie_links(keys, 16, 2) for i, j in zip(a.tolist(), b.tolist()))
    assert found == [(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys))
                     if int(keys[i] ^ keys[j]).bit_count() <= 2]


def test_odd_rows_and_first_of_group(spark):
    docs = documents(spark, ODD)
    got = near_duplicates(docs).collect()
    assert len(got) == len(ODD)
    assert {r.component_id for r in got if r.fingerprint == "0" * 16} == {1}
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(5) == 2 and 7 not in ids and 2 not in ids and 1 in ids
    assert len(ids) == len({r.component_id if r.component_id is not None else -1 for r in got}) or ids.count(None) <= 1
    assert near_duplicates(documents(spark, [])).collect() == keep_first(documents(spark, [])).collect() == []
