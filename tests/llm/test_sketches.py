"""Sketches against true containment, the edit against a direct one."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from corpus import ODD, documents, prose
from farebox.llm.sketches import containment, merged, sketch, sketch_edits


def edits(rows):
    ordered = [t or "" for _, t in rows]
    for at, t in enumerate(ordered):
        cut = len(t) // 4
        yield t, t[:len(t) - cut] + ordered[(at + 1) % len(rows)][:cut]


def share(a, b):
    def shingles(t):
        w = t.lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}

    return len(shingles(a) & shingles(b)) / len(shingles(a))


def test_edits_and_estimates(spark):
    rows = [(3 * i, prose(i, 20 + 60 * (i % 40))) for i in range(120)]
    rows[50] = (150, rows[49][1])
    got = {r.doc_id: r for r in sketch_edits(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    errors = []
    for at, ((doc_id, _), (text, edited)) in enumerate(zip(rows, edits(rows))):
        r = got[doc_id]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [abs(r.near_edited - share(text, edited)), abs(r.near_next - share(text, rows[(at + 1) % 120][1]))]
    assert max(errors) < 0.25 and sum(errors) / len(errors) < 0.04
    assert got[147].near_next == 1 and got[147].fingerprint == got[150].fingerprint


def test_odd_rows(spark):
    got = sketch_edits(documents(spark, ODD)).collect()
    assert len(got) == len(ODD)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 and r.fingerprint for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].fingerprint == by_id[2].fingerprint == by_id[3].fingerprint
    assert by_id[6].near_next == 1


def test_one_row_and_none(spark):
    (only,) = sketch_edits(documents(spark, [(1, "a b c d e f g h")])).collect()
    assert only.near_next == 1 and only.edited_sha256 == hashlib.sha256(b"a b c d e f a b").hexdigest()
    assert sketch_edits(documents(spark, [])).collect() == []


def test_merged_parts_equal_the_whole(spark):
    rows = []
    for seed, size in ((1, 12), (2, 90), (3, 3000)):
        words = prose(seed, size).split()
        cut = size // 3
        # Both parts hold the four words that shingles across the cut begin with.
        rows.append((" ".join(words), " ".join(words[:cut + 4]), " ".join(words[cut:])))
    whole, first, second = (sketch(F.col(c)) for c in ("whole", "first", "second"))
    got = spark.createDataFrame(rows, "whole string, first string, second string").select(
        whole.alias("whole"), merged(first, second).alias("parts"), containment(second, whole).alias("held")).collect()
    assert all(r.whole == r.parts and r.held == 1 for r in got)


def test_every_text_has_the_same_threshold(spark):
    texts = [prose(7, n) for n in (8, 40, 400, 20000)]
    kept = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(sketch(F.col("text"))).collect()]
    assert all(h < 0 for hashes in kept for h in hashes)
    assert all(abs(len(k) / (len(t.split()) - 4) - 0.5) < 0.15 for k, t in zip(kept[1:], texts[1:]))
