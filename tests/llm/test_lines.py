"""Removed lines against a comparison of all lines."""

from __future__ import annotations

import random

from decimal import Decimal

import numpy as np
import pyarrow as pa
from corpus import ODD, documents, prose
from farebox.llm.chunks import pack_sorted, unpack_sorted
from farebox.llm.edited_lines import by_start, halves, plain_edits, rate_triples, whole_place, within_edits, word_hashes
from farebox.llm.lines import MIN_WORDS, distinct_lines, one_edit, without_repeats


def distance(a, b):
    """Word edits between two lines, by the full edit distance table."""
    x, y = a.split(" "), b.split(" ")
    row = list(range(len(y) + 1))
    for i, p in enumerate(x, 1):
        row, old = [i], row
        for j, q in enumerate(y, 1):
            row.append(min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (p != q)))
    return row[-1]


def near(a, b):
    """At most one edit for every five words of the shorter line."""
    return distance(a, b) <= min(len(a.split(" ")), len(b.split(" "))) // 5


def brute(rows):
    seen, out = [], {}
    for doc_id, text in rows:
        kept = []
        for line in text.split("\n"):
            if line.strip():
                long = len(line.split(" ")) >= MIN_WORDS
                if line in seen or long and any(len(o.split(" ")) >= MIN_WORDS and near(line, o) for o in seen):
                    seen.append(line)
                    continue
                seen.append(line)
            kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_against_all_lines(spark):
    rng, rows, pool = random.Random(3), [], [prose(i, 4 + i % 9).replace("\n", " ") for i in range(60)]
    for doc_id in range(80):
        lines = []
        for _ in range(6):
            words = rng.choice(pool).split(" ")
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at, kind = rng.randrange(len(words)), rng.randrange(3)
                words[at:at + (kind > 0)] = [f"new{rng.randrange(9)}"] if kind < 2 else []
                words = words or ["none"]
            lines.append(" ".join(words))
        rows.append((doc_id, "\n".join([*lines, "", f"only {doc_id}"])))
    got = {r.doc_id: r.text for r in without_repeats(documents(spark, rows)).collect()}
    assert got == brute(rows)
    assert all(one_edit(a, b) == (distance(a, b) <= 1) for a in pool[:20] for b in [*pool[:20], a + " x", a.partition(" ")[2]])


def test_long_lines_with_several_edits(spark):
    rng, rows = random.Random(5), []
    pool = [prose(i, n).replace("\n", " ") for i, n in enumerate([10, 11, 14, 15, 19, 20, 25, 40, 41, 60] * 2)]
    for doc_id in range(120):
        words = rng.choice(pool).split(" ")
        for _ in range(rng.randrange(len(words) // 5 + 3)):
            at, kind = rng.randrange(len(words)), rng.randrange(3)
            words[at:at + (kind > 0)] = [rng.choice(["new", "", words[0]])] if kind < 2 else []
        rows.append((doc_id, " ".join(words) + f"\nonly {doc_id}"))
    lines = [t.split("\n")[0] for _, t in rows]
    assert all(within_edits(a, b) == near(a, b) for a in lines[:40] for b in lines[:40])
    got = {r.doc_id: r.text for r in without_repeats(documents(spark, rows)).collect()}
    assert got == brute(rows)


def test_copies_that_drift_from_the_first(spark):
    rng, words, rows = random.Random(7), prose(1, 40).replace("\n", " ").split(" "), []
    for doc_id in range(60):
        words = list(words)
        for _ in range(rng.choice([1, 3, 9])):
            words[rng.randrange(len(words))] = f"new{rng.randrange(400)}"
        rows.append((doc_id, " ".join(words) + f"\nonly {doc_id}"))
    got = {r.doc_id: r.text for r in without_repeats(documents(spark, rows)).collect()}
    assert got == brute(rows)


def test_halves_of_a_place_sort_like_the_place():
    places = [-2 ** 100, -2 ** 64 - 1, -1, 0, 5, 2 ** 63 - 1, 2 ** 63, 2 ** 64 - 1, 2 ** 64, 2 ** 126 - 1]
    column = pa.chunked_array([pa.array([Decimal(0), *map(Decimal, places[:4])], pa.decimal128(38, 0))[1:],
                               pa.array(list(map(Decimal, places[4:])), pa.decimal128(38, 0))])
    pairs = list(zip(*halves(column).tolist()))
    assert pairs == sorted(set(pairs)) and len(pairs) == len(places)


def test_halves_of_a_place_make_the_place_again(spark):
    places = [-2 ** 100, -2 ** 64 - 1, -1, 0, 5, 2 ** 63 - 1, 2 ** 63, 2 ** 64 - 1, 2 ** 64, 2 ** 126 - 1]
    high, low = halves(pa.chunked_array([pa.array(list(map(Decimal, places)), pa.decimal128(38, 0))]))
    rows = spark.createDataFrame(list(zip(high.tolist(), low.tolist())), "high bigint, low bigint")
    assert sorted(int(r.place) for r in rows.select(whole_place("high", "low").alias("place")).collect()) == places


def test_keys_are_sorted_by_their_high_bits():
    keys = np.random.default_rng(1).integers(0, 2 ** 64, 5000, np.uint64)
    keys[::3] = keys[0]
    for spare in (0, 8, 32):
        order, brief = by_start(keys, spare)
        assert sorted(order.tolist()) == list(range(len(keys)))
        assert brief.tolist() == sorted(k >> spare << spare for k in keys.tolist())
        assert (keys[order] >> np.uint64(spare) == brief >> np.uint64(spare)).all()


def test_plain_edits_are_never_fewer_than_the_distance():
    rng, words = random.Random(2), prose(1, 30).split()
    for _ in range(300):
        other = list(words)
        for _ in range(rng.randrange(5)):
            at, kind = rng.randrange(len(other)), rng.randrange(3)
            other[at:at + (kind > 0)] = ["new"] if kind < 2 else []
        x, y = sorted((words, other), key=len)
        assert plain_edits(x, y) >= distance(" ".join(x), " ".join(y))
    assert plain_edits(words, words) == 0
    assert plain_edits(words, [*words[:9], "new", *words[9:]]) == 1
    assert plain_edits(words, ["new", *words[1:9], "new", "new", *words[9:]]) == 3


def test_words_of_any_length_have_their_own_hash():
    words = ["", "a", "b", "ab", "ba", *("x" * n for n in range(1, 70)), *("x" * n + "y" for n in range(70)), "é", "a", "x" * 40]
    text = "".join(w + " " for w in words).encode()
    data = np.frombuffer(text, np.uint8)
    hashes = word_hashes(data, np.flatnonzero(data == 32)).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))
    assert word_hashes(data[:0], np.zeros(0, np.int64)).tolist() == []


def test_triples_are_rated_over_all_chunks():
    chunks, spare = [[1, 5, 9], [5, 7], [5, 9]], 8
    packed = [pack_sorted(np.array(c, np.uint64) << np.uint64(spare)) for c in chunks]
    assert [(unpack_sorted(p) >> np.uint64(spare)).tolist() for p in packed] == chunks
    rated = rate_triples(spare)(pa.table({"bucket": pa.array([0] * 3, pa.int32()), "chunk": pa.array([0, 1, 2], pa.int32()),
                                          "keys": packed, "times": [bytes([1, 1, 1]), bytes([2, 3]), bytes([1, 1])]}))
    # 1 occurs once, 5 four times, 7 three times and 9 twice.
    assert [list(c) for c in rated["common"].to_pylist()] == [[0, 2, 1], [2, 2], [2, 1]]


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    got = without_repeats(docs).collect()
    assert len(got) == len(ODD)
    assert {r.doc_id: r.text for r in got if r.doc_id in (1, 2, 3)} == {1: None, 2: "", 3: " \n\t "}
    kept = distinct_lines(docs)
    assert kept.columns == docs.columns
    assert 7 not in {r.doc_id for r in kept.collect()} and 6 in {r.doc_id for r in kept.collect()}
    assert distinct_lines(documents(spark, [])).collect() == []


def test_documents_that_share_an_id_or_have_none(spark):
    rows = [(i, f"line of {i}\nend {i} {j}") for i in (None, 5, -5, 2 ** 63 - 2) for j in range(5)]
    got = [line for r in without_repeats(documents(spark, rows)).collect() for line in r.text.split("\n")]
    assert sorted(got) == sorted({line for _, t in rows for line in t.split("\n")})
