"""Removed passages against a direct search of all strings."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from corpus import ODD, documents, prose
from farebox.llm.repeats import remove_repeats, transform_groups


def brute(rows, length):
    first = {}
    texts = [(2 ** 63 - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for at in range(len(t) - length + 1):
            s = t[at:at + length]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for at in range(len(t) - length + 1):
            if first[t[at:at + length]] < i:
                gone[at + 1:at + 1 + length] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        out.append((i, len(t), int(gone.sum()), int((gone[1:] > gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def result(df):
    return sorted((2 ** 63 - 1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), len(r.spans) // 2,
                   hashlib.sha256(r.kept).hexdigest()) for r in df.collect())


@pytest.mark.parametrize("chunk_bytes", [2000, 1 << 20])
def test_against_all_strings(spark, chunk_bytes):
    shared = prose(50, 40)
    rows = [(i, prose(i, 60) + shared[i % 7: 60 + 5 * i] + prose(100 + i, 30)) for i in range(20, 50)]
    rows += [(60, rows[3][1]), (61, rows[3][1]), (62, rows[3][1][:49]), (63, rows[3][1][:50]), (64, shared + shared),
             (65, "x" * 300), (66, "x" * 120 + "y" + "x" * 49), (67, rows[5][1][30:200] + "é" + rows[6][1][10:90])]
    got = result(remove_repeats(documents(spark, rows), chunk_bytes=chunk_bytes))
    assert got == brute(rows, 50)
    assert sum(r[2] for r in got) > 1000


def test_copies_that_differ_between_long_rows_of_one_character(spark):
    # Which character keeps its piece the smallest across the middle depends on the hash, so many are tried.
    rows = [(3 * ord(c) + i, c * 90 + middle + c * 90) for c in map(chr, range(33, 600)) if c.isprintable()
            for i, middle in enumerate(("1", "2", "2"))]
    assert result(remove_repeats(documents(spark, rows))) == brute(rows, 50)


def test_odd_rows(spark):
    rows = [r for r in ODD if r[0] != 8] + [(8, prose(8, 900))]
    assert result(remove_repeats(documents(spark, rows))) == brute(rows, 50)


def test_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_transform_groups_are_equal_strings():
    strings = [b"abracadabra", b"cadabrac", b"abra", b"", b"aaaaaaaaaaaaaaaaaaaaaaaa", b"aaaaaaaaaaaa"]
    data = np.frombuffer(b"".join(s + b"\0" for s in strings), np.uint8)
    starts = np.cumsum([0, *(len(s) + 1 for s in strings)])
    groups, seen = transform_groups(data, starts, 4), {}
    for s, at in zip(strings, starts):
        for i in range(len(s) - 3):
            assert seen.setdefault(s[i:i + 4], groups[at + i]) == groups[at + i]
    assert len(set(seen.values())) == len(seen)
