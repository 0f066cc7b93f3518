"""URL lists, language model, benchmark leaks, licences, quality and mixing."""

from __future__ import annotations

import datetime as dt
import math
import zlib
from collections import Counter

import numpy as np

from corpus import ODD, documents, prose
from farebox.llm import leaks, licenses, mixing, ngram_model, quality
from farebox.llm.url_lists import filter_captures


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_captures_follow_the_list_of_their_day(spark):
    entries = [("bad.example", True, day(10)), ("bad.example", False, day(20)), ("bad.example", True, day(30)),
               ("sub.bad.example", True, day(15)), ("twice.example", True, day(5)), ("twice.example", False, day(5)),
               (None, True, day(1)), ("nulls.example", None, day(1)), ("nulls.example", True, None)]
    urls = ["http://bad.example/a", "https://SUB.bad.example:80/x", "//u@deep.sub.bad.example?q", "http://notbad.example/",
            "http://twice.example/", "http://nulls.example", "not a url", "", None]
    captures = [(f"{i}-{d}", u, day(d), "old") for i, u in enumerate(urls) for d in (9, 10, 17, 20, 31)] + [("t", urls[0], None, "old")]
    got = filter_captures(spark.createDataFrame(captures, "page_id string, url string, fetched_at timestamp, entry string"),
                          spark.createDataFrame(entries, "host string, listed boolean, changed_at timestamp"))
    found = {r.page_id: r.entry for r in got.collect()}
    assert len(found) == len(captures) == got.count()
    sub = {17: "sub.bad.example", 20: "sub.bad.example", 31: "sub.bad.example", 10: "bad.example"}
    expected = {f"0-{d}": "bad.example" for d in (10, 17, 31)} | {f"{i}-{d}": e for i in (1, 2) for d, e in sub.items()}
    assert {k: v for k, v in found.items() if v} == expected
    assert filter_captures(got.limit(0), spark.createDataFrame([], "host string, listed boolean, changed_at timestamp")).count() == 0


def test_model_counts_and_probabilities(spark):
    rows = [(i, prose(i % 60, 80) + " The End") for i in range(300)] + ODD
    got = ngram_model.score_texts(documents(spark, rows)).collect()
    assert len(got) == len(rows)

    def fold(i):
        return zlib.crc32(b"" if i is None else str(i).encode()) % 5

    def tokens(t):
        return [*(t or "").encode().lower().split(), "end"]

    counts = Counter(w for i, t in rows if fold(i) != 1 for w in tokens(t))
    total, base = sum(counts.values()), lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    expected = sorted((-1 if i is None else i, fold(i) == 1, len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                       round(sum(map(base, tokens(t))), 6)) for i, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens,
                   round(r.base_score, 6)) for r in got) == expected
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score <= 0 for r in got)
    assert ngram_model.score_texts(documents(spark, [])).collect() == []


def test_probabilities_of_a_context_sum_to_one():
    weights = ngram_model.learn_weights(ngram_model.pd.DataFrame(
        {"level": [1, 1, 3], "pair": [-4, ngram_model._NEVER, -2], "word": [-8, -12, -9], "n": [5, 3, 9]}), 10)
    assert np.allclose(weights.sum(axis=1), 1) and weights[0][0] == 0 and (weights[3] > 0).all()


def test_leaks_against_exact_containment(spark):
    items = [(i, prose(500 + i, 6 + 8 * i)) for i in range(25)] + [(90, "Only three words"), (91, None), (92, ""),
                                                                    (None, prose(700, 40)), (0, prose(701, 9))]
    rows = []
    for i in range(80):
        item = items[i % 25][1].upper().replace(" ", "  ") if i % 4 == 0 else items[i % 25][1]
        part = item.split()[: len(item.split()) * (i % 5 + 1) // 4]
        rows.append((i, prose(i, 50 if i % 9 else 9000) + " " + " ".join(part) + " " + prose(900 + i, 30)))
    rows += [(100, "only three, words!"), (101, prose(700, 40)), (102, "before " + prose(701, 9)), *[(None if i is None else 1000 + i, t) for i, t in ODD]]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in leaks.find_leaks(documents(spark, rows), table).collect()}

    def shingles(t):
        w = "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    held = [(i, shingles(t)) for i, t in items]
    expected = {}
    for doc_id, text in rows:
        own = shingles(text)
        for item_id, s in held:
            if doc_id is not None and s and len(s & own) >= 0.8 * len(s):
                expected[doc_id, item_id] = max(expected.get((doc_id, item_id), 0), len(s & own) / len(s))
    assert got.keys() == expected.keys() and len(got) > 20
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    left = leaks.without_leaks(documents(spark, rows), table)
    assert left.count() == len(rows) - len({d for d, _ in expected})
    assert leaks.find_leaks(documents(spark, rows), table.limit(0)).count() == 0
    assert leaks.find_leaks(documents(spark, []), table).count() == 0


def test_leaks_in_documents_without_an_id(spark):
    table = spark.createDataFrame([(1, prose(700, 40))], "item_id bigint, text string")
    rows = [(None, "before " + prose(700, 40)), (None, prose(3, 40)), (None, None), (4, prose(700, 40)), (5, prose(5, 40))]
    docs = documents(spark, rows)
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, table).collect()} == {(None, 1), (4, 1)}
    left = leaks.without_leaks(docs, table)
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {rows[1], rows[2], rows[4]}


def test_licenses(spark):
    mit = ("Copyright 2020 Someone\n\nPermission is hereby granted, free of charge, to any person obtaining\na copy of this "
           "software.\nThe above copyright notice and this permission notice shall be included in all copies.\n"
           'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. In no event shall the authors be liable.')
    texts = {20: (mit, ["MIT"]), 21: ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"]),
             22: ("Text.\nThis work is licensed under the GNU General Public License, version 3.\nMore.", ["GPL-3.0"]),
             23: ("GNU General Public License, version 2. Or, at your option, any later version of the license.", ["GPL-2.0-or-later"]),
             24: ("Released under the MIT License.\nAll rights reserved.", ["MIT", "proprietary"]),
             25: ("A driving license is needed here.", []), 26: ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"])}
    rows = [(i, t) for i, (t, _) in texts.items()] + ODD
    got = licenses.scan_licenses(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.licenses for r in got if r.doc_id in texts} == {i: x for i, (_, x) in texts.items()}
    assert {r.doc_id: r.n_unknown for r in got}[25] == 1
    assert all(r.licenses == [] for r in got if r.doc_id not in texts)
    assert licenses.scan_licenses(documents(spark, [])).collect() == []


def test_license_tags_names_and_headers(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public "
           "License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later "
           "version.\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY.")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
           "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software, subject to the following "
           "conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies.\n\n"
           'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL THE\nAUTHORS BE LIABLE.')
    gpl3 = gpl.replace("software;", "software:").replace("Foundation; either version 2", "Foundation, either version 3")
    texts = [("SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]), ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
             ("# SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]), ("/* SPDX-License-Identifier: GPL-2.0 */", ["GPL-2.0"]),
             ("SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"]), ("Released under GPLv3.", ["GPL-3.0"]),
             ("Available under CC BY-SA 4.0.", ["CC-BY-SA"]), ("CC0 1.0", ["CC0"]), ("Built with gcc by default, in #cc0000.", []),
             ("Used here:\n  * MIT License\n  * Apache License 2.0\n", ["Apache-2.0", "MIT"])]
    for header, name in ((gpl, "GPL-2.0-or-later"), (gpl3, "GPL-3.0-or-later"), (mpl, "MPL-2.0"), (mit, "MIT")):
        for mark in ("", "    ", " * ", "# ", "// ", "  -- "):
            texts.append(("\n".join((mark + x).rstrip() for x in header.split("\n")), [name]))
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, [(i, t) for i, (t, _) in enumerate(texts)])).collect()}
    assert [(t, got[i].licenses) for i, (t, _) in enumerate(texts)] == texts
    assert all(got[i].n_unknown == 0 for i in range(9))


def test_quality_on_documents_never_learned_from(spark):
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! ")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    docs = documents(spark, rows + [(1000 + (i or 0), t) for i, t in ODD])
    got = quality.score_documents(docs, quality.fit(docs, labels)).collect()
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert len(got) == len(rows) + len(ODD) and len(held) > 40
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    same = quality.fit(docs, labels.limit(0))
    assert quality.accepted(docs, same).count() == docs.count()
    assert quality.score_documents(documents(spark, []), same).collect() == []


def test_quality_learns_from_every_pair_of_labelled_documents(spark):
    rows = [(i, prose(i, 20 + i % 50) + " !! 7" * (i % 7) + " Again again" * (i % 3)) for i in range(400)]
    good = {i: (i * 7919) % 10 > i % 7 for i, _ in rows}
    model = quality.fit(documents(spark, rows), spark.createDataFrame([(i, int(g)) for i, g in good.items()], "doc_id bigint, quality int"))
    learned = [(quality.features(t), good[i]) for i, t in rows if zlib.crc32(str(i).encode()) % 4 != 2]
    x, liked = np.array([f for f, _ in learned]), np.array([g for _, g in learned])
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 1e-8, x.std(axis=0), 1)
    difference = (z[liked][:, None] - z[~liked][None]).reshape(-1, z.shape[1])
    chance = 1 / (1 + np.exp(difference @ model.weights))
    assert np.abs(1e-3 * model.weights - (difference * chance[:, None]).mean(axis=0)).max() < 2e-4  # the loss has no slope left
    assert (z @ model.weights < model.threshold - 1e-5).sum() == (~liked).sum()


def test_poisson_inverse():
    u = (np.arange(200_000) + 0.5) / 200_000
    for rate in (0.05, 1.0, 7.5, 2000.0):
        drawn = mixing.poisson_inverse(u, rate)
        assert abs(drawn.mean() - rate) < 0.01 * max(1, rate) and abs(drawn.var() - rate) < 0.02 * max(1, rate)
    assert mixing.poisson_inverse(u, 0.0).sum() == 0


def test_mix_reaches_its_targets(spark):
    rows = [(i, f"text {i}") for i in range(6000)]
    docs = documents(spark, rows).selectExpr("* except (source)", "if(doc_id < 5000, 'big', 'small') source")
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 3.0}, rows=2.0)
    assert mixed.columns == [*docs.columns, "copy"]
    held = mixed.select("doc_id", "source", "copy").collect()
    shares = Counter(r.source for r in held)
    assert abs(shares["small"] / len(held) - 0.75) < 0.02 and abs(len(held) - 12000) < 500
    assert len({(r.doc_id, r.copy) for r in held}) == len(held)
    assert abs(np.corrcoef(np.arange(len(held)), [r.doc_id for r in held])[0, 1]) < 0.05
    assert mixing.mix_sources(documents(spark, ODD)).count() > 0
    assert mixing.mix_sources(documents(spark, [])).count() == 0
