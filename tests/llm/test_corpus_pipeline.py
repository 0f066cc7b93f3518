"""The whole pipeline over a small corpus with null, empty and repeated rows. All texts are made up for the test."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from corpus import documents, prose


def save(spark, folder, rows, labels, items):
    documents(spark, rows, extra=False).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_small_corpus(spark, scratch):
    good = {i: prose(i, 150) for i in range(60)}
    junk = {100 + i: prose(100 + i, 150).upper().replace(" ", "!!! ") for i in range(60)}
    item = " ".join(prose(900, 40).split())
    rows = [*good.items(), *junk.items(), (200, None), (201, ""), (202, None), (None, prose(202, 150)),
            (300, good[3]), (300, good[3]), (301, good[4] + "\nOne more line of its own here."), (302, f"{prose(302, 80)}\n{item}\n{prose(303, 80)}")]
    save(spark, scratch, rows, [(i, int(i < 100), 0) for i in [*good, *junk]], [(1, item), (2, None)])
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = Counter(r.doc_id for r in got.select("doc_id").collect())
    # Sources are repeated at random, so a document may be drawn several times or never.
    assert len(kept) > 20 and not set(kept) & {*junk, 300, 302}
    texts = {r.doc_id: r.text for r in got.collect()}
    assert all(texts[i] == good[i] for i in texts if i in good)
    assert texts.get(301, "One more line of its own here.") == "One more line of its own here."


def test_no_documents(spark, scratch):
    save(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
