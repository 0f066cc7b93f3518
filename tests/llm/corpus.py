"""Small corpora built by the tests."""

from __future__ import annotations

import random

SYLLABLES = "an be co du el fa gi ho ju ka lo mi no pu ra se ti vo wa zu".split()


def prose(seed: int, words: int) -> str:
    """Invented sentences, a line for every twelve words."""
    rng = random.Random(seed)
    out = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(out[i:i + 12]) + "." for i in range(0, words, 12))


def documents(spark, rows: list[tuple], extra: bool = True):
    """``rows`` of (doc_id, text) as a documents table; ``extra`` adds columns whose names operators use inside."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    data = [(i, t, "en", f"s{(i or 0) % 3}" if i != 1 else None, None if t is None else len(t)) for i, t in rows]
    if extra:
        schema += ", h string, fp string, line string, n int, id string, chunk string, count string, score string, rate string"
        data = [(*r, "h", "fp", "line", 0, "id", "chunk", "count", "score", "rate") for r in data]
    return spark.createDataFrame(data, schema)


#: Null, empty, blank, tied, repeated and long texts, and rows without a doc_id.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "One  TWO three"), (5, "One  TWO three"), (5, "another text here"),
    (None, "no id at all, but a few words in it to read"), (None, None), (6, prose(6, 400)), (7, prose(6, 400)),
    (8, prose(8, 30000)), (9, "\x00 zero byte \x00 and é ü 漢字 😀 " + prose(6, 50)), (10, "word " * 300),
]
