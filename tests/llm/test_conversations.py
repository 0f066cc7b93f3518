"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from farebox.llm.conversations import repair, summarize_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BLANK = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        said = text.strip(BLANK)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, letters and turns of the cheapest repair, found by trying edits in order of cost and letters."""
    wrong, heap, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, out
        if (at, last) in done:
            continue
        done.add((at, last))
        new = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, letters + "I", at, new[0], (*out, (new, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, last, out))
            if wrong[at] not in ("blank", "duplicate"):
                more = cost + 3 * (wrong[at] == "truncated")
                heapq.heappush(heap, (more + 3, letters + "R", at + 1, new[0], (*out, (new, text))))
                if role[:1] == new[0] or role[:1] == "s" and last == "":
                    heapq.heappush(heap, (more, letters + "K", at + 1, role[0], (*out, (role, text))))


def brute(rows):
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows),
                  key=lambda q: (q[0] is not None, q[0] or 0, q[1], q[2]))
    wrong, numbers = faults(rows), {t for t, _, _ in rows if t is not None}
    cost, letters, out = cheapest(rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(wrong.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, letters, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest())


def invented(seed, count):
    rng = random.Random(seed)
    return [(rng.choice([None, *range(count)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             rng.choice(["", " ", None, "yes.", "no", f"What is {rng.randrange(count)}?", f"It is {rng.randrange(count)}."]))
            for _ in range(count)]


def test_against_a_search_over_all_edits(spark):
    talks = {i: invented(i, 1 + i % 13) for i in range(150)} | {1000: invented(1000, 1500), None: invented(3, 5)}
    talks[2000] = [(7, "user", "again?")] * 300
    rows = [(c, *row, "extra") for c, talk in talks.items() for row in talk]
    random.Random(1).shuffle(rows)
    got = summarize_repairs(spark.createDataFrame(rows, SCHEMA + ", at string")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {c: brute(talk) for c, talk in talks.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Who?"), (1, 2, "user", "Who?"), (1, 5, "assistant", "Me"), (2, 0, "assistant", "Hm.")]
    edits, _ = repair(spark.createDataFrame(rows, SCHEMA))
    got = [(r.conv_id, r.edit, r.role, r.text) for r in edits.orderBy("conv_id", "piece", "at").collect()]
    assert got == [(1, "K", "system", "Be kind."), (1, "K", "user", "Who?"), (1, "D", "user", "Who?"), (1, "K", "assistant", "Me"),
                   (2, "I", "user", ""), (2, "K", "assistant", "Hm.")]


def test_no_conversations(spark):
    assert summarize_repairs(spark.createDataFrame([], SCHEMA)).collect() == []
