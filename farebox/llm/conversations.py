"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty or an optional system turn followed by pairs of a user
and an assistant turn. Rows that are blank, repeat an earlier turn or break off are
faulty. Edits keep a row, give it another role, delete it, or insert an empty turn;
the cheapest edits are found by Hirschberg's divide and conquer: costs of reaching
each of four states from the front and from the back meet in the middle, the best
crossing is fixed, and both halves are solved alone. No table of costs is kept.

Rows are sorted by conversation and turn over all tasks, so a long conversation lies
in several pieces. Each piece first tells only what it costs to lead its first and its
last conversation from any state to any other. From these few figures the states
between pieces follow, and every piece is then repaired by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import BROADCAST_ROWS, small, stored
from farebox.session import ship_package

_BLANK = " \t\n\x0b\x0c\r"
CLEAN, TRUNCATED, DUPLICATE, BLANK = range(4)
INSERT_COST = REROLE_COST = TRUNCATED_COST = 3
DELETE_COST = 4

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: Edits that bring a state to a sound end.
TAIL = ("", "II", "I", "")


def next_state(state: int) -> int:
    """The state after the user or assistant turn that may follow ``state``."""
    return ASSISTANT if state == USER else USER


def _steps(initial: str, fault: int) -> list[list[tuple[int, str] | None]]:
    """Cheapest edits that use up one row, from each state to each, as cost and letters.

    An insertion before a deletion costs the same after it and reads later, so
    none is tried; nor are two insertions, which lead back to where they began.
    """
    table = [[None] * 4 for _ in STATES]
    extra = TRUNCATED_COST if fault == TRUNCATED else 0

    def offer(state, to, cost, letters):
        if table[state][to] is None or (cost, letters) < table[state][to]:
            table[state][to] = cost, letters

    for state in STATES:
        offer(state, state, DELETE_COST, "D")
        if fault >= DUPLICATE:
            continue
        if initial == "s" and state == START:
            offer(state, SYSTEM, extra, "K")
        for letters, before in (("", state), ("I", next_state(state))):
            to, cost = next_state(before), extra + INSERT_COST * len(letters)
            if initial == ("a" if to == ASSISTANT else "u"):
                offer(state, to, cost, letters + "K")
            offer(state, to, cost + REROLE_COST, letters + "R")
    return table


INITIALS = "sua?"
#: Steps by row code: four times the place of the role's initial, plus the fault.
STEPS = [_steps(initial, fault) for initial in INITIALS for fault in range(4)]


def row_code(role: str, fault: int) -> int:
    return 4 * (INITIALS.find(role[:1]) if role[:1] in ("s", "u", "a") else 3) + fault


def forward(codes: bytes, start: int) -> list[tuple[int, int] | None]:
    """Least cost of reaching each state after all rows, and the rank of its least letters among the states.

    Letters of two states never begin each other, since both end with the edit
    of the last row, so their order stays when more edits follow.
    """
    reached: list = [(0, 0) if state == start else None for state in STATES]
    for code in codes:
        steps, found = STEPS[code], [None] * 4
        for state, held in enumerate(reached):
            if held is not None:
                for to, step in enumerate(steps[state]):
                    if step is not None:
                        way = (held[0] + step[0], held[1], step[1])
                        if found[to] is None or way < found[to]:
                            found[to] = way
        order = sorted((way[1], way[2], to) for to, way in enumerate(found) if way is not None)
        reached = [None] * 4
        for rank, (_, _, to) in enumerate(order):
            reached[to] = found[to][0], rank
    return reached


def backward(codes: bytes, end: int) -> list[int | None]:
    """Least cost of reaching ``end`` over all rows from each state."""
    left: list = [0 if state == end else None for state in STATES]
    for code in reversed(codes):
        left = [min((step[0] + rest for step, rest in zip(row, left) if step is not None and rest is not None),
                    default=None) for row in STEPS[code]]
    return left


def edits_between(codes: bytes, start: int, end: int) -> list[str]:
    """The cheapest edits of each row from one state to another, of equally cheap ones the least in ASCII."""
    if len(codes) < 2:
        return [STEPS[code][start][end][1] for code in codes]
    middle = len(codes) // 2
    ways = zip(forward(codes[:middle], start), backward(codes[middle:], end), STATES)
    cross = min((way[0] + rest, way[1], state) for way, rest, state in ways if way is not None and rest is not None)[2]
    return edits_between(codes[:middle], start, cross) + edits_between(codes[middle:], cross, end)


def crossings(pieces: list[list[list]]) -> list[int]:
    """States before, between and after the pieces of a conversation; each piece has ``forward`` from every state."""
    ways = {START: (0, (), (START,))}
    for piece in pieces:
        found: dict = {}
        for state, (cost, ranks, states) in ways.items():
            for to, way in enumerate(piece[state]):
                if way is not None:
                    one = cost + way[0], (*ranks, way[1]), (*states, to)
                    found[to] = min(found.get(to, one), one)
        ways = found
    return list(min((cost + INSERT_COST * len(TAIL[to]), ranks, states) for to, (cost, ranks, states) in ways.items())[2])


def turns(conversations: DataFrame) -> DataFrame:
    """Rows with what their repair needs; a null role or text reads as one blank, null turns come first.

    ``at`` orders the turns; rows of one turn are ordered by role and text. ``fault``
    also knows a repeat of another turn, not yet one of the same turn.
    """
    rows = (conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                                 *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
            .withColumns({"at": F.coalesce("turn", F.lit(-2 ** 63)), "h": F.xxhash64("role", "text"),
                          "g": F.xxhash64(F.lit(1), "role", "text")}))
    again = stored(rows.groupBy("conv_id", "h", "g").agg(F.min("at").alias("first"), F.max("at").alias("last"))
                   .where("first < last").drop("last"))
    said = F.rtrim("text", F.lit(_BLANK))
    fault = (F.when(said == "", BLANK).when(F.col("at") > F.col("first"), DUPLICATE)
             .when(F.substring(said, -1, 1).isin(".", "!", "?"), CLEAN).otherwise(TRUNCATED))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"a.{c}")) for c in ("conv_id", "h", "g")]
    return (rows.alias("r").join(small(again, BROADCAST_ROWS).alias("a"), same[0] & same[1] & same[2], "left")
            .select("r.*", fault.alias("fault")))


def _conversations(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Each conversation of a sorted piece: its id, codes and rows of ``columns``, repeats of a turn marked."""
    def rows():
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "at", "h", "g", "role", "fault", *columns)))

    for conv_id, group in groupby(rows(), itemgetter(0)):
        codes, kept, before = bytearray(), [], None
        for _, at, h, g, role, fault, *rest in group:
            fault = DUPLICATE if (at, h, g) == before and fault != BLANK else fault
            before = at, h, g
            codes.append(row_code(role, fault))
            if columns:
                kept.append((role, *rest))
        yield conv_id, bytes(codes), kept


_EDGES = "piece int, conv_id bigint, costs array<int>, ranks array<int>"
_EDITS = "conv_id bigint, piece int, at bigint, turn bigint, was string, fault int, edit string, role string, text string"


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the figures of a piece's first and last conversation."""
    first = last = piece = None

    def seen():
        nonlocal piece
        for batch in batches:
            if batch.num_rows:
                piece = batch["piece"][0].as_py()
                yield batch

    for last in _conversations(seen(), []):
        first = first or last
    held = [] if first is None else [first] if first is last else [first, last]
    ways = [[way or (-1, -1) for start in STATES for way in forward(codes, start)] for _, codes, _ in held]
    yield pa.record_batch({"piece": pa.array([piece] * len(held), pa.int32()), "conv_id": pa.array([c for c, _, _ in held], pa.int64()),
                           "costs": pa.array([[c for c, _ in w] for w in ways], pa.list_(pa.int32())),
                           "ranks": pa.array([[r for _, r in w] for w in ways], pa.list_(pa.int32()))})


def _repair(ends: dict):
    """Task: the edits of every conversation; ``ends`` has the outer states of those in several pieces."""
    def edits(conv_id, codes, rows, piece):
        start, end, last = ends.get((piece, conv_id)) or (START, None, True)
        if end is None:
            end = crossings([[forward(codes, s) for s in STATES]])[-1]
        state, at = start, 0
        for letters, code, (role, turn, text) in zip(edits_between(codes, start, end), codes, rows):
            for edit in letters:
                new = "assistant" if state == USER else "user"
                if edit == "I":
                    yield conv_id, piece, at, None, None, None, edit, new, ""
                else:
                    yield conv_id, piece, at, turn, role, code % 4, edit, new if edit == "R" else role, text
                if edit != "D":
                    state = SYSTEM if edit == "K" and code // 4 == 0 else next_state(state)
                at += 1
        for edit in TAIL[state] if last else "":
            yield conv_id, piece, at, None, None, None, edit, "assistant" if state == USER else "user", ""
            state, at = next_state(state), at + 1

    names, kinds = zip(*(c.split() for c in _EDITS.split(", ")))
    schema = pa.schema([(n, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[k]) for n, k in zip(names, kinds)])

    def run(batches):
        out = []
        for conv_id, codes, rows in _conversations(batches, ["turn", "text", "piece"]):
            for row in edits(conv_id, codes, [r[:3] for r in rows], rows[0][3]):
                out.append(row)
                if len(out) == 5000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
                    out = []
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return run


def repair(conversations: DataFrame) -> tuple[DataFrame, list[int | None]]:
    """Every edit of every conversation, and the ids of conversations that lie in several pieces.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. A row of the
    result is an edit: ``edit`` is its letter (Keep, Rerole, Delete, Insert), ``role``
    and ``text`` the turn after it, ``turn`` and ``was`` (the role) the row before it
    and ``fault`` what is wrong with it. All but deleted rows, in the order of
    ``conv_id``, ``piece`` and ``at``, are the repaired conversation. Null roles and texts
    count as one blank, null turns come first, and a null ``conv_id`` is a
    conversation of its own. A piece has its rows in order.
    """
    ship_package(conversations.sparkSession)
    order = ["conv_id", "at", "role", "text"]
    pieces = stored(turns(conversations).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("piece", F.spark_partition_id()))
    # At most two rows for each task.
    edges = pieces.drop("text", "turn").mapInArrow(_edges, _EDGES).orderBy("piece").collect()
    parts: dict = {}
    for row in edges:
        ways = [None if c < 0 else (c, r) for c, r in zip(row.costs, row.ranks)]
        parts.setdefault(row.conv_id, []).append((row.piece, [ways[i:i + 4] for i in range(0, 16, 4)]))
    ends, cut = {}, [c for c, held in parts.items() if len(held) > 1]
    for conv_id in cut:
        held = parts[conv_id]
        states = crossings([ways for _, ways in held])
        for i, (piece, _) in enumerate(held):
            ends[piece, conv_id] = states[i], states[i + 1], i == len(held) - 1
    return pieces.mapInArrow(_repair(ends), _EDITS), cut


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: counts, edits and hash of each conversation, read edit by edit."""
    names = ["turn", "was", "fault", "edit", "role", "text"]

    def rows():
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("conv_id", *names)))

    def summary(group):
        low = high = before = None
        distinct = illegal = cost = 0
        faults, audit, text = [0] * 4, [], hashlib.sha256()
        first = True
        for _, turn, was, fault, edit, role, said in group:
            audit.append(edit)
            cost += {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
            if edit != "I":
                faults[fault] += 1
                cost += TRUNCATED_COST if fault == TRUNCATED and edit != "D" else 0
                illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
                before = was[:1]
                if turn is not None and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
            if edit != "D":
                text.update(f"{'' if first else chr(10)}{role}:{said}".encode("utf-8", "replace"))
                first = False
        gaps = 0 if low is None else min(high - low + 1 - distinct, 2 ** 63 - 1)
        return gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), text.hexdigest()

    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    out = []
    for conv_id, group in groupby(rows(), itemgetter(0)):
        out.append((conv_id, *summary(group)))
        if len(out) == 5000:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=_SUMMARY_NAMES)
            out = []
    if out:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=_SUMMARY_NAMES)


_SUMMARY = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
            "audit string, repaired_sha256 string")
_SUMMARY_NAMES = [c.split()[0] for c in _SUMMARY.split(", ")]


def summarize_repairs(conversations: DataFrame) -> DataFrame:
    """A row for each conversation: its faults, the cost and letters of its edits, and a hash of the repaired text.

    ``gaps`` counts missing turn numbers and ``illegal`` the neighbours whose roles
    may not follow each other, both before the repair. A conversation in one piece is
    read where it lies; the edits of the few others are brought together in order.
    """
    edits, cut = repair(conversations)
    # Bounded by the number of tasks.
    split = F.coalesce(F.col("conv_id").isin([c for c in cut if c is not None]), F.lit(None in cut))
    order = ["conv_id", "piece", "at"]
    return (edits.where(~split).mapInArrow(_summaries, _SUMMARY)
            .union(edits.where(split).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_summaries, _SUMMARY)))
