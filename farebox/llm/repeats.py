"""Remove text that repeats, byte for byte, a long enough passage of an earlier document.

Repeats are found on the Burrows-Wheeler transform of the text. All strings of one
length that occur are intervals of its sorted suffixes; putting a character in
front of each gives the intervals of the next length. Going on in this way from
the empty string derives common prefixes by increasing length, and it stops at
the least length that counts as a repeat. Once strings of a few characters are
told apart, as many are put in front at once.

A transform of a whole corpus does not fit one task. Two equal strings of that
length hold the same characters, so both have the same smallest ``GRAM``-byte piece
by hash value. Neighbouring strings mostly share that piece and form one segment.
Segments with equal pieces meet in one task, where their transform is made, so
each task sees every occurrence of its strings. Segments whose piece occurs in one
document only have no repeat and are not sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.chunks import (
    CHUNK_BYTES, bucket_edges, chunk_count, chunk_of, joined_texts, mix, pack, pack_sorted, unpack, unpack_sorted,
)
from farebox.llm.tables import small, stored, table, texts
from farebox.session import ship_package

#: Bytes of the shortest string that counts as a repeat.
LENGTH = 50
#: Bytes of the pieces that bring equal strings together.
GRAM = 20
#: Bytes of segments whose transform is made at once; one piece's segments stay together.
BATCH = 1 << 18
#: Distinct repeated texts that may be broadcast.
BROADCAST_TEXTS = 1_000_000
_BLOCK = 1 << 14
#: Characters put in front of an interval at once, after the first ones.
_STRIDE = 7


def hashed(data: np.ndarray, at: np.ndarray | None, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position ``at``, or from every position, of padded ``data``."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    n = len(data) - max(length, 8) + 1
    out = None
    for k, offset in enumerate([*range(0, length - 8, 8), length - 8]):
        part = words[offset:offset + n] if at is None else words[at + offset]
        part = part * np.uint64((0x9E3779B97F4A7C15 * (2 * k + 1) | 1) % (1 << 64))
        if out is None:
            out = part
        else:
            out ^= out >> np.uint64(29)
            out += part
    return mix(out)


def segments(data: np.ndarray, starts: np.ndarray, length: int = LENGTH):
    """Runs of neighbouring strings of ``length`` bytes that share their smallest piece.

    A piece that recurs, as in a row of dashes, can stay the smallest for long. Runs
    are cut so that the first and the last string cover all bytes of a run.
    ``data`` holds the texts that begin at ``starts`` (with the end last).
    Returns each run's piece hash, first string and last string (by position),
    and text number. Strings never reach into the next text.
    """
    window = length - GRAM + 1
    pieces, firsts = [], []
    for at in range(0, max(0, len(data) - length + 1), _BLOCK):
        grams = hashed(data[at:at + _BLOCK + length - 1], None, GRAM)
        width = 1
        while 2 * width <= window:
            grams = np.minimum(grams[:len(grams) - width], grams[width:])
            width *= 2
        if width < window:
            grams = np.minimum(grams[:len(grams) - (window - width)], grams[window - width:])
        new = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        pieces.append(grams[new])
        firsts.append(new + at)
    if not pieces:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    piece, first = np.concatenate(pieces), np.concatenate(firsts)
    # Cut runs where texts begin and drop the strings that would reach over a text's end.
    cuts = starts[1:-1][starts[1:-1] < len(data) - length + 1]
    inner = np.searchsorted(first, cuts, side="right") - 1
    piece, first = np.r_[piece, piece[inner]], np.r_[first, cuts]
    order = np.argsort(first, kind="stable")
    piece, first = piece[order], first[order]
    last = np.r_[first[1:] - 1, len(data) - length]
    text = np.searchsorted(starts, first, side="right") - 1
    last = np.minimum(last, starts[text + 1] - length)
    parts = np.maximum(last - first + length + 1, 0) // (length + 1)
    run = np.repeat(np.arange(len(first)), parts)
    first = spans_at(np.zeros(len(parts), np.int64), parts) * (length + 1) + first[run]
    return mix(piece[run]), first, np.minimum(last[run], first + length), text[run]


def ranked(key: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``key``, numbers of at most ``width`` bits, and each one's rank, the same for equal ones.

    Key and place are sorted as one number if both fit into 64 bits.
    """
    bits = len(key).bit_length()
    if width + bits > 64:
        order = np.argsort(key)
        ordered = key[order]
    else:
        ordered = key << np.uint64(bits)
        ordered |= np.arange(len(key), dtype=np.uint64)
        ordered.sort()
        order = (ordered & np.uint64((1 << bits) - 1)).astype(np.intp)
        ordered >>= np.uint64(bits)
    rank = np.empty(len(key), np.uint32)
    steps = np.zeros(len(key), np.uint32)
    np.cumsum(ordered[1:] != ordered[:-1], out=steps[1:])
    rank[order] = steps
    return order, rank


def transform_groups(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For every position of the 0-terminated strings in ``data``, a number equal for equal ``length``-byte strings.

    ``starts`` are the strings' starts and the end of data. Positions with less
    than ``length`` bytes before the terminator have numbers of their own.
    """
    n = len(data)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    left = starts[owner + 1] - np.arange(n)  # with the terminator
    # Sort the suffixes by their first 5 bytes, then 10, and so on; ended ones by string.
    words = np.ndarray((n,), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,)).byteswap() >> np.uint64(24)
    shift = np.uint64(8) * np.maximum(5 - left, 0).astype(np.uint64)
    depth, bits = 5, n.bit_length()
    order, rank = ranked(words >> shift << shift, 40)
    while rank[order[-1]] < n - 1:
        following = np.r_[rank[depth:], np.zeros(min(depth, n), np.uint32)]
        ended = np.flatnonzero(left <= depth)
        following[ended] = owner[ended]
        order, rank = ranked(rank.astype(np.uint64) << np.uint64(bits) | following, 2 * bits)
        depth *= 2
    before = data[order - 1]  # the transform
    # Row r begins with a character put in front of the suffix in row extended[r].
    extended = np.argsort(before, kind="stable").astype(np.int32)
    head = data[order]
    border = np.r_[True, head[1:] != head[:-1]] | (head == 0)
    further = extended
    for _ in range(_STRIDE - 1):
        further = extended.take(further)
    wide, single = divmod(max(0, length - _STRIDE), _STRIDE)
    open_rows = np.flatnonzero(~border).astype(np.int32)
    for step in [extended] * (min(length, _STRIDE) - 1) + [further] * wide + [extended] * single:
        interval = np.cumsum(border, dtype=np.int32)
        new = interval.take(step.take(open_rows)) != interval.take(step.take(open_rows - 1))
        border[open_rows[new]] = True
        open_rows = open_rows[~new]
    groups = np.empty(n, np.int64)
    groups[order] = np.cumsum(border) - 1
    return groups


def earliest(contents: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Smallest document that holds the ``length``-byte string at each position of the terminated segments."""
    groups = transform_groups(contents, starts, length)
    first = np.full(int(groups.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, groups, np.repeat(docs, np.diff(starts)))
    return first[groups]


def spans_at(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def read_chunk(table: pa.Table):
    """A chunk's documents in a fixed order: ids, bytes (zero as 255, which UTF-8 never has) and starts."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    data, starts = joined_texts(table["text"])
    return table, table["id"].to_numpy(), data, starts


def offer_pieces(buckets: int, length: int):
    """Task: the distinct pieces of a chunk, for each bucket; the lowest bit tells those of several documents."""
    def run(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        _, ids, data, starts = read_chunk(table)
        piece, _, _, text = segments(data, starts, length)
        keys, shared, _ = distinct_pieces(piece, ids[text])
        keys |= shared
        edges = bucket_edges(keys, buckets)
        spans = [(b, s, e) for b, (s, e) in enumerate(zip(edges, edges[1:])) if s < e]
        return pa.table({"bucket": pa.array([b for b, _, _ in spans], pa.int32()),
                         "chunk": pa.array([chunk] * len(spans), pa.int32()),
                         "pieces": pa.array([pack_sorted(keys[s:e]) for _, s, e in spans], pa.binary())})

    return run


def distinct_pieces(piece: np.ndarray, docs: np.ndarray):
    """Sorted distinct pieces (lowest bit 0), whether each lies in several documents, and each run's place."""
    keys, places = np.unique(piece & ~np.uint64(1), return_inverse=True)
    low, high = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), np.iinfo(np.int64).min)
    np.minimum.at(low, places, docs)
    np.maximum.at(high, places, docs)
    return keys, (low != high).astype(np.uint64), places


def mark_shared(table: pa.Table) -> pa.Table:
    """Task: for every chunk's pieces of a bucket, one bit each: does it lie in several documents?"""
    rows = table.to_pydict()
    parts = [unpack_sorted(x) for x in rows["pieces"]]
    every = np.concatenate(parts)
    keys, places, counts = np.unique(every & ~np.uint64(1), return_inverse=True, return_counts=True)
    shared = counts > 1
    shared[places[(every & np.uint64(1)).astype(bool)]] = True
    marks, at = shared[places], np.cumsum([0, *map(len, parts)])
    return pa.table({"chunk": pa.array(rows["chunk"], pa.int32()), "bucket": pa.array(rows["bucket"], pa.int32()),
                     "size": pa.array([len(p) for p in parts], pa.int32()),
                     "marks": pa.array([np.packbits(marks[s:e]).tobytes() for s, e in zip(at, at[1:])], pa.binary())})


def send_segments(buckets: int, length: int):
    """Task: the segments of a chunk whose piece is shared, for each bucket of pieces.

    Equal segments of a chunk are sent once, for its smallest document. The
    others repeat that document and are sent as ``known`` spans, already found.
    """
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        out = {"bucket": [], "chunk": [], "pieces": [], "docs": [], "firsts": [], "counts": [], "bytes": [], "known": []}
        if docs.num_rows and marks.num_rows:
            chunk = docs["chunk"][0].as_py()
            _, ids, data, starts = read_chunk(docs)
            piece, first, last, text = segments(data, starts, length)
            _, _, places = distinct_pieces(piece, ids[text])
            marks = marks.sort_by("bucket")
            shared = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=n).astype(bool)
                                     for m, n in zip(marks["marks"].to_pylist(), marks["size"].to_pylist())])
            at = shared[places]
            piece, first, last, doc = piece[at] & ~np.uint64(1), first[at], last[at], ids[text[at]]
            # Its first and last string cover a segment, so they tell it apart.
            content = mix(hashed(data, first, length) + mix(hashed(data, last, length) + (last - first).astype(np.uint64)))
            order = np.lexsort((first, doc, content, piece))
            piece, first, last, doc, content = (x[order] for x in (piece, first, last, doc, content))
            lead = np.r_[True, (piece[1:] != piece[:-1]) | (content[1:] != content[:-1])][:len(piece)]
            least = doc[np.flatnonzero(lead)][np.cumsum(lead) - 1]
            repeat = doc > least
            send = ~repeat  # also later occurrences in the smallest document itself, which have their own answers
            known = np.stack([first[repeat], last[repeat] + length]).astype(np.int64)
            piece, first, last, doc = (x[send] for x in (piece, first, last, doc))
            edges = bucket_edges(piece, buckets)
            for b, (s, e) in enumerate(zip(edges, edges[1:])):
                extra = known if b == chunk % buckets else known[:, :0]
                if s < e or extra.size:
                    sizes = last[s:e] - first[s:e] + length
                    for name, value in zip(out, (b, chunk, pack_sorted(piece[s:e]), pack(doc[s:e]), pack(first[s:e]),
                                                 pack((last[s:e] - first[s:e] + 1).astype(np.int32)),
                                                 pa.compress(data[spans_at(first[s:e], sizes)].tobytes(), "zstd", asbytes=True),
                                                 pack(extra.ravel()))):
                        out[name].append(value)
        kinds = (pa.int32(), pa.int32(), *(pa.binary(),) * 6)
        return pa.table({k: pa.array(v, t) for (k, v), t in zip(out.items(), kinds)})

    return run


def find_repeats(length: int):
    """Task: spans of each chunk that repeat an earlier document, from the transforms of a bucket's segments."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        piece = np.concatenate([unpack_sorted(x) for x in rows["pieces"]])
        doc = np.concatenate([unpack(x, np.int64) for x in rows["docs"]])
        first = np.concatenate([unpack(x, np.int64) for x in rows["firsts"]])
        count = np.concatenate([unpack(x, np.int32) for x in rows["counts"]]).astype(np.int64)
        row = np.repeat(np.arange(len(rows["chunk"])), [len(x) // 8 for x in rows["pieces"]])
        packed = [np.sum(unpack(x, np.int32), dtype=np.int64) + len(x) // 4 * (length - 1) for x in rows["counts"]]
        data = np.frombuffer(b"".join(pa.decompress(x, int(n), "zstd", asbytes=True) if n else b""
                                      for x, n in zip(rows["bytes"], packed)), np.uint8)
        size = count + length - 1
        begin = np.cumsum(size) - size
        order = np.argsort(piece, kind="stable")
        cuts = np.flatnonzero(np.r_[True, piece[order][1:] != piece[order][:-1], True]) if len(piece) else [0]
        done = [[unpack(x, np.int64).reshape(2, -1)] for x in rows["known"]]
        total, at = np.r_[0, np.cumsum(size[order] + 1)], 0
        while at < len(piece):
            to = cuts[max(np.searchsorted(cuts, at, side="right"),
                          np.searchsorted(total[cuts], total[at] + BATCH, side="right") - 1)]
            part = order[at:to]
            at = to
            # Equal segments share one place in the transform, under their smallest document.
            sizes = size[part]
            ends = begin[part] + sizes - length
            content = mix(hashed(data, begin[part], length) + mix(hashed(data, ends, length) + sizes.astype(np.uint64)))
            _, lead, same = np.unique(content, return_index=True, return_inverse=True)
            least = np.full(len(lead), np.iinfo(np.int64).max)
            np.minimum.at(least, same, doc[part])
            width = sizes[lead] + 1
            starts = np.r_[0, np.cumsum(width)]
            text = np.zeros(starts[-1], np.uint8)
            held = data[spans_at(begin[part][lead], width - 1)]
            text[spans_at(starts[:-1], width - 1)] = np.where(held == 0, 255, held)
            by = earliest(text, starts, least, length)
            # Strings of every segment that start in a document before its own, joined to spans.
            counts = count[part]
            string = spans_at(starts[:-1][same], counts)
            hit = by[string] < np.repeat(doc[part], counts)
            place = spans_at(first[part], counts)
            owner = np.repeat(np.arange(len(part)), counts)
            edge = np.r_[True, owner[1:] != owner[:-1]]
            opens = np.flatnonzero(hit & (edge | np.r_[True, ~hit[:-1]]))
            closes = np.flatnonzero(hit & np.r_[edge[1:] | ~hit[1:], True])
            to_row = row[part][owner[opens]]
            by_row = np.argsort(to_row, kind="stable")
            found = np.stack([place[opens], place[closes] + length])[:, by_row]
            names, begins = np.unique(to_row[by_row], return_index=True)
            for name, s, e in zip(names, begins, np.r_[begins[1:], len(by_row)]):
                done[name].append(found[:, s:e])
        return pa.table({"chunk": pa.array(rows["chunk"], pa.int32()),
                         "spans": pa.array([pack(np.concatenate(x, axis=1).ravel()) for x in done], pa.binary())})

    return run


def cut_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """Task: a chunk's documents with the bytes that are left and the maximal spans that went."""
    out = {"id": [], "n_bytes": [], "kept": [], "spans": []}
    if docs.num_rows:
        _, ids, data, starts = read_chunk(docs)
        change = np.zeros(len(data) + 1, np.int32)
        for x in spans["spans"].to_pylist():
            first, end = unpack(x, np.int64).reshape(2, -1)
            np.add.at(change, first, 1)
            np.add.at(change, end, -1)
        gone = np.cumsum(change[:-1]) > 0
        for doc_id, s, e in zip(ids, starts, starts[1:]):
            here = gone[s:e]
            turns = np.flatnonzero(np.diff(np.r_[False, here, False]))
            for column, value in zip(out.values(), (doc_id, e - s, data[s:e][~here].tobytes(), turns.tolist())):
                column.append(value)
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
    return pa.table({k: pa.array(v, t) for (k, v), t in zip(out.items(), kinds)})


def remove_repeats(docs: DataFrame, length: int = LENGTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every document without the bytes that a ``length``-byte string of an earlier document covers.

    Returns ``doc_id``, ``n_bytes``, the remaining bytes ``kept`` and ``spans``,
    the removed runs as alternating start and end offsets. Texts count as
    UTF-8, null as empty. "Earlier" means a smaller doc_id; rows without one
    come last, and rows that share one do not count as repeats of each other.
    Whole texts that repeat are settled first, so that a large group of copies
    is searched once.
    """
    ship_package(docs.sparkSession)
    keyed = texts(docs).select(F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("id"), "text",
                               F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), "text").alias("g"))
    copies = stored(keyed.groupBy("h", "g").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                    .where("least < most").drop("most"))
    marked = keyed.join(small(copies, BROADCAST_TEXTS), ["h", "g"], "left")
    count = chunk_count(keyed, chunk_bytes)
    own = marked.where("least is null or id = least").select("id", "text", chunk_of(count, "id", "h"))
    offered = own.groupBy("chunk").applyInArrow(offer_pieces(count, length), "bucket int, chunk int, pieces binary")
    marks = offered.groupBy("bucket").applyInArrow(mark_shared, "chunk int, bucket int, size int, marks binary")
    sent = own.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(
        send_segments(count, length), "bucket int, chunk int, pieces binary, docs binary, firsts binary, "
        "counts binary, bytes binary, known binary")
    found = sent.groupBy("bucket").applyInArrow(find_repeats(length), "chunk int, spans binary")
    cut = own.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        cut_spans, "id bigint, n_bytes bigint, kept binary, spans array<bigint>")
    size = F.octet_length("text").cast("bigint")
    again = marked.where("id > least").select(
        "id", size.alias("n_bytes"), F.when(size < length, F.encode("text", "utf-8")).otherwise(F.lit(b"")).alias("kept"),
        F.when(size < length, F.array().cast("array<bigint>")).otherwise(F.array(F.lit(0).cast("bigint"), size)).alias("spans"))
    return cut.union(again).select(F.nullif("id", F.lit(2 ** 63 - 1)).alias("doc_id"), "n_bytes", "kept", "spans")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without strings of 50 bytes from earlier documents."""
    return remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.floor(F.size("spans") / 2).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
