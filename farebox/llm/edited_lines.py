"""Find lines of ten words or more that differ from an earlier one in up to a fifth of their words.

One edit touches at most three of a line's word triples. A line of ``n`` words
that is within ``n // 5`` edits of another so shares all but ``3 * (n // 5)`` of
its triples with it. Lines with more triples that occur nowhere else have no
partner. For the others, triples are put into one order for the whole corpus, rare
ones first: then two near lines always share one of their first
``3 * (n // 5) + 1``. Lines that meet there are compared by their edit distance.
"""

from __future__ import annotations

from itertools import accumulate
from operator import ne, sub

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.chunks import bucket_edges, chunk_count, chunk_of, joined_texts, mix, pack_sorted, unpack_sorted
from farebox.llm.tables import BROADCAST_KEYS, small, stored

#: Words of the shortest line that may have two edits.
LONG_WORDS = 10
#: Text of a chunk in bytes: a chunk's triples take many times its text.
_CHUNK_BYTES = 4 << 20
#: Bytes of the longest word that is hashed together with others, eight bytes at a time.
_WORD_BYTES = 32
#: Numbers of 64 bits that tell two lines of up to some hundred words apart.
_SIGNS = 8
#: Words that are hashed at once.
_BLOCK = 1 << 14
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first 0 to 8 bytes of eight.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def edit_bound(a: int, b: int) -> int:
    """Edits that lines of ``a`` and ``b`` words may be apart: one for every five words of the shorter."""
    return min(a, b) // 5


def plain_edits(x: list[str], y: list[str]) -> int:
    """Edits that make ``y`` of ``x``, which is not longer, if all missing words are put in at the best one place."""
    more = len(y) - len(x)
    late = list(map(ne, x, y[more:]))
    return more + sum(late) + min(map(sub, accumulate(map(ne, x, y), initial=0), accumulate(late, initial=0)))


def within_edits(a: str, b: str) -> bool:
    """Whether the word edit distance of two lines is within their bound; a bit of a number stands for a word of ``a``."""
    x, y = a.split(" "), b.split(" ")
    bound = edit_bound(len(x), len(y))
    if abs(len(x) - len(y)) > bound:
        return False
    # Most near lines have words replaced or a few missing together, which is told much faster.
    if plain_edits(*sorted((x, y), key=len)) <= bound:
        return True
    places: dict[str, int] = {}
    for i, word in enumerate(x):
        places[word] = places.get(word, 0) | 1 << i
    every, top = (1 << len(x)) - 1, 1 << len(x) - 1
    more, less, distance = every, 0, len(x)
    for left, word in zip(range(len(y) - 1, -1, -1), y):
        same = places.get(word, 0)
        down = same | less
        across = ((same & more) + more ^ more) | same
        up, fall = less | every & ~(across | more), more & across
        distance += bool(up & top) - bool(fall & top)
        if distance - left > bound:
            return False
        up, fall = (up << 1 | 1) & every, fall << 1 & every
        more, less = fall | every & ~(down | up), up & down
    return distance <= bound


def word_hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every word of ``data``; each ends before a position of ``ends``."""
    begin = np.r_[0, ends + 1][:len(ends)]
    sizes = ends - begin
    # Every position as a number of the eight bytes from there.
    eight = np.ndarray(len(data) + 1, "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,))
    out = np.empty(len(ends), np.uint64)
    for first in range(0, len(ends), _BLOCK):
        start, size = begin[first:first + _BLOCK], sizes[first:first + _BLOCK]
        made = mix((eight[start] & _FIRST_BYTES[np.minimum(size, 8)]) + _BASE * size.astype(np.uint64))
        for at in range(8, _WORD_BYTES, 8):
            more = np.flatnonzero(size > at)
            made[more] = mix(made[more] + mix(eight[start[more] + at] & _FIRST_BYTES[np.minimum(size[more] - at, 8)]))
        for i in np.flatnonzero(size > _WORD_BYTES):
            made[i] = xxhash.xxh64_intdigest(data[start[i]:start[i] + size[i]])
        out[first:first + _BLOCK] = made
    return out


def triples(table: pa.Table):
    """For a chunk's lines: their numbers of words, each triple's hash and line, and the words' hashes."""
    data, starts = joined_texts(table["text"])
    # Every line ends with a blank of its own.
    ends = np.flatnonzero(data == 32)
    size = np.diff(np.searchsorted(ends, starts))
    words = word_hashes(data, ends)
    line = np.repeat(np.arange(len(size), dtype=np.int32), size)
    # Triples are hashed all along the text; those that run into the next line are left out.
    whole = line[2:] == line[:-2]
    keys = mix(words[:-2] + mix(words[1:-1] + mix(words[2:])))[whole]
    return size, keys, line[:-2][whole], words


def spare_bits(chunks: int) -> int:
    """Low bits of a hash that triples can do without when they are counted, in whole bytes.

    Those left tell sixteen times as many triples apart as the corpus has. Two that
    still look alike count as one that is common, which hides no partner.
    """
    return max(0, 64 - 8 * -(-((chunks * _CHUNK_BYTES // 4).bit_length() + 4) // 8))


def shortened(keys: np.ndarray, spare: int) -> np.ndarray:
    return keys >> np.uint64(spare) << np.uint64(spare)


def by_start(keys: np.ndarray, spare: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` by all but their ``spare`` low bits, and the keys in it without those bits."""
    low = np.uint64((1 << spare) - 1)
    if len(keys) > int(low):
        brief = shortened(keys, spare)
        order = np.argsort(brief)
        return order, brief[order]
    # Positions fit in the low bits: plain numbers are sorted several times faster than an order is found.
    both = np.sort(shortened(keys, spare) | np.arange(len(keys), dtype=np.uint64))
    return (both & low).astype(np.int64), both & ~low


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """A column of lists that hold ``values`` one after the other."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values.view(np.int64)))


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value of sorted keys starts, and how often it occurs."""
    start = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
    return start, np.diff(start, append=len(ordered))


def offer_triples(buckets: int, spare: int):
    """Task: the distinct triples of a chunk and how often each occurs (255 for more), for each bucket."""
    def run(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        keys = np.sort(shortened(triples(table)[1], spare))
        start, times = runs(keys)
        keys, times = keys[start], np.minimum(times, 255).astype(np.uint8)
        edges = bucket_edges(keys, buckets)
        spans = [(b, s, e) for b, (s, e) in enumerate(zip(edges, edges[1:])) if s < e]
        return pa.table({"bucket": pa.array([b for b, _, _ in spans], pa.int32()),
                         "chunk": pa.array([chunk] * len(spans), pa.int32()),
                         "keys": pa.array([pack_sorted(keys[s:e]) for _, s, e in spans], pa.binary()),
                         "times": pa.array([times[s:e].tobytes() for _, s, e in spans], pa.binary())})

    return run


def rate_triples(spare: int):
    """Task: for every chunk's triples of a bucket, how common they are: 0 for a single one, then by powers of two."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        parts = [unpack_sorted(x) for x in rows["keys"]]
        order, brief = by_start(np.concatenate(parts), spare)
        start, held = runs(brief)
        times = np.add.reduceat(np.frombuffer(b"".join(rows["times"]), np.uint8)[order], start, dtype=np.int64)
        common = np.empty(len(order), np.uint8)
        common[order] = np.repeat(np.ceil(np.log2(times)).astype(np.uint8), held)
        at = np.cumsum([0, *map(len, parts)])
        return pa.table({"chunk": pa.array(rows["chunk"], pa.int32()), "bucket": pa.array(rows["bucket"], pa.int32()),
                         "common": pa.array([common[s:e].tobytes() for s, e in zip(at, at[1:])], pa.binary())})

    return run


def signatures(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``_SIGNS`` numbers for each line: whether an odd number of its words falls on each of their bits.

    One edit takes away a word and adds one at most, so it changes two bits at most.
    """
    bits, begin, out = 64 * _SIGNS, np.r_[0, np.cumsum(size)], [np.zeros((0, _SIGNS), np.int64)]
    for at in range(0, len(size), 4096):
        part = size[at:at + 4096]
        bit = (words[begin[at]:begin[at + len(part)]] >> np.uint64(40)).astype(np.int64) % bits
        odd = np.bincount(np.repeat(np.arange(len(part)), part) * bits + bit, minlength=bits * len(part)) & 1
        out.append(np.packbits(odd.astype(bool).reshape(-1, bits), axis=1).view(np.int64))
    return np.concatenate(out)


def halves(place: pa.ChunkedArray) -> np.ndarray:
    """Places as two columns of 64 bits that sort alike, since Spark compares whole numbers much faster than decimals."""
    parts = [np.frombuffer(x.buffers()[1], np.int64).reshape(-1, 2)[x.offset:x.offset + len(x)] for x in place.chunks if len(x)]
    both = np.concatenate([np.zeros((0, 2), np.int64), *parts])
    return np.stack([both[:, 1], both[:, 0] ^ np.int64(-2 ** 63)])


def whole_place(high: str, low: str) -> Column:
    """The place that :func:`halves` made two columns of."""
    upper = F.col(high).cast("decimal(19,0)") * F.lit(str(2 ** 64)).cast("decimal(20,0)")
    return (upper.cast("decimal(38,0)") + (F.col(low).cast("decimal(19,0)") + F.lit(str(2 ** 63)).cast("decimal(19,0)"))
            ).cast("decimal(38,0)")


def choose_triples(spare: int):
    """Task: a chunk's lines that may have a partner, with the first of their triples that others hold too."""
    def run(lines: pa.Table, rated: pa.Table) -> pa.Table:
        out = {"high": pa.array([], pa.int64()), "low": pa.array([], pa.int64()),
               "line": pa.array([], pa.string()), "n": pa.array([], pa.int32()),
               "signs": pa.array([], pa.list_(pa.int64())), "keys": pa.array([], pa.list_(pa.int64()))}
        if lines.num_rows and rated.num_rows:
            size, keys, line, words = triples(lines)
            order, brief = by_start(keys, spare)
            common = np.repeat(np.frombuffer(b"".join(rated.sort_by("bucket")["common"].to_pylist()), np.uint8), runs(brief)[1])
            line = line[order]
            touched = 3 * (size // 5)
            single = np.bincount(line[common == 0], minlength=len(size))
            hopeful = single <= touched
            held = np.flatnonzero(hopeful)
            # Only the few lines that may have a partner have their triples put in order.
            left = (common > 0) & hopeful[line]
            keys, common, line = keys[order[left]], common[left], line[left]
            order = np.lexsort((keys, common, line))
            keys, line = keys[order], line[order]
            rank = np.arange(len(line)) - np.searchsorted(line, np.arange(len(size)))[line]
            chosen = rank <= (touched - single)[line]
            keys, line = keys[chosen], line[chosen]
            order = np.lexsort((keys, line))
            keys, line = keys[order], line[order]
            new = np.r_[True, (keys[1:] != keys[:-1]) | (line[1:] != line[:-1])][:len(keys)]
            keys, line = keys[new], line[new]
            signs = signatures(words[np.repeat(hopeful, size)], size[held])
            kept = lines.take(pa.array(held))
            high, low = halves(kept["place"])
            out = {"high": pa.array(high), "low": pa.array(low),
                   "line": pc.binary_slice(kept["text"].cast(pa.binary()), 0, -1).cast(pa.string()),
                   "n": pa.array(size[held], pa.int32()), "signs": lists(signs.ravel(), np.full(len(held), _SIGNS)),
                   "keys": lists(keys, np.bincount(line, minlength=len(size))[held])}
        return pa.table(out)

    return run


def edited_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``place`` of the lines that are within their bound of edits from an earlier one.

    ``lines`` holds distinct lines of ``LONG_WORDS`` words or more as ``place`` and ``line``;
    the texts of ``docs``, which they come from, tell how many chunks to make.
    """
    ended = lines.select("place", F.concat("line", F.lit(" ")).alias("text"))
    count = chunk_count(docs, _CHUNK_BYTES)
    spare = spare_bits(count)
    own = ended.select("place", "text", chunk_of(count, "place"))
    offered = own.groupBy("chunk").applyInArrow(offer_triples(count, spare), "bucket int, chunk int, keys binary, times binary")
    rated = offered.groupBy("bucket").applyInArrow(rate_triples(spare), "chunk int, bucket int, common binary")
    held = stored(own.groupBy("chunk").cogroup(rated.groupBy("chunk")).applyInArrow(
        choose_triples(spare), "high bigint, low bigint, line string, n int, signs array<bigint>, keys array<bigint>"))
    place = ["high", "low"]
    text = held.select(*place, "line")

    @F.pandas_udf("boolean")
    def verified(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([within_edits(p, q) for p, q in zip(x, y)], dtype=bool)

    def alike(signs, other):
        """Whether a line and another, whose columns ``other`` names, may be within their bound of each other."""
        bits = sum(F.bit_count(F.col(s).bitwiseXOR(F.col(other(s)))) for s in signs)
        # A replaced word changes two bits, a missing one changes one bit and the length.
        earlier = (F.col(other("high")) < F.col("high")) | (
            (F.col(other("high")) == F.col("high")) & (F.col(other("low")) < F.col("low")))
        return (earlier & (bits + F.abs(F.col("n") - F.col(other("n"))) <= 2 * F.floor(F.least("n", other("n")) / 5)))

    def near(pairs):
        """The lines of ``pairs`` that are within their bound of the one at ``high_`` and ``low_``."""
        # Both joins read the texts alike, by the names they are stored under, so that they are shuffled once.
        a, b = text.alias("a"), text.alias("b")
        return (pairs.distinct().alias("p")
                .join(a, (F.col("p.high") == F.col("a.high")) & (F.col("p.low") == F.col("a.low")))
                .join(b, (F.col("p.high_") == F.col("b.high")) & (F.col("p.low_") == F.col("b.low")))
                .where(verified("a.line", "b.line")).select("p.high", "p.low").distinct())

    # Most near lines are close to the earliest line of a triple. Two numbers are enough to compare with that one;
    # bits that fall together cancel out alike for all lines, so an edit still changes two at most.
    folded = [F.expr(f"aggregate(slice(signs, {at}, {_SIGNS // 2}), 0L, (x, y) -> x ^ y)").alias(f"s{i}")
              for i, at in enumerate((1, _SIGNS // 2 + 1))]
    brief = [*place, "n", "s0", "s1"]
    by_key = Window.partitionBy("key").orderBy(*place)
    whole_key = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    keys = held.select(*place, "n", *folded, "keys").select(*brief, F.explode("keys").alias("key"))
    met = keys.select(*brief, "key", F.lag(F.struct(*brief)).over(by_key).alias("last"),
                      F.nth_value(F.struct(*brief), 1).over(whole_key).alias("first"), F.row_number().over(by_key).alias("at"))
    # The third line of a triple tells that it has more than the two that are compared here.
    tried = stored(met.select(*place, F.when(F.col("at") == 3, F.col("key")).alias("key"),
                              *(F.when(alike(("s0", "s1"), f"{c}.{{}}".format), F.struct(f"{c}.high", f"{c}.low")).alias(c)
                                for c in ("first", "last")))
                   .where("first is not null or last is not null or key is not null").distinct())

    def partner(pairs, c):
        return pairs.where(F.col(c).isNotNull()).select(*place, F.col(f"{c}.high").alias("high_"), F.col(f"{c}.low").alias("low_"))

    soon = stored(near(partner(tried, "first")))
    # Copies of copies drift away from the earliest line, but mostly stay close to the one before them.
    later = tried.where("not last <=> first").join(small(soon, BROADCAST_KEYS), place, "left_anti")
    soon = stored(soon.union(near(partner(later, "last"))))
    # The others meet every earlier line, where a triple has any but the earliest.
    found = small(soon.withColumn("found", F.lit(True)), BROADCAST_KEYS)
    marked = held.join(found, place, "left").withColumn("open", F.col("found").isNull())
    several = small(tried.where("key is not null").select("key"), BROADCAST_KEYS)
    crowded = stored(marked.where("open").select(F.explode("keys").alias("key")).join(several, "key", "left_semi").distinct())
    signs = [f"s{i}" for i in range(_SIGNS)]
    full = (marked.select(*place, "n", "open", "signs", "keys", F.posexplode("keys").alias("at", "key"))
            .select(*place, "n", "open", "signs", "key", F.expr("get(keys, at - 1)").alias("before"))
            .join(small(crowded, BROADCAST_KEYS), "key", "left_semi")
            .select("key", "before", *place, "n", "open", *(F.col("signs")[i].alias(s) for i, s in enumerate(signs))))
    partners = full.drop("open").withColumnsRenamed({c: f"{c}_" for c in ("key", "before", *place, "n", *signs)})
    # Two lines that also share the triple before this one have met there.
    new = F.coalesce(F.col("before") != F.col("before_"), F.lit(True))
    pairs = full.where("open").join(partners, (F.col("key") == F.col("key_")) & alike(signs, "{}_".format) & new)
    every = soon.union(near(pairs.select(*place, "high_", "low_")))
    return every.distinct().select(whole_place("high", "low").alias("place"))
