"""Corpus-wide lookups for text processed in chunks.

Some operators need a figure about each of a text's many small parts (its word
pairs, its short strings) that only the whole corpus can tell. A row for each
part would shuffle many times the text. Instead documents are grouped into
chunks, and a chunk sends the hashes of its distinct parts to buckets of the hash
range, one packed array for each bucket. A bucket merges the arrays of all
chunks and answers each in the order it came in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text of a chunk in bytes; a longer document has a chunk that is as long.
CHUNK_BYTES = 8 << 20


def chunk_count(docs: DataFrame, size: int = CHUNK_BYTES) -> int:
    """Chunks of about ``size`` bytes that the texts of ``docs`` make."""
    return max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // size))


def chunk_of(count: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int").alias("chunk")


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = x ^ x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def bucket_edges(keys: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` equal parts of the hash range starts and ends in sorted ``keys``."""
    step = (1 << 64) // count
    return np.r_[0, np.searchsorted(keys, np.array([i * step for i in range(1, count)], np.uint64)), len(keys)]


def pack(values: np.ndarray) -> bytes:
    """Integers as byte planes: the high bytes of small numbers lie together and compress to nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    # A copy that lies in order is written out several times faster.
    return np.ascontiguousarray(planes).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=keys.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def joined_texts(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and where each text starts and ends."""
    texts = column.cast(pa.large_binary()).combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]
