"""Vectorised word hashes over Arrow text columns.

Texts arrive as Arrow arrays; all their words are found and hashed with NumPy
on the UTF-8 bytes, a few megabytes at a time, so neither the number of
Python-level steps nor the memory depends on how many words a text has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; longer texts are hashed in several steps.
STEP_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 1
#: A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words as runs of anything but ASCII white space.
UNSPACED = np.ones(256, dtype=bool)
UNSPACED[[32, *range(9, 14)]] = False

#: Words as runs of letters and digits; every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


@dataclass
class Words:
    """The words of some texts in order: byte range, hash and text index of each."""

    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    #: Hashes of the first k bytes of each word, for each k asked for.
    heads: dict[int, np.ndarray]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one more entry for the end).

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finaliser of splitmix64)."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different values in ascending order (by sorting, which is faster here than hashing them)."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), dtype=bool)
    keep[1:] = keys[1:] != keys[:-1]
    return keys[keep]


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the hash factor modulo 2**64."""
    out = np.full(max(count, 1), _FACTOR, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _hash_step(data: np.ndarray, inside: np.ndarray, firsts: np.ndarray, heads: tuple[int, ...]):
    """Words of one stretch of bytes; ``firsts`` are positions where a word can't go on."""
    joined = np.empty(len(data), dtype=bool)
    joined[0] = False
    joined[1:] = inside[:-1]
    joined[firsts] = False
    begins = inside & ~joined
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.zeros(0, np.uint64)
        return start, start, none, {k: none for k in heads}
    goes_on = np.zeros(len(data), dtype=bool)
    goes_on[:-1] = joined[1:] & inside[1:]
    end = np.flatnonzero(inside & ~goes_on) + 1
    place = np.arange(len(data), dtype=np.int64) - start[np.maximum(np.cumsum(begins) - 1, 0)]
    place[~inside] = 0
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = powers(int((end - start).max()))[place]
    terms *= data.astype(np.uint64) + np.uint64(1)
    terms[~inside] = 0
    np.cumsum(terms, out=total[1:])
    base = total[start]
    return start, end - start, mixed(total[end] - base), {k: mixed(total[np.minimum(start + k, end)] - base + np.uint64(k)) for k in heads}


def hash_pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of consecutive pieces that cover ``data``."""
    out, at = np.zeros(len(start), dtype=np.uint64), 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + STEP_BYTES, side="right")))
        begin, close = start[at:stop], end[at:stop]
        sizes = close - begin
        place = np.arange(begin[0], close[-1]) - np.repeat(begin, sizes)
        terms = powers(int(sizes.max()))[place] * (data[begin[0] : close[-1]].astype(np.uint64) + np.uint64(1))
        out[at:stop] = mixed(np.add.reduceat(terms, begin - begin[0]))
        at = stop
    return out


def find_words(column: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = UNSPACED, lower: bool = True, heads: tuple[int, ...] = ()) -> Words:
    """Find and hash every word of every text.

    ``word_bytes`` says which of the 256 byte values belong to words;
    ``lower`` folds A-Z to a-z first.  Equal words get equal hashes in every
    batch, task and run.
    """
    data, offsets = utf8(column)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    parts, at = [], 0
    while at < len(data):
        stop = min(at + STEP_BYTES, len(data))
        if stop < len(data):  # go on to the end of the word
            ahead = 4096
            while stop < len(data) and inside[stop]:
                gap = np.flatnonzero(~inside[stop : stop + ahead])
                stop = stop + int(gap[0]) if len(gap) else min(stop + ahead, len(data))
                ahead *= 2
        firsts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at
        start, length, hashes, head = _hash_step(data[at:stop], inside[at:stop], firsts, heads)
        parts.append((start + at, length, hashes, head))
        at = stop
    if not parts:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), {k: np.zeros(0, np.uint64) for k in heads})]
    start, length, hashes = (np.concatenate([p[i] for p in parts]) for i in range(3))
    return Words(start, length, hashes, np.searchsorted(offsets, start, side="right") - 1, {k: np.concatenate([p[3][k] for p in parts]) for k in heads})


def row_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = 8 * STEP_BYTES):
    """Split a text column into runs of rows of at most ``max_bytes`` (one row at least): yields ``(first, stop)``."""
    _, offsets = utf8(column)
    first = 0
    while first < len(column):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield first, stop
        first = stop
