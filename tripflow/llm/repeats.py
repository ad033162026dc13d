"""Removing passages that occur earlier in the corpus.

Every string of ``window`` bytes that starts at an earlier place in the corpus
too is found exactly, without sorting all suffixes.  As in induced sorting, a
sample of positions stands for the rest: each window is represented by the
smallest-hashed short substring in it, so equal windows have equal
representatives at equal offsets.  Consecutive windows with one representative
form a segment, about one for forty bytes.  Spark's disk-backed sort brings
segments with one representative together in corpus order.  Segments that are
equal settle all their windows at once.  Where different segments share a
representative, they are cut into blocks of windows at set distances from it, and
blocks that share the bytes common to all their windows are compared likewise.
Only where such blocks differ are single windows sorted as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.packed import packed_texts, unpacked
from tripflow.session import stored
from tripflow.llm.words import mixed, row_slices, utf8

#: Bytes of the short substrings that represent windows.
GRAM = 24
STEP = 1 << 20


def _rolling(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all substrings of each size, built from those of 1, 2, 4, ... bytes."""
    parts = {size: None for size in sizes}
    covered = dict.fromkeys(sizes, 0)
    level, span = mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while True:
        for size in sizes:
            if size & span:
                at = covered[size]
                count = max(len(data) - size + 1, 0)
                piece = level[at : at + count]
                parts[size] = piece.copy() if parts[size] is None else mixed(parts[size][:count] * np.uint64(0x9E3779B97F4A7C15) + piece)
                covered[size] += span
        if span * 2 > max(sizes) or len(level) <= span:
            return [np.zeros(0, np.uint64) if covered[s] < s else parts[s][: max(len(data) - s + 1, 0)] for s in sizes]
        level, span = mixed(level[:-span] * np.uint64(0xD1342543DE82EF95) + level[span:]), span * 2


def _representatives(grams: np.ndarray, reach: int) -> np.ndarray:
    """For each run of ``reach`` substrings the position of its smallest hash, the leftmost if tied."""
    best, span = np.arange(len(grams)), 1
    while span < reach:
        by = min(span, reach - span)
        left, right = best[:-by], best[by:]
        best = np.where(grams[left] <= grams[right], left, right)
        span += by
    return best


def _segments(data: np.ndarray, offsets: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(position, windows, way to the representative, its hash, content) of the segments of all texts, some at a time."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at = 0
    while at + window <= len(data):
        stop = min(len(data), at + STEP + window - 1)
        grams, windows = _rolling(data[at:stop], (GRAM, window))
        starts = np.arange(at, at + len(windows))
        chosen = _representatives(grams, window - GRAM + 1)[: len(windows)]
        inside = starts + window <= ends[starts]
        new = np.ones(len(windows), dtype=bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | ~inside[:-1]
        first = np.flatnonzero(new & inside)
        boundary = np.flatnonzero(np.append(new | ~inside, True))
        last = boundary[np.searchsorted(boundary, first, side="right")] - 1
        yield first + at, last - first + 1, chosen[first] - first, grams[chosen[first]], mixed(windows[first] * np.uint64(31) + windows[last] + (last - first).astype(np.uint64))
        at += len(windows)


def _first_in_batch(keys: tuple[np.ndarray, ...], ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each row is the first of those with its keys, in the order of ids and places."""
    order = np.lexsort((place, ids, *reversed(keys)))
    first = np.ones(len(order), dtype=bool)
    first[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    # A document that is there twice is not its own copy.
    twin = np.zeros(len(order), dtype=bool)
    twin[1:] = (ids[order[1:]] == ids[order[:-1]]) & (place[order[1:]] == place[order[:-1]])
    out = np.empty(len(order), dtype=bool)
    out[order] = first | twin
    return out


_ROW = "group_key long, content long, doc_id long, start long, windows int, anchor int, repeated boolean"
_MARK = "doc_id long, start long, windows int, anchor int, repeated boolean"


def _rows(group, content, ids, start, windows, anchor, repeated) -> pa.RecordBatch:
    columns = [np.asarray(group).view(np.int64), np.asarray(content).view(np.int64), ids, start, windows.astype(np.int32), anchor.astype(np.int32), repeated]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group_key", "content", "doc_id", "start", "windows", "anchor", "repeated"])


def _settled(group, content, ids, start, windows, anchor) -> Iterator[pa.RecordBatch]:
    """Rows for the sort; what has an earlier copy in the batch is known to repeat and travels as joined stretches."""
    first = _first_in_batch((group, content), ids, start)
    yield _rows(group[first], content[first], ids[first], start[first], windows[first], anchor[first], np.zeros(first.sum(), bool))
    ids, start, windows = ids[~first], start[~first], windows[~first]
    if len(ids):
        order = np.lexsort((start, ids))
        ids, start, windows = ids[order], start[order], windows[order]
        begins = np.ones(len(ids), dtype=bool)
        begins[1:] = (ids[1:] != ids[:-1]) | (start[1:] != start[:-1] + windows[:-1])
        at = np.flatnonzero(begins)
        total = np.add.reduceat(windows, at)
        spread = mixed(ids[at].view(np.uint64) + start[at].view(np.uint64))
        yield _rows(spread, spread, ids[at], start[at], total, np.zeros(len(at)), np.ones(len(at), bool))


def _cut_segments(window: int):
    def cut(batches):
        for batch in batches:
            for first, stop in row_slices(batch.column("text"), 4 * STEP):
                data, offsets = utf8(batch.column("text")[first:stop])
                ids = batch.column("doc_id")[first:stop].to_numpy()
                found = list(_segments(data, offsets, window))
                if found:
                    position, windows, anchor, group, content = (np.concatenate(x) for x in zip(*found, strict=True))
                    text = np.searchsorted(offsets, position, side="right") - 1
                    yield from _settled(group, content, ids[text], position - offsets[text], windows, anchor)

    return cut


def _hashes_at(data: np.ndarray, *wanted: tuple[int, np.ndarray]) -> list[np.ndarray]:
    """For each (size, positions) the hashes of the substrings of that size there."""
    sizes = tuple({size for size, _ in wanted})
    out = [np.empty(len(positions), dtype=np.uint64) for _, positions in wanted]
    for at in range(0, len(data), STEP):
        here = [np.flatnonzero((positions >= at) & (positions < at + STEP)) for _, positions in wanted]
        if any(map(len, here)):
            hashes = dict(zip(sizes, _rolling(data[at : at + STEP + max(sizes) - 1], sizes), strict=True))
            for result, (size, positions), rows in zip(out, wanted, here, strict=True):
                result[rows] = hashes[size][positions[rows] - at]
    return out


def _cut_open(window: int, block: int):
    """Cut the stretches that are still open into blocks of at most ``block`` windows.

    Blocks end at multiples of ``block`` before the representative, so equal
    windows lie in blocks at the same place.  All windows of such a block have
    ``window - block + 1`` bytes in common, which make its group.
    """

    def cut(batches):
        for batch in batches:
            texts = unpacked(batch.column("size"), batch.column("packed"))
            for first, stop in row_slices(texts, 4 * STEP):
                part = batch.slice(first, stop - first)
                data, offsets = utf8(texts[first:stop])
                runs = np.diff(part.column("starts").offsets.to_numpy())
                base, end, ids = (np.repeat(x, runs) for x in (offsets[:-1], offsets[1:], part.column("doc_id").to_numpy()))
                start, windows, anchor = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("starts", "counts", "anchors"))
                keep = base + start + windows + window - 1 <= end
                base, ids, start, windows, anchor = (x[keep] for x in (base, ids, start, windows, anchor))
                if not len(ids):
                    continue
                farthest = anchor // block
                blocks = farthest - (anchor - windows + 1) // block + 1
                base, ids, start, windows, anchor, farthest = (np.repeat(x, blocks) for x in (base, ids, start, windows, anchor, farthest))
                nearest = anchor - block * (farthest - np.arange(len(ids)) + np.repeat(np.cumsum(blocks) - blocks, blocks))
                low, high = np.maximum(nearest - block + 1, 0), np.minimum(nearest, windows - 1)
                at = base + start
                if block == 1:
                    group = content = _hashes_at(data, (window, at + low))[0]
                else:
                    group, left, right = _hashes_at(data, (window - block + 1, at + nearest), (window, at + low), (window, at + high))
                    content = mixed(left * np.uint64(31) + right + (high - low).astype(np.uint64))
                yield from _settled(group, content, ids, start + low, high - low + 1, np.zeros(len(ids)))

    return cut


def _later_copies(batches):
    """Rows sorted by group, content and corpus order to the repeated ones, and those left open.

    A row is repeated if an earlier one has its content.  The first row of a
    content stays open if its group holds other contents too.
    """
    names = ["group_key", "content", "doc_id", "start", "windows", "anchor", "repeated"]
    before = None  # last row of the stream so far; whether its group has several contents; first row of that group
    for batch in batches:
        group, content, ids, start, windows, anchor, known = (batch.column(c).to_numpy(zero_copy_only=False) for c in names)
        if not len(group):
            continue
        last = before["last"] if before else (~group[0], 0, 0, -1)
        previous = [np.concatenate([[last[i]], c[:-1]]) for i, c in enumerate((group, content, ids, start))]
        new_group = group != previous[0]
        new_content = new_group | (content != previous[1])
        twin = ~new_content & (ids == previous[2]) & (start == previous[3])
        number = np.cumsum(new_group)
        several = np.zeros(number[-1] + 1, dtype=bool)
        several[number[new_content & ~new_group]] = True
        if before and before["several"]:
            several[0] = True
        left_open = new_content & several[number] & ~known
        repeated = known | (~new_content & ~twin)
        out = repeated | left_open
        parts = [ids[out], start[out], windows[out], anchor[out], repeated[out]]
        if before and several[0] and not before["several"]:  # the group's first row came in an earlier batch
            parts = [np.append(p, np.array(v, p.dtype)) for p, v in zip(parts, (*before["first"], False), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(p) for p in parts], ["doc_id", "start", "windows", "anchor", "repeated"])
        heads = np.flatnonzero(new_group)
        before = {
            "last": (group[-1], content[-1], ids[-1], start[-1]),
            "several": bool(several[number[-1]]),
            "first": (ids[heads[-1]], start[heads[-1]], windows[heads[-1]], anchor[heads[-1]]) if len(heads) else before["first"],
        }


def _cut_text(window: int):
    """Take the marked stretches out of each text."""

    def cut(batches):
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            data, offsets = utf8(unpacked(batch.column("size"), batch.column("packed")))
            for i, (starts, counts) in enumerate(zip(batch.column("starts"), batch.column("counts"), strict=True)):
                text = data[offsets[i] : offsets[i + 1]]
                gone = np.zeros(len(text) + 1, dtype=np.int32)
                if starts.is_valid and len(text):
                    begin = np.minimum(starts.values.to_numpy(), len(text))
                    np.add.at(gone, begin, 1)
                    np.add.at(gone, np.minimum(begin + counts.values.to_numpy() + window - 1, len(text)), -1)
                marked = np.cumsum(gone[:-1]) > 0
                kept.append(text[~marked].tobytes())
                sizes.append(len(text))
                removed.append(int(marked.sum()))
                spans.append(int((marked[1:] & ~marked[:-1]).sum() + marked[:1].sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return cut


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that starts earlier too.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one; strings may overlap and are judged on the input.  Returns doc_id,
    n_bytes, n_removed, n_spans (stretches removed) and kept, the UTF-8 bytes
    left.  A null text counts as empty.  Rows that share a doc_id are taken for
    one document; rows without one can't be ordered, are compared with nothing
    and stay whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def compared(rows: DataFrame) -> DataFrame:
        """Sort equal contents together, in corpus order, and mark the later ones."""
        keys = ["group_key", "content", "doc_id", "start"]
        sorted_rows = rows.repartition("group_key").sortWithinPartitions(*keys)
        return sorted_rows.mapInArrow(_later_copies, _MARK)

    def by_document(marks: DataFrame) -> DataFrame:
        return marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("marks")).select(
            "doc_id", F.col("marks.start").alias("starts"), F.col("marks.windows").alias("counts"), F.col("marks.anchor").alias("anchors")
        )

    def recut(pieces: DataFrame, block: int) -> DataFrame:
        """Compare what the pieces leave open again, in smaller ones."""
        still_open = packed_texts(known).join(by_document(pieces.where("not repeated")), "doc_id")
        return compared(still_open.select("doc_id", "size", "packed", "starts", "counts", "anchors").mapInArrow(_cut_open(window, block), _ROW))

    known = texts.where("doc_id is not null and octet_length(text) >= " + str(window))
    segments = stored(compared(known.mapInArrow(_cut_segments(window), _ROW)), "segments")
    blocks = stored(recut(segments, window // 5 + 1), "blocks")
    windows = recut(blocks, 1)
    repeated = segments.where("repeated").union(blocks.where("repeated")).union(windows.where("repeated"))
    marked = packed_texts(texts).join(by_document(repeated), "doc_id", "left").select("doc_id", "size", "packed", "starts", "counts")
    return marked.mapInArrow(_cut_text(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
