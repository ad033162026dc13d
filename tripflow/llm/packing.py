"""Packing documents into training sequences by minimum bin slack.

What fits together depends on lengths alone, and there are no more different
lengths than tokens in a sequence.  So the number of pieces of each length is
counted over the whole corpus, and bins are planned on those counts: each bin
takes the longest piece left and, by subset sums on a bitset, the combination
of other lengths that fills it best.  A combination is used as often as the
counts allow.  The plan stays small whatever the corpus holds; every piece then
finds its own place in it from its rank among pieces of its length.

Where the order of the documents matters, as after mixing sources, the corpus is
cut into stretches.  Within one, every sequence begins with the oldest piece left
and is filled with what fits best among the next few.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.grouped import groups
from tripflow.llm.running import with_total_before
from tripflow.session import stored
from tripflow.llm.tokens import WordwiseTokenizer

#: Id that ends every document.
END = 0

#: Sequences in a stretch that is packed in order, about.
STRETCH = 512

#: Pieces among which a sequence that is packed in order finds its filling.
AHEAD = 256


@dataclass
class Combination:
    """Lengths that share a sequence, in order, and how many sequences are filled so."""

    lengths: list[int]
    times: int


def fullest(capacity: int, counts: dict[int, int]) -> list[int]:
    """The multiset of the available lengths with the greatest sum up to ``capacity``.

    Bit s of the bitset says that a sum of s can be reached; longer pieces are
    tried first and the search ends at a perfect fill, which keeps short, easily
    placed pieces for later bins.
    """
    everything = (1 << (capacity + 1)) - 1
    reach, steps = 1, []
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        left, chunk = min(counts[length], capacity // length), 1
        while left:  # 1, 2, 4, ... copies at a time reach every number of copies
            chunk = min(chunk, left)
            steps.append((reach, length, chunk))
            reach |= (reach << (length * chunk)) & everything
            left -= chunk
            chunk *= 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, []
    for before, length, chunk in reversed(steps):
        if not before >> total & 1:
            total -= length * chunk
            chosen += [length] * chunk
    return sorted(chosen, reverse=True)


def plan_bins(counts: dict[int, int], capacity: int) -> Iterator[Combination]:
    """Combinations that together use up ``counts`` (length: pieces), fullest bins first."""
    left = {length: n for length, n in counts.items() if n}
    while left:
        longest = max(left)
        left[longest] -= 1
        lengths = [longest, *fullest(capacity - longest, {x: n for x, n in left.items() if n})]
        left[longest] += 1
        used = {x: lengths.count(x) for x in set(lengths)}
        times = min(left[x] // n for x, n in used.items())
        for x, n in used.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
        yield Combination(lengths, times)


class Places:
    """Where the pieces of each length go: their rank gives sequence and offset."""

    def __init__(self, plan: Iterator[Combination]):
        rows: dict[int, list[tuple[int, int, int]]] = {}
        self.sequences = 0
        for combination in plan:
            offset = 0
            for length in combination.lengths:
                rows.setdefault(length, []).append((combination.times, self.sequences, offset))
                offset += length
            self.sequences += combination.times
        self.tables = {length: tuple(np.array(x, dtype=np.int64) for x in zip(*own, strict=True)) for length, own in rows.items()}
        self.ends = {length: np.cumsum(times) for length, (times, _, _) in self.tables.items()}

    def of(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of each piece, given its rank from 0."""
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order])) + 1
        for group in np.split(order, cuts) if len(order) else []:
            length = int(lengths[group[0]])
            times, first, place = self.tables[length]
            slot = np.searchsorted(self.ends[length], ranks[group], side="right")
            sequence[group] = first[slot] + ranks[group] - (self.ends[length][slot] - times[slot])
            offset[group] = place[slot]
        return sequence, offset


def fill_in_order(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; no sequence begins before an older piece has its place."""
    sequence, offset = np.full(len(lengths), -1, np.int64), np.zeros(len(lengths), np.int64)
    waiting: dict[int, deque[int]] = {}
    read = held = number = 0
    for oldest, length in enumerate(lengths):
        if sequence[oldest] >= 0:
            continue
        while read < len(lengths) and held < AHEAD:
            waiting.setdefault(lengths[read], deque()).append(read)
            read, held = read + 1, held + 1
        chosen = [waiting[length].popleft()]
        counts = {x: len(own) for x, own in waiting.items() if own}
        chosen += [waiting[x].popleft() for x in fullest(capacity - length, counts)]
        end = 0
        for i in sorted(chosen):
            sequence[i], offset[i] = number, end
            end += lengths[i]
        for x in {lengths[i] for i in chosen}:
            if not waiting[x]:
                del waiting[x]
        held, number = held - len(chosen), number + 1
    return sequence, offset


def _pieces(tokenizer_dir: str, capacity: int, with_ids: bool, kept: tuple[str, ...] = ()):
    def cut(batches):
        tokenizer, task, seen = WordwiseTokenizer(tokenizer_dir), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ids, offsets = tokenizer.encode(batch.column("text"))
            totals = np.diff(offsets) + 1
            number = -(-totals // capacity)
            doc = np.repeat(np.arange(len(totals)), number)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
            head = totals - (number - 1) * capacity  # the first piece takes what is over
            start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[doc], capacity)
            ends = [ids[offsets[d] + s : min(offsets[d] + s + n, offsets[d + 1])] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
            last = piece == number[doc] - 1
            tail = np.array([END], "<u4").tobytes()
            crc = [zlib.crc32(tail, c) if end else c for c, end in zip((zlib.crc32(x.astype("<u4").tobytes()) for x in ends), last.tolist(), strict=True)]
            # Rank of each piece among those of its length in this task.
            order = np.argsort(length, kind="stable")
            sizes, firsts, repeats = np.unique(length[order], return_index=True, return_counts=True)
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - np.repeat(firsts - seen[sizes], repeats)
            seen[sizes] += repeats
            columns = [batch.column("doc_id").take(pa.array(doc)), piece.astype(np.int32), start, length, np.array(crc, np.int64), np.full(len(doc), task), place]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]
            if with_ids:
                columns.append(pa.array([[*x.tolist(), END] if end else x.tolist() for x, end in zip(ends, last.tolist(), strict=True)], pa.list_(pa.int32())))
                names.append("ids")
            columns += [batch.column(c).take(pa.array(doc)) for c in kept]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [*names, *kept])

    return cut


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, as few as possible.

    Reads ``doc_id`` and ``text`` of ``docs`` and returns a row per piece:
    doc_id, piece (from 0), start (tokens of the document before it), length,
    ids_crc32, sequence_id and offset, plus the token ids themselves with
    ``with_ids``.  A document is its token ids and an end id.  One longer than
    a sequence is cut into full pieces, of which the first may be shorter.
    A null text is an empty one and takes one token; repeated rows are packed
    like any others, a null doc_id is kept; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task long, place long" + ", ids array<int>" * with_ids
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_dir, capacity, with_ids), schema), "pieces")
    counted = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    # At most `capacity` rows reach the driver.
    counts = {r["length"]: r["pieces"] for r in counted.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_bins(counts, capacity)))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.select("task", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))

    def place(batches):
        for batch in batches:
            ranks = batch.column("before").to_numpy() + batch.column("place").to_numpy()
            sequence, offset = places.value.of(batch.column("length").to_numpy(), ranks)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return pieces.join(ranks, ["task", "length"]).mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids + ", sequence_id long, offset long"
    )


def pack_in_order(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048) -> DataFrame:
    """Like :func:`pack_documents`, but sequences follow the order of the documents.

    That is the order in which the files hold them, or that of the partitions if
    ``docs`` is not read straight from files.  A piece strays from its place by a
    few hundred pieces at most.  Each stretch of the corpus may end in a few
    sequences with room left.
    """
    row = F.monotonically_increasing_id().alias("row")
    try:
        placed = docs.select("doc_id", "text", F.input_file_name().alias("file"), F.input_file_block_start().alias("block"), row)
    except AnalysisException:  # rows joined from several tables come from no one file
        placed = docs.select("doc_id", "text", F.lit("").alias("file"), F.lit(0).cast("long").alias("block"), row)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task long, place long, file string, block long, row long"
    pieces = stored(placed.mapInArrow(_pieces(tokenizer_dir, capacity, False, ("file", "block", "row")), schema), "pieces")
    pieces = pieces.withColumn("run", F.shiftright("row", 8))
    # File numbers that outgrow their leading zeros make longer names.
    runs = pieces.groupBy(F.length("file").alias("digits"), "file", "block", "run").agg(F.sum("length").alias("tokens"))
    runs = with_total_before(runs, ["digits", "file", "block", "run"], "tokens", "turn")
    runs = runs.select("file", "block", "run", "turn", F.floor(F.col("turn") / (capacity * STRETCH)).alias("stretch"))

    def fill(batches):
        for table in groups(batches, ["stretch"]):
            sequence, offset = fill_in_order(table.column("length").to_pylist(), capacity)
            table = table.select([*kept, "stretch"]).append_column("sequence", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from table.combine_chunks().to_batches()

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    filled = stored(
        pieces.join(runs, ["file", "block", "run"])
        .select(*kept, "stretch", "turn", "row")
        .repartition("stretch")
        .sortWithinPartitions("stretch", "turn", "row", "piece")
        .mapInArrow(fill, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, stretch long, sequence long, offset long"),
        "filled",
    )
    sizes = filled.groupBy("stretch").agg((F.max("sequence") + 1).alias("sequences"))
    firsts = with_total_before(sizes, ["stretch"], "sequences", "first").select("stretch", "first")
    return filled.join(firsts, "stretch").select(*kept, (F.col("first") + F.col("sequence")).alias("sequence_id"), "offset")
