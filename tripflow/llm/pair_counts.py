"""Counts for pairs of small numbers, held densely under a minimal perfect hash.

Every different pair gets a place of its own among as many places as there are
pairs, at about three bits each.  A level of the hash sends each pair to a bit;
pairs that are alone at theirs stay there, and the rest go on to the next level.
The place is the number of set bits before.  Counts are then plain vectors, which
tasks fill and add up without sorting pairs again, and the pair stored at a
place proves that a look-up found its own.

Pairs are dealt to a fixed number of shards by hash, so that shards are built
apart, and a part of them can be used at a time where all would not fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.grouped import groups, runs
from tripflow.session import stored
from tripflow.llm.words import mixed

SHARDS = 256

#: Most vectors of a shard that one task adds up is their number divided by this.
BRANCHES = 64

_SALT = np.uint64(0x9E3779B97F4A7C15)


def shard_of(pairs: np.ndarray) -> np.ndarray:
    return (mixed(pairs.view(np.uint64) + _SALT) >> np.uint64(56)).astype(np.int64)


def _bit(pairs: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    return (mixed(pairs.view(np.uint64) * np.uint64(3) + np.uint64(level)) % np.asarray(sizes, np.uint64)).astype(np.int64)


def build_levels(pairs: np.ndarray) -> list[np.ndarray]:
    """For different pairs, the bits of each level, a multiple of 64 of them."""
    levels = []
    while len(pairs):
        size = 64 * (1 + 3 * len(pairs) // 128)
        at = _bit(pairs, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        pairs = pairs[~alone[at]]
    return levels


class PerfectHash:
    """Places of pairs from 0, shard by shard, for the shards it is given (bit words and level sizes of each)."""

    def __init__(self, shards: dict[int, tuple[np.ndarray, np.ndarray]]):
        depth = max((len(sizes) for _, sizes in shards.values()), default=0)
        self.sizes, self.begins, at = np.zeros((SHARDS, depth), np.int64), np.zeros((SHARDS, depth), np.int64), 0
        for shard, (_, sizes) in sorted(shards.items()):
            self.sizes[shard, : len(sizes)] = sizes
            self.begins[shard, : len(sizes)] = at + np.cumsum(sizes) - sizes
            at += sizes.sum()
        self.words = np.concatenate([np.zeros(0, np.uint64), *(words for _, (words, _) in sorted(shards.items()))])
        set_bits = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(set_bits) - set_bits
        self.count = int(set_bits.sum())

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair, or -1 for one of another shard; an unknown pair may get any."""
        out, left, shard = np.full(len(pairs), -1), np.arange(len(pairs)), shard_of(pairs)
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[shard[left], level] > 0]
            own = shard[left]
            bit = self.begins[own, level] + _bit(pairs[left], level, self.sizes[own, level])
            word, mask = self.words[bit >> 6], np.uint64(1) << (bit & 63).astype(np.uint64)
            found = word & mask != 0
            out[left[found]] = self.before[bit[found] >> 6] + np.bitwise_count(word[found] & (mask[found] - np.uint64(1)))
            left = left[~found]
        return out


@dataclass
class PairCounts:
    """Counts of all pairs in some shards."""

    hash: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair; 0 for pairs of other shards or never counted."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64)
        places = self.hash.places(pairs)
        return np.where((places >= 0) & (self.pairs[places] == pairs), self.counts[places], 0)


def _built(batches):
    for group in groups(batches, ["shard"]):
        pairs = group.column("pair").to_numpy()
        levels = build_levels(pairs)
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        sizes, shard = np.array([len(x) for x in levels]), group.column("shard")[0].as_py()
        ordered = np.empty_like(pairs)
        ordered[PerfectHash({shard: (words, sizes)}).places(pairs)] = pairs
        yield pa.RecordBatch.from_pydict({"shard": [shard], "sizes": [sizes], "words": [words.tobytes()], "pairs": [ordered.tobytes()]}, pa.schema(
            [("shard", pa.int32()), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("pairs", pa.binary())]
        ))


_VECTOR = pa.schema([("shard", pa.int32()), ("branch", pa.int32()), ("counts", pa.binary())])


def _added(batches):
    """Vectors of equal shard and branch, sorted by these, to their sum."""
    key, total = None, None
    for batch in batches:
        for own, part in runs(batch, ["shard", "branch"]):
            vectors = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column("counts")]
            if own != key and key is not None:
                yield pa.RecordBatch.from_pylist([{"shard": key[0], "branch": key[1], "counts": total.tobytes()}], _VECTOR)
            total = sum(vectors, np.zeros_like(vectors[0]) if own != key else total)
            key = own
    if key is not None:
        yield pa.RecordBatch.from_pylist([{"shard": key[0], "branch": key[1], "counts": total.tobytes()}], _VECTOR)


def slices(sizes: dict[int, int], most: int) -> Iterator[list[int]]:
    """Shards in groups that hold at most ``most`` pairs together, one shard at least."""
    some, held = [], 0
    for shard, size in sorted(sizes.items()):
        if some and held + size > most:
            yield some
            some, held = [], 0
        some, held = [*some, shard], held + size
    if some:
        yield some


def _hash_of(rows: list) -> PerfectHash:
    return PerfectHash({r["shard"]: (np.frombuffer(r["words"], "<u8"), np.array(r["sizes"])) for r in rows})


def _filled(known: PerfectHash, sizes: dict[int, int]):
    """Partial counts to one dense vector for each shard and task."""

    def fill(batches):
        total = np.zeros(known.count, np.int64)
        for batch in batches:
            np.add.at(total, known.places(batch.column("pair").to_numpy()), batch.column("count").to_numpy())
        if total.any():
            vectors = np.split(total, np.cumsum(list(sizes.values()))[:-1])
            branch = TaskContext.get().partitionId() % BRANCHES
            yield pa.RecordBatch.from_pylist([{"shard": s, "branch": branch, "counts": v.tobytes()} for s, v in zip(sizes, vectors, strict=True)], _VECTOR)

    return fill


class CountTable:
    """Counts of pairs, added up from ``partial`` rows (shard, pair, count) and kept in the shared folder.

    ``parts`` gives them again, at most ``most`` pairs at a time (or one shard).
    """

    def __init__(self, partial: DataFrame, most: int = 1 << 22):
        different = partial.select("shard", "pair").distinct().repartition("shard").sortWithinPartitions("shard")
        hashes = stored(different.mapInArrow(_built, "shard int, sizes array<long>, words binary, pairs binary"), "pair-hashes")
        # One row for each shard.
        sizes = {r["shard"]: r["n"] // 8 for r in hashes.select("shard", F.octet_length("pairs").alias("n")).collect()}
        self.parts_of = list(slices(sizes, most))
        self.tables = []
        for some in self.parts_of:
            own = {s: sizes[s] for s in some}
            known = _hash_of(hashes.where(F.col("shard").isin(some)).select("shard", "sizes", "words").collect())
            vectors = partial.where(F.col("shard").isin(some)).select("pair", "count").mapInArrow(_filled(known, own), "shard int, branch int, counts binary")
            for branch in (F.col("branch"), F.lit(0)):  # the vectors of each branch first, then their sums
                vectors = vectors.withColumn("branch", branch).repartition("shard", "branch").sortWithinPartitions("shard", "branch")
                vectors = vectors.mapInArrow(_added, "shard int, branch int, counts binary")
            self.tables.append(stored(hashes.join(vectors.drop("branch"), "shard"), "pair-counts"))

    def parts(self) -> Iterator[PairCounts]:
        for table in self.tables:
            rows = sorted(table.collect(), key=lambda r: r["shard"])
            pairs, counts = (np.concatenate([np.frombuffer(r[c], np.int64) for r in rows]) for c in ("pairs", "counts"))
            yield PairCounts(_hash_of(rows), pairs, counts)
