"""Near-duplicate documents by an exact set-similarity join on word shingles.

Shingle hashes are dealt to segments of the hash range.  Two sets that are alike
differ in at most H shingles, so of H + 1 + spare segments at least spare + 1
hold the same shingles in both: sets that share no segment need no comparison.
How many segments there are depends on the size band.  Which segments are looked
up depends on their cost: each set leaves out as many as ``spare`` of its most
crowded ones (those that everyone shares), which can't hide a pair, because
the cheapest segment that two alike sets share is among the costliest ``spare``
of neither.  Of the pairs that meet, most are ruled out by sketches in which each
shingle flips one bit: sets differ in at least as many shingles as their sketches
do in bits.  The others are compared shingle by shingle.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.grouped import components
from tripflow.llm.packed import packed_texts
from tripflow.session import stored
from tripflow.llm.words import distinct, find_words, mixed, row_slices

_STEP = np.uint64(0x9E3779B97F4A7C15)

#: A signature's mark is its level times this, plus the segments its set may still leave out.
_MARK = 4096


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text in ascending order.

    A shingle is ``words`` consecutive words, A-Z as a-z; a text with fewer
    words has one, all of them; a text without words (or null) has none.
    """
    found = find_words(texts)
    counts = np.bincount(found.text, minlength=len(texts))
    length = np.minimum(counts, words)[found.text]
    ends = np.cumsum(counts)[found.text]
    place = np.arange(len(found.hash))
    hashes = mixed(found.hash + length.astype(np.uint64))
    for ahead in range(1, words):
        more = place + ahead < np.minimum(place + length, ends)
        hashes[more] = mixed(hashes[more] * _STEP + found.hash[place[more] + ahead])
    begins = place + length <= ends
    cuts = np.cumsum(np.bincount(found.text[begins], minlength=len(texts)))[:-1]
    return [distinct(x) for x in np.split(hashes[begins], cuts)] if len(texts) else []


def set_name(shingles: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


#: Longs in a sketch of a set.
SKETCH = 16


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits flipped once for each shingle that a hash puts there."""
    bits = np.bincount((mixed(shingles) >> np.uint64(20)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view("<i8")


def _may_be_alike(percent: int, a: str, b: str) -> Column:
    """Whether sizes and sketches of two sets (columns ``n_*``, ``sketch_*``) allow the similarity; never wrongly false."""
    apart = reduce(Column.__add__, (F.bit_count(F.get(f"sketch_{a}", i).bitwiseXOR(F.get(f"sketch_{b}", i))) for i in range(SKETCH)))
    sizes = F.col(f"n_{a}") + F.col(f"n_{b}")
    close = F.least(f"n_{a}", f"n_{b}") * 100 >= F.greatest(f"n_{a}", f"n_{b}") * percent
    return close & (apart * (100 + percent) <= sizes * (100 - percent))


class Bands:
    """Size bands for a similarity of ``percent`` hundredths.

    Sets that are alike lie in one band or in two that follow each other.  Level
    b joins the sets of band b with each other and with those of band b - 1.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent, self.tops = percent, [0]
        while self.tops[-1] < largest:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 100 // percent))

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tops, sizes)

    def differences(self, level: int) -> int:
        """The most shingles in which two alike sets of the level differ."""
        return 2 * self.tops[level] * (100 - self.percent) // (100 + self.percent)

    def spare(self, level: int) -> int:
        """Segments that a set may leave out; alike sets share more than that, chance neighbours seldom do."""
        return min(max(min(4, self.tops[level] // 10), self.differences(level) // 4), _MARK - 1)

    def segments(self, level: int) -> int:
        return self.differences(level) + 1 + self.spare(level)


def set_signatures(shingles: np.ndarray, bands: Bands) -> list[tuple[int, int, np.ndarray]]:
    """(level, segments it may still leave out, signatures) for both levels of a set.

    Empty segments cost the most of all, so they are left out first.
    """
    out, own = [], int(bands.of(np.array([len(shingles)]))[0])
    for level in (own, own + 1):
        if not len(shingles) or not bands.differences(level):
            continue  # here only equal sets are alike
        count, spare = bands.segments(level), bands.spare(level)
        segment = ((shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(segment, prepend=-1))  # shingles are sorted, and so are their segments
        sums = np.add.reduceat(mixed(shingles), first)
        empty = np.setdiff1d(np.arange(count), segment[first], assume_unique=True) if len(first) < count - spare else np.zeros(0, np.int64)
        missing = count - len(first)
        places = np.concatenate([segment[first], empty[spare:]])
        content = np.concatenate([sums, np.zeros(max(0, len(empty) - spare), np.uint64)])
        salt = mixed(places.astype(np.uint64) + np.uint64(level << 40))
        out.append((level, max(0, spare - missing), mixed(content * _STEP + salt)))
    return out


def _names(words: int):
    def name(batches):
        for batch in batches:
            for first, stop in row_slices(batch.column("text")):
                sets = shingle_sets(batch.column("text")[first:stop], words)
                names = [set_name(x) if len(x) else None for x in sets]
                sketches = pa.array([set_sketch(x) for x in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:stop], pa.array(map(len, sets), pa.int64()), pa.array(names, pa.int64()), sketches], ["doc_id", "n_shingles", "name", "sketch"]
                )

    return name


def _signatures(words: int, percent: int):
    def sign(batches):
        bands = Bands(percent)
        for batch in batches:
            seen = set()  # equal sets sign once in a batch
            for first, stop in row_slices(batch.column("text")):
                names, marks, signatures = [], [], []
                for shingles in shingle_sets(batch.column("text")[first:stop], words):
                    name = set_name(shingles)
                    if name in seen:
                        continue
                    seen.add(name)
                    for level, spare, own in set_signatures(shingles, bands):
                        signatures.append(own)
                        names.append(np.full(len(own), name))
                        marks.append(np.full(len(own), level * _MARK + spare, np.int32))
                if signatures:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signatures).view(np.int64)), pa.array(np.concatenate(names)), pa.array(np.concatenate(marks))], ["signature", "name", "mark"])

    return sign


def _shared(batches):
    """Of rows sorted by signature and name: those whose signature another name has too, once each."""
    held, given = None, False  # the last row, which waits for the next batch unless it was given out
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        new = np.ones(len(rows), dtype=bool)
        for column in ("signature", "name"):
            values = rows.column(column).to_numpy()
            new[1:] &= values[1:] == values[:-1]
        new[1:] = ~new[1:]
        rows = rows.filter(pa.array(new))
        signature = rows.column("signature").to_numpy()
        meets = np.zeros(len(rows), dtype=bool)
        same = signature[1:] == signature[:-1]
        meets[1:] |= same
        meets[:-1] |= same
        last_meets = bool(meets[-1]) or (given and len(rows) == 1)
        if given:
            meets[0] = False
        yield rows.filter(pa.array(meets))
        held, given = rows.slice(len(rows) - 1), last_meets


def _alike(words: int, percent: int):
    """Of pairs with both texts, the ones whose similarity is high enough."""

    def compare(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = {}
                for side in ("a", "b"):
                    for name, size, packed in zip(*(part.column(c).to_pylist() for c in (side, f"size_{side}", f"packed_{side}")), strict=True):
                        if name not in texts:
                            texts[name] = pa.decompress(packed, size, codec="zstd", asbytes=True)
                sets = dict(zip(texts, shingle_sets(pa.array(texts.values(), pa.binary()), words), strict=True))
                keep = []
                for a, b in zip(part.column("a").to_pylist(), part.column("b").to_pylist(), strict=True):
                    both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    keep.append(100 * both >= percent * (len(sets[a]) + len(sets[b]) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links, itself included.  Documents without words link with nothing; nor do
    rows without a doc_id, whose component is null.  Repeated rows and equal
    texts are one set and always linked.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(texts.mapInArrow(_names(words), "doc_id long, n_shingles long, name long, sketch array<long>"), "sets")
    signed = texts.where("doc_id is not null").select("text").mapInArrow(_signatures(words, percent), "signature long, name long, mark int")
    shared = stored(signed.repartition("signature").sortWithinPartitions("signature", "name").mapInArrow(_shared, "signature long, name long, mark int"), "shared")

    crowd = shared.groupBy("signature").agg(F.count("*").alias("crowd"))
    cost = F.row_number().over(Window.partitionBy("name", "mark").orderBy(F.desc("crowd"), "signature"))
    looked_up = stored(shared.join(crowd, "signature").withColumn("cost", cost).where(f"cost > mark % {_MARK}").select("signature", "name", "crowd"), "looked-up")

    # Copies of one set are combined where they lie, before anything is dealt out by name.
    different = sets.where("doc_id is not null and name is not null").groupBy("name")
    different = different.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    met = stored(different.join(looked_up.select("name").distinct(), "name"), "met")

    def told(which: str) -> DataFrame:
        return met.select(F.col("name").alias(which), F.col("n").alias(f"n_{which}"), F.col("sketch").alias(f"sketch_{which}"))

    def compared(pairs: DataFrame) -> DataFrame:
        """Pairs of names to those that are alike, by their texts."""
        pairs = stored(pairs, "pairs")
        needed = met.join(pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct(), "name").select("doc_id", "name")
        packed = packed_texts(texts).join(needed, "doc_id").dropDuplicates(["name"])
        packed = stored(packed.select("name", "size", "packed"), "texts")

        def side(which: str) -> DataFrame:
            return packed.select(*(F.col(c).alias(n) for c, n in (("name", which), ("size", f"size_{which}"), ("packed", f"packed_{which}"))))

        return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_alike(words, percent), "a long, b long")

    # First every set is compared with the most widely shared one it meets under each signature ...
    reach = looked_up.groupBy("name").agg(F.sum("crowd").alias("reach"))
    leaders = looked_up.join(reach, "name").groupBy("signature").agg(F.max_by("name", F.struct("reach", "name")).alias("a"))
    pairs = looked_up.join(leaders, "signature").select("a", F.col("name").alias("b")).where("a <> b").distinct()
    pairs = pairs.join(told("a"), "a").join(told("b"), "b").where(_may_be_alike(percent, "a", "b")).select("a", "b")
    links = stored(compared(pairs), "links")
    classes = stored(components(links), "classes")
    # ... then with all it meets that are in other classes still.
    placed = looked_up.join(classes, looked_up["name"] == classes["id"], "left").select("signature", "name", F.coalesce("component", "name").alias("class"))
    mixed_up = placed.groupBy("signature").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("signature")
    mixed_up = stored(mixed_up, "mixed-up")
    left = placed.join(mixed_up, "signature").withColumnRenamed("name", "a").join(told("a"), "a")
    right = left.select("signature", *(F.col(c).alias(n) for c, n in (("a", "b"), ("class", "other"), ("n_a", "n_b"), ("sketch_a", "sketch_b"))))
    rest = left.join(right, (left["signature"] == right["signature"]) & (F.col("class") < F.col("other")) & _may_be_alike(percent, "a", "b"))
    classes = components(links.union(compared(rest.select("a", "b").distinct())))

    placed = sets.join(classes, sets["name"] == classes["id"], "left").select("doc_id", "n_shingles", F.coalesce("component", "name").alias("class"))
    # Stored, because joins with an aggregation on one side can't be split where a class is very large.
    placed = stored(placed, "placed")
    lowest = stored(placed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("lowest")), "lowest")
    return placed.join(lowest, "class", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id")).alias("component_id"))
