"""Near-copies among vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned under which the signs of a vector's components make a
balanced binary code, so that near vectors differ in few bits.  Codes are cut
into short parts, one hash table for each; two near vectors agree in at least
one part almost surely.  Vectors that meet in a table are compared by their
original components.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.grouped import components, groups, local_roots
from tripflow.session import stored
from tripflow.llm.vectors import matrix, sample_vectors, usable_vectors

#: Rows of a table entry that are compared at once; larger entries are dealt to pairs of blocks.
BLOCK_ROWS = 1000


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """The rotation that brings unit vectors closest to the corners of the cube."""
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(units.T @ np.where(units @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def table_layout(rows: int, threshold: float, width: int, missed: float = 0.001) -> tuple[int, int]:
    """Bits of a code part, and how many tables keep the share of missed pairs below ``missed``.

    Parts grow with the logarithm of the number of rows, so that table entries
    stay about as full.  A bit agrees with the probability that a random plane
    doesn't part two vectors at the threshold angle.
    """
    bits = min(width, 24, max(4, round(math.log2(max(rows, 2))) - 8))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - agree))


def _links(threshold: float):
    def compare(batches):
        for group in groups(batches, ["table", "entry", "left", "right"]):
            ids, codes = group.column("vec_id").to_numpy(), matrix(group.column("codes"))
            table, left, right = (group.column(c)[0].as_py() for c in ("table", "left", "right"))
            vectors = matrix(group.column("embedding")).astype(np.float64)
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            close = units @ units.T >= threshold - 1e-9
            block = group.column("block").to_numpy()
            close &= np.triu(np.ones_like(close), 1) if left == right else (block[:, None] == left) & (block == right)
            a, b = np.nonzero(close)
            norms = np.linalg.norm(vectors, axis=1)
            new = ~(codes[a, :table] == codes[b, :table]).any(1)  # pairs that no earlier table has brought together
            new &= (vectors[a] * vectors[b]).sum(1) / (norms[a] * norms[b]) >= threshold
            a, b = a[new], b[new]
            links = np.bincount(np.concatenate([a, b]), minlength=len(ids))
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            roots = ids[order][local_roots(len(ids), place[a], place[b])[place]]
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(roots[some])], ["vec_id", "links", "root"])

    return compare


def link_vectors(table: DataFrame, threshold: float = 0.9, sample: int = 20_000) -> DataFrame:
    """Group the vectors whose cosine reaches ``threshold``.

    Returns for each row of ``table``: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable by links, itself
    included) and kept (true for one vector of each component).  Pairs are never
    listed: each comparison of two blocks gives link counts and a spanning tree.
    Vectors that can't be compared (see ``usable_vectors``) link with nothing.
    """
    vectors = usable_vectors(table).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    fitted_on = sample_vectors(vectors, sample)
    everything = table.select("vec_id")
    if not len(fitted_on):
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = fitted_on.shape[1]
    bits, tables = table_layout(vectors.count(), threshold, width)
    parts = width // bits
    rotations = [learn_rotation(fitted_on, seed) for seed in range(-(-tables // parts))]

    def encode(batches):
        for batch in batches:
            points = matrix(batch.column("embedding")).astype(np.float64)
            codes = [
                ((points @ rotation)[:, p * bits : (p + 1) * bits] >= 0) @ (1 << np.arange(bits))
                for rotation in rotations for p in range(parts)
            ][:tables]
            codes = np.stack(codes, axis=1).astype(np.int32)
            codes = pa.ListArray.from_arrays(np.arange(len(points) + 1, dtype=np.int32) * tables, pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, "codes"])

    coded = stored(vectors.mapInArrow(encode, "vec_id long, embedding array<float>, codes array<int>"), "codes")
    entries = coded.select("*", F.posexplode("codes").alias("table", "entry"))
    full = stored(entries.groupBy("table", "entry").count().where(F.col("count") > BLOCK_ROWS), "full")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_ROWS).cast("int")
    dealt = (
        entries.join(full, ["table", "entry"], "left")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("table", "entry", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "vec_id", "embedding", "codes")
    )
    keys = ["table", "entry", "left", "right"]
    found = stored(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(threshold), "vec_id long, links long, root long"), "links")
    classes = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    return (
        everything.join(counts, "vec_id", "left").join(classes, "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))
    )
