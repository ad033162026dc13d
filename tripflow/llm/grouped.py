"""Working through sorted groups of rows, and joining linked rows to classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import stored


def runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split a sorted batch wherever one of its (never null) keys changes."""
    if not len(batch):
        return
    columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
    cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
    for first, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
        yield tuple(c[first].item() for c in columns), batch.slice(first, stop - first)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of a sorted stream.  Only for groups whose size is bounded."""
    held, current = [], None
    for batch in batches:
        for key, part in runs(batch, keys):
            if held and key != current:
                yield pa.Table.from_batches(held)
                held = []
            current = key
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``count`` nodes over the edges ``a``-``b``."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the edges ``(a, b)``; a component is named by its smallest id.

    Alternates two steps until nothing changes: every node hands its larger,
    then its smaller neighbours over to the smallest node it knows.  The number
    of rounds grows with the logarithm of the longest path, and each is kept in the
    shared folder.  So are the smallest neighbours, because a join with an
    aggregation on one side could not be split where a node has very many.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        larger = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "larger")
        least = stored(larger.groupBy("a").agg(F.min("b").alias("least")), "least")
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
