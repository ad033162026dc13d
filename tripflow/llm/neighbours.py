"""Nearest neighbours by an adaptive scan of dimensions in inverted lists.

Vectors are dealt to lists around k-means centres.  A query looks into the lists
whose centres are nearest.  Vectors are turned by a random rotation, after which
any few dimensions are a fair sample of the distance, and read in blocks of
columns.  After each block a hypothesis test gives up candidates whose distance
so far shows that they won't be among the nearest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.grouped import runs
from tripflow.llm.vectors import matrix, sample_vectors, usable_vectors

#: Most candidates that a task holds at once; longer lists are dealt to several cells.
CELL_ROWS = 2000


@dataclass
class ListIndex:
    """Centres of the lists, and the rotation under which distances are sampled."""

    centres: np.ndarray
    rotation: np.ndarray

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        closeness = vectors @ self.centres.T - 0.5 * (self.centres**2).sum(1)
        return np.argsort(-closeness, axis=1, kind="stable")[:, :count]

    def lists_to_probe(self, vectors: np.ndarray, sizes: np.ndarray, count: int, enough: int) -> list[np.ndarray]:
        """The nearest ``count`` lists that hold vectors, and more until ``enough`` vectors or all are covered."""
        near = self.nearest_lists(vectors, len(sizes))
        held = sizes[near]
        wanted = (np.cumsum(held > 0, axis=1) - (held > 0) < count) | (np.cumsum(held, axis=1) - held < enough)
        return [lists[keep] for lists, keep in zip(near, wanted & (held > 0), strict=True)]


def fit_lists(sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 7) -> ListIndex:
    """Different k-means centres (at most one for four sample vectors) and a random rotation."""
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), max(1, min(lists, len(sample) // 4)), replace=False)]
    for _ in range(rounds):
        home = np.argmax(sample @ centres.T - 0.5 * (centres**2).sum(1), axis=1)
        sums, sizes = np.zeros_like(centres), np.bincount(home, minlength=len(centres))
        np.add.at(sums, home, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    centres = np.unique(centres, axis=0)
    return ListIndex(centres, np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0])


def adaptive_scan(queries: np.ndarray, candidates: np.ndarray, rotation: np.ndarray, k: int, block: int = 16, doubt: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) index pairs that the tests leave, the ``k`` nearest of each query among them.

    After d of D dimensions a candidate is given up if its squared distance so
    far, scaled by D/d, exceeds the bound by more than ``doubt`` standard errors.
    The bound is the true distance of the k-th of the candidates that lead after
    the first block.
    """
    turned, others = queries @ rotation, candidates @ rotation
    width = turned.shape[1]
    first = slice(0, min(block, width))
    so_far = (turned[:, first] ** 2).sum(1)[:, None] + (others[:, first] ** 2).sum(1) - 2 * turned[:, first] @ others[:, first].T
    if len(candidates) <= k:
        return tuple(x.ravel() for x in np.indices(so_far.shape))
    leaders = np.argpartition(so_far, k - 1, axis=1)[:, :k]
    bound = ((turned[:, None, :] - others[leaders]) ** 2).sum(2).max(1)
    seen = first.stop
    query, candidate = np.nonzero(so_far * (width / seen) <= (bound * (1 + doubt / np.sqrt(seen)) ** 2)[:, None] + 1e-9)
    total = so_far[query, candidate]
    while seen < width:
        part = slice(seen, min(seen + block, width))
        total = total + ((turned[query, part] - others[candidate, part]) ** 2).sum(1)
        seen = part.stop
        slack = (1 + doubt / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-9
        keep = total * (width / seen) <= bound[query] * slack + 1e-9
        query, candidate, total = query[keep], candidate[keep], total[keep]
    return query, candidate


def _best(query: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` nearest of each query, ties to the smaller id."""
    order = np.lexsort((ids, distance, query))
    _, first, sizes = np.unique(query[order], return_index=True, return_counts=True)
    return order[np.arange(len(order)) - np.repeat(first, sizes) < k]


def _scan(index: ListIndex, k: int):
    def scan(batches):
        cell, ids, vectors = None, [], []
        for batch in batches:
            for key, part in runs(batch, ["list", "cell", "asks"]):
                if key[:2] != cell:
                    cell, ids, vectors = key[:2], [], []
                own, points = part.column("vec_id").to_numpy(), matrix(part.column("embedding")).astype(np.float64)
                if not key[2]:
                    ids.append(own)
                    vectors.append(points)
                    continue
                if not ids:
                    continue
                ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                for at in range(0, len(own), 256):
                    query, candidate = adaptive_scan(points[at : at + 256], vectors[0], index.rotation, k + 1)
                    query += at
                    other = own[query] != ids[0][candidate]
                    query, candidate = query[other], candidate[other]
                    distance = np.sqrt(((points[query] - vectors[0][candidate]) ** 2).sum(1))
                    best = _best(query, ids[0][candidate], distance, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[query[best]]), pa.array(ids[0][candidate[best]]), pa.array(distance[best])], ["query_id", "vec_id", "score"]
                    )

    return scan


def nearest_neighbours(table: DataFrame, asks: Column, k: int = 10, lists: int = 256, probed: float = 0.7, sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest other vectors of every row of ``table`` for which ``asks`` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller id.  ``probed`` is the share of
    lists that a query looks into; it goes on until it has met ``k`` others, if
    there are as many.  The index is fitted on at most ``sample``
    vectors and holds them all.  Vectors that can't be compared (see
    ``usable_vectors``) neither ask nor answer; a table without any gives no rows.
    """
    vectors = usable_vectors(table)
    fitted_on = sample_vectors(vectors, sample)
    if not len(fitted_on):
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_lists(fitted_on, lists)

    def deal(choose):
        def lists_of(batches):
            for batch in batches:
                near = choose(matrix(batch.column("embedding")).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tolist() for x in near], pa.list_(pa.int32()))], [*batch.schema.names, "lists"])

        return lists_of

    schema = "vec_id long, embedding array<float>, lists array<int>"
    typed = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    stored_in = typed.mapInArrow(deal(lambda points: index.nearest_lists(points, 1)), schema).select("vec_id", "embedding", F.col("lists")[0].alias("list"))
    # One row for each list: bounded by their number.
    sizes = {r["list"]: r["count"] for r in stored_in.groupBy("list").count().collect()}
    cells = F.create_map(*(F.lit(x) for pair in sizes.items() for x in (pair[0], -(-pair[1] // CELL_ROWS))))
    answers = stored_in.select("vec_id", "embedding", "list", F.pmod(F.xxhash64("vec_id"), cells[F.col("list")]).cast("int").alias("cell"), F.lit(0).alias("asks"))
    count = max(1, round(probed * len(index.centres)))
    held = np.array([sizes.get(i, 0) for i in range(len(index.centres))])
    questions = (
        typed.where(asks)
        .mapInArrow(deal(lambda points: index.lists_to_probe(points, held, count, k + 1)), schema)
        .select("vec_id", "embedding", F.explode("lists").alias("list"))
        .where(cells[F.col("list")].isNotNull())
        .select("vec_id", "embedding", "list", F.explode(F.sequence(F.lit(0), cells[F.col("list")] - 1)).alias("cell"), F.lit(1).alias("asks"))
    )
    found = (
        answers.union(questions)
        .repartition("list", "cell")
        .sortWithinPartitions("list", "cell", "asks")
        .mapInArrow(_scan(index, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
