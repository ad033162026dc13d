"""Interleaving sources in fixed proportions by proportionate-fair scheduling.

Each source is cut into blocks of about equal size.  If all sources flowed at
once, each at its weight, block j of a source would flow from one exact place to
another.  It may not come before the first of these and is due at the second;
among blocks that may come, the one due first is next.  So after any number of
blocks every source is less than one block away from its share, however many
sources there are and however long the run is.

A block is a set share of the corpus, so a schedule has the same size for any.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one sort within a source holds, about.
RUN_ROWS = 1000


def flow_places(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and deadline of every block, source by source.

    Once a source has given all its blocks, the others share its part.
    """
    ends = blocks / weights  # when each source runs dry, if it gives its weight per unit of time
    order = np.argsort(ends, kind="stable")
    flowing = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0)
    given = np.cumsum(blocks[order]) + ends[order] * flowing
    times, given = np.append(0, ends[order]), np.append(0, given)
    block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    weight = np.repeat(weights, blocks)
    # Rounding errors must not move a place that is whole.
    first, due = (np.round(np.interp(x / weight, times, given), 6) for x in (block, block + 1))
    return np.floor(first).astype(np.int64), np.ceil(due).astype(np.int64)


class Schedule:
    """Places of all blocks of all sources."""

    def __init__(self, blocks: np.ndarray, weights: np.ndarray):
        # Without a weight a source waits until the others have run dry.
        weights = np.where(weights > 0, weights, 1e-9 * max(weights.max(initial=0), 1e-9))
        first, due = flow_places(blocks, weights / weights.sum())
        self.begins = np.cumsum(blocks) - blocks
        self.table = np.zeros(len(first), dtype=np.int64)
        place, ready = 0, []
        order = np.argsort(first, kind="stable")
        for at in range(0, len(order), 1 << 16):
            some = order[at : at + (1 << 16)]
            for begin, end, i in zip(first[some].tolist(), due[some].tolist(), some.tolist(), strict=True):
                while place < begin and ready:
                    self.table[heapq.heappop(ready)[1]] = place
                    place += 1
                heapq.heappush(ready, (end, i))
        while ready:
            self.table[heapq.heappop(ready)[1]] = place
            place += 1

    def places(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        return self.table[self.begins[source] + block]


def mix_sources(
    docs: DataFrame, size: Column, source: str = "source", weights: Mapping[str | None, float] | None = None, evenness: float = 0.5, blocks: int = 1 << 19
) -> DataFrame:
    """``docs`` with a column ``mix``: ``(place, within)``, by which to sort for the mixed order.

    ``size`` measures a document (null counts as 0) and ``blocks`` is how many
    blocks the corpus is cut into, but for one more for each source.  ``weights`` gives the target share of each source; sources without
    one get the smallest.  Without ``weights`` a source weighs its size to the
    power ``evenness``.  Within a source the order is by hash, the same in every
    run.  No row is left out, and repeated rows stay; rows without a source are a source of
    their own; a column called ``mix`` is replaced.
    """
    names = [c for c in docs.columns if c != "mix"]
    rows = docs.select(
        F.struct(*names).alias("row"), F.col(source).cast("string").alias("source"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"), F.xxhash64(*names).alias("order")
    )
    runs = max(1, rows.count() // RUN_ROWS)
    # A run is a stretch of the hash order, so that no source is sorted in one task.
    rows = rows.withColumn("run", F.floor((F.col("order") / 2.0**64 + 0.5) * runs))
    totals = rows.groupBy("source", "run").agg(F.sum("size").alias("total"))
    sizes = totals.groupBy("source").agg(F.sum("total").alias("total")).collect()  # a row for each source
    sizes.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    number = {r["source"]: i for i, r in enumerate(sizes)}
    total = np.array([r["total"] for r in sizes], dtype=np.int64)
    share = np.array([max(1.0, r["total"]) ** evenness if weights is None else weights.get(r["source"], min(weights.values())) for r in sizes], dtype=np.float64)
    block = max(1, -(-int(total.sum()) // blocks))
    plan = docs.sparkSession.sparkContext.broadcast((number, Schedule(total // block + 1, share)))

    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("of"), F.col("run").alias("at"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "run").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at"))).withColumn("start", F.col("start") + F.col("inner"))

    @F.arrow_udf("long")
    def place(source: pa.Array, start: pa.Array) -> pa.Array:
        number, schedule = plan.value
        own = np.array([number[x] for x in source.to_pylist()], dtype=np.int64)
        return pa.array(schedule.places(own, start.to_numpy() // block))

    return rows.select("row.*", F.struct(place("source", "start").alias("place"), F.col("start").alias("within")).alias("mix"))
