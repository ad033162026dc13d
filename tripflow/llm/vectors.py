"""Shared steps of the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that can be compared.

    Leaves out rows without an id, null and zero vectors, and vectors with null
    or non-finite components.  Where lengths differ, vectors of the most common
    length are compared.  A repeated id counts once.
    """
    sound = table.where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    ).select("vec_id", "embedding")
    length = sound.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return sound.where(F.size("embedding") == (length["length"] if length else 0)).dropDuplicates(["vec_id"])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sample_vectors(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` vectors to fit an index on, the same in every run."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("embedding").toArrow()
    return matrix(rows.column("embedding")).astype(np.float64) if len(rows) else np.zeros((0, 0))
