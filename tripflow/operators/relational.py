"""Reusable relational steps with a scale-aware physical shape.

* :func:`top_k` keeps the k best rows per task and merges k x tasks rows, never
  sorting the whole input.
* :func:`left_lookup_few` attaches the rows of a fact-sized table to a handful of
  keys without shuffling or broadcasting the fact table.
* :func:`top_k_per_group` keeps k rows per group and task before its shuffle.
* :func:`left_join_skew_safe` is a left outer join whose hot keys adaptive
  execution can split on both sides.
* :func:`mean_by` averages whole numbers exactly, independent of partitioning.
* :func:`share_of` counts how many rows meet a predicate in one pass.
* :func:`count_with_distinct` counts rows and distinct values per group in two
  combining aggregations, so a hot group is pre-aggregated map-side.
* :func:`group_medians` finds exact medians without sorting whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import shared_dir, stored

def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``.

    ``orderBy`` directly followed by ``limit`` plans as TakeOrderedAndProject:
    each task keeps its own k best rows and only those are merged.  ``order``
    should end with a unique-enough tie-breaker to make the result stable.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 in ``rank``.

    ``row_number() <= k`` plans with a partial WindowGroupLimit before the
    shuffle: each task keeps only its k best rows per group, so a group that
    holds most of the rows still ships k rows per task.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= F.lit(k))


def left_lookup_few(small: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """Left outer join of a small result to a fact-sized table on ``key``.

    Spark cannot broadcast the preserved side of a left join, so a plain join
    would shuffle all of ``large``.  Instead the small side is checkpointed to
    the shared folder, ``large`` is cut down to its keys by a semi-join (for
    which Spark may broadcast the keys, as their size is known by then), and
    only what is left is joined, safely for hot keys.  Every matching row is
    kept, repeats included; a key with no match keeps one row with nulls.
    """
    shared_dir(small.sparkSession)
    fixed = small.checkpoint()
    matches = large.join(distinct_keys(fixed, key), key, "left_semi")
    return left_join_skew_safe(fixed, matches, key)


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Every key of ``rows`` once, kept in the shared folder.

    Rows are combined map-side, so a hot key is one row.  The keys are written
    first because a join with an aggregation on one side can't be split where the
    other side has a hot key.
    """
    return stored(rows.select(key).where(F.col(key).isNotNull()).distinct(), "keys")


def left_join_skew_safe(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` on ``key``, robust to a hot key on either side.

    Adaptive execution can split a skewed partition of an inner join on
    either side, but of a left outer join only on the left.  The join is
    therefore written as the inner join plus the left rows whose key has no
    match (an anti join against the right side's :func:`distinct_keys`) plus
    the left rows with a null key.  The inner and anti joins hash the same
    non-null left rows, so Spark shuffles ``left`` once and reuses it.
    """
    keyed = left.filter(F.col(key).isNotNull())
    matched = keyed.join(right, key, "inner")
    unmatched = keyed.join(distinct_keys(right, key), key, "left_anti").unionByName(
        left.filter(F.col(key).isNull())
    )
    fill = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns if c != key]
    return matched.unionByName(unmatched.select(*left.columns, *fill))


def mean_by(df: DataFrame, keys: Sequence[str | Column], value: Column, scale: float = 1.0, name: str = "mean") -> DataFrame:
    """Mean of a whole-number ``value`` per group, divided by ``scale``.

    Sums as BIGINT and divides once, so the result does not depend on how rows
    are split across partitions.  Null values are skipped; a group with none
    gets null.  Spark combines (sum, count) map-side before the shuffle.
    """
    return df.groupBy(*keys).agg(
        (F.try_divide(F.sum(value), F.count(value)) / F.lit(float(scale))).alias(name)
    )


def share_of(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: ``hits`` (rows where ``predicate`` is true), ``total`` rows and ``share``."""
    return df.agg(
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits"),
        F.count(F.lit(1)).alias("total"),
    ).select("hits", "total", F.try_divide(F.col("hits"), F.col("total")).alias("share"))


def count_with_distinct(df: DataFrame, key: str, distinct_of: str, rows_name: str = "rows", distinct_name: str = "distinct") -> DataFrame:
    """Rows and distinct ``distinct_of`` values per ``key`` (null is its own group).

    First aggregates on (key, value), which spreads well even when one key is
    hot, then rolls those up per key; both steps combine map-side.
    """
    pairs = df.groupBy(key, distinct_of).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(key).agg(
        F.sum("_n").alias(rows_name),
        F.count(distinct_of).alias(distinct_name),
    )


def group_count(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key value; null is its own group."""
    return df.groupBy(*keys).count()


def group_medians(rows: DataFrame, by: str, value: str) -> DataFrame:
    """The exact median of ``value`` in each group, as ``by`` and ``median``; of an even number the mean of the middle two.

    Equal values are counted first, then those between two whole numbers.  Only
    the values around the middle are put in order one by one, so a group may hold
    any share of the rows.  Nulls don't count.
    """
    values = rows.where(F.col(value).isNotNull()).groupBy(by, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    values = values.withColumn("whole", F.floor("value"))
    place = Window.partitionBy(by).orderBy("whole")
    steps = values.groupBy(by, "whole").agg(F.sum("n").alias("n"))
    steps = steps.withColumn("before", F.sum("n").over(place) - F.col("n")).withColumn("total", F.sum("n").over(Window.partitionBy(by)))
    middles = [F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)]
    holds = [(F.col("before") <= m) & (m < F.col("before") + F.col("n")) for m in middles]
    near = values.join(steps.where(holds[0] | holds[1]).drop("n"), [by, "whole"])
    within = Window.partitionBy(by, "whole").orderBy("value")
    near = near.withColumn("before", F.col("before") + F.sum("n").over(within) - F.col("n"))
    times = holds[0].cast("int") + holds[1].cast("int")
    return near.where(times > 0).groupBy(by).agg((F.sum(F.col("value") * times) / 2).alias("median"))
