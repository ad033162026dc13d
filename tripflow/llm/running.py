"""Running totals over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import stored


def with_total_before(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the sum of ``value`` over all rows before, in ``order``.

    Rows are dealt to ranges of the order.  Only one total for each range, of
    which there are as many as shuffle partitions, is added up in one place.
    ``order`` should tell all rows apart.
    """
    kept = rows.columns
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")
    past = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    firsts = totals.select("_range", F.coalesce(F.sum("_total").over(past.orderBy("_range")), F.lit(0)).alias("_first"))
    within = F.coalesce(F.sum(value).over(past.partitionBy("_range").orderBy(*order)), F.lit(0))
    return ranged.withColumn("_within", within).join(firsts, "_range").select(*kept, (F.col("_first") + F.col("_within")).alias(name))
