"""Daily trips and takings that follow a stream of trip rows.

Rows may come in any order, be sent again or correct earlier ones.  The state
holds, for each trip, the row that counts: the greatest by finish, start and cost.
After every batch the totals over all trips so far are published in a folder of
their own, so a batch that is repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.parsing import parse_cost, parse_time
from tripflow.sources.schemas import RAW_TRIP_SCHEMA
from tripflow.streaming.files import latest_batch, run_to_end, start_batches

#: Costs are added as decimals, so that their order changes nothing.
_MONEY = "decimal(38,10)"
_TOTALS = f"start_day date, trips bigint, priced bigint, revenue {_MONEY}"


def stream_trips(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """New Parquet files of raw trip rows in a folder, as a stream."""
    return spark.readStream.schema(RAW_TRIP_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch)).option("maxFileAge", "36500d").parquet(folder)


def counting_rows(trips: DataFrame) -> DataFrame:
    """A stream of raw trip rows to the row that counts of each trip: ``trip_id`` and ``row`` (finish, start, cost)."""
    # A missing value is lower than any other.
    row = F.struct(parse_time("finish_date").alias("finish"), parse_time("start_date").alias("start"), parse_cost("cost").alias("cost"))
    return trips.groupBy("trip_id").agg(F.max(row).alias("row"))


def _daily_totals(rows: DataFrame, batch_id: int) -> DataFrame:
    priced = rows.select(F.col("row.start").cast("date").alias("start_day"), F.col("row.cost").try_cast(_MONEY).alias("cost"))
    totals = priced.groupBy("start_day").agg(F.count("*").alias("trips"), F.count("cost").alias("priced"), F.sum("cost").cast(_MONEY).alias("revenue"))
    return totals.coalesce(1)


def follow_revenue(trips: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Publish the totals so far to ``out_dir/batch_id=<n>`` after each batch.

    ``available_now`` stops once all rows present are read.  Started again with
    the same folders, the stream goes on where it stopped.
    """
    return start_batches(counting_rows(trips), out_dir, checkpoint_dir, _daily_totals, available_now, output_mode="complete")


def published_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest totals: start_day (null without a valid start), trips, and revenue (null if no trip has a cost)."""
    last = latest_batch(spark, out_dir)
    totals = spark.createDataFrame([], _TOTALS) if last is None else spark.read.schema(_TOTALS).parquet(f"{out_dir.rstrip('/')}/batch_id={last}")
    return totals.select("start_day", "trips", F.when(F.col("priced") > 0, F.col("revenue").cast("double")).alias("revenue"))


def revenue_of_stream(trips: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Read the stream to its end and return the totals over all of it."""
    run_to_end(follow_revenue(trips, out_dir, checkpoint_dir))
    return published_revenue(trips.sparkSession, out_dir)
