"""The most frequent routes of the last hour, kept up to date from a stream of trip rows.

Rows may come in any order, however late, and be sent again.  The state holds,
for each trip and route, in which ten minutes it finished.  After each batch the
counts over all trips so far are published with their ranks in a folder of their
own, so a batch that is repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.parsing import hundredths_of_degree, parse_time
from tripflow.functions.temporal import epoch_seconds, zoneless_literal
from tripflow.streaming.files import latest_batch, run_to_end, start_batches

_STEP = 600
_WINDOW = 3600

#: Lower edges of the first area and number of areas, in hundredths of a degree; an area is five of them wide.
_AREA = 5
_GRID = {"lon": (-7425, 11), "lat": (4050, 8)}

_ROUTE = ("from_lon", "from_lat", "to_lon", "to_lat")
_RANKED = f"window_end timestamp_ntz, rank int, {', '.join(f'{c} decimal(5,2)' for c in _ROUTE)}, trips bigint"


def counted_trips(trips: DataFrame) -> DataFrame:
    """A stream of raw trip rows to one row for each trip and route: ``finished`` has every ten minutes in which it finished."""
    columns = ("start_longitude", "start_latitude", "finish_longitude", "finish_latitude")
    places = []
    for name, column in zip(_ROUTE, columns, strict=True):
        low, areas = _GRID[name[-3:]]
        area = F.floor((hundredths_of_degree(column) - low) / _AREA)
        # Null outside the grid; a condition would read the text several times.
        places.append(F.get(F.array(*map(F.lit, range(areas))), area.cast("int")).alias(name))
    step = F.floor(epoch_seconds(parse_time("finish_date")) / _STEP).alias("step")
    return trips.select("trip_id", step, *places).dropna(subset=["step", *_ROUTE]).groupBy("trip_id", *_ROUTE).agg(F.collect_set("step").alias("finished"))


def ranked_routes(trips: DataFrame, top: int) -> DataFrame:
    """The ``top`` routes of each window, from what :func:`counted_trips` holds."""
    # A trip counts in the windows from the one that ends after it finished, until it leaves the last or finishes again.
    steps = F.sort_array("finished")
    again = F.transform(steps, lambda step, i: F.struct(step.alias("step"), F.least(F.lit(_WINDOW // _STEP), F.get(steps, i + 1) - step).alias("windows")))
    counts = trips.select(*_ROUTE, F.inline(again)).groupBy("step", "windows", *_ROUTE).agg(F.count("*").alias("trips"))
    end = F.explode(F.sequence(F.col("step") + 1, F.col("step") + F.col("windows"))).alias("end")
    counts = counts.select(end, *_ROUTE, "trips").groupBy("end", *_ROUTE).agg(F.sum("trips").alias("trips"))
    window_end = zoneless_literal("1970-01-01 00:00:00") + F.make_dt_interval(secs=F.col("end") * _STEP)
    edges = [((F.col(c) * _AREA + _GRID[c[-3:]][0]) / F.lit(100)).cast("decimal(5,2)").alias(c) for c in _ROUTE]
    order = Window.partitionBy("window_end").orderBy(F.desc("trips"), *_ROUTE)
    ranked = counts.select(window_end.alias("window_end"), *edges, "trips").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("window_end", "rank", *_ROUTE, "trips")


def follow_routes(trips: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, top: int = 10) -> StreamingQuery:
    """Publish the ``top`` routes so far of each window to ``out_dir/batch_id=<n>`` after each batch.

    What is written grows with the windows, not with trips.  Started again with
    the same folders, the stream goes on where it stopped.
    """
    return start_batches(counted_trips(trips), out_dir, checkpoint_dir, lambda batch, _: ranked_routes(batch, top), available_now, output_mode="complete")


def published_routes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest ranking: the most frequent routes of the hour before each ``window_end``, every ten minutes."""
    last = latest_batch(spark, out_dir)
    if last is None:
        return spark.createDataFrame([], _RANKED)
    return spark.read.schema(_RANKED).parquet(f"{out_dir.rstrip('/')}/batch_id={last}")


def routes_of_stream(trips: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Read the stream to its end and return the ranking over all of it."""
    run_to_end(follow_routes(trips, out_dir, checkpoint_dir))
    return published_routes(trips.sparkSession, out_dir)
