"""Where and when taxis are needed, and the clean trip table behind such reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.parsing import hundredths_of_degree, parse_coordinate, parse_time
from tripflow.functions.temporal import epoch_seconds
from tripflow.plans.trips import parse_trips

_TIMES = ("start_date", "finish_date")
_COORDINATES = ("start_longitude", "start_latitude", "finish_longitude", "finish_latitude")


def load_trips(spark: SparkSession, raw: DataFrame, vendors: DataFrame, out_path: str) -> DataFrame:
    """Store one typed row per trip under ``<out_path>/trips`` and return it.

    Of a trip's usable rows the one with the latest finish counts (then the
    latest start, then the largest coordinates and cost).  ``vendor_id`` is set
    only if the trip has exactly one vendor label.  Rows with a missing or
    malformed time or coordinate go unchanged to ``<out_path>/rejected`` with
    the first field at fault.  Both tables are overwritten on rerun.
    """
    checks = [F.when(parse_time(c).isNull(), F.lit(c)) for c in _TIMES]
    checks += [F.when(parse_coordinate(c).isNull(), F.lit(c)) for c in _COORDINATES]
    fault = F.coalesce(*checks)
    raw.withColumn("fault", fault).where("fault is not null").write.mode("overwrite").parquet(f"{out_path}/rejected")

    values = ["finish_ts", "start_ts", "start_lon", "start_lat", "finish_lon", "finish_lat", "cost"]
    best = parse_trips(raw.where(fault.isNull())).groupBy("trip_id").agg(F.max(F.struct(*values)).alias("best"))
    labels = vendors.where("vendor_id is not null").select("trip_id", "vendor_id").distinct()
    labels = labels.groupBy("trip_id").agg(F.count("*").alias("vendor_labels"), F.min("vendor_id").alias("vendor_id"))
    loaded = best.join(labels, "trip_id", "left").select(
        "trip_id",
        *(f"best.{c}" for c in ("start_ts", "finish_ts", "start_lon", "start_lat", "finish_lon", "finish_lat", "cost")),
        F.when(F.col("vendor_labels") == 1, F.col("vendor_id")).alias("vendor_id"),
        F.coalesce("vendor_labels", F.lit(0).cast("long")).alias("vendor_labels"),
    )
    loaded.write.mode("overwrite").parquet(f"{out_path}/trips")
    return spark.read.schema(loaded.schema).parquet(f"{out_path}/trips")


def pickup_hotspots(
    raw: DataFrame,
    first_day: str = "2015-03-01",
    days: int = 31,
    west: int = -7425,
    south: int = 4050,
    columns: int = 55,
    rows: int = 40,
    least: float = 2.576,
) -> DataFrame:
    """Cells of 0.01 x 0.01 degrees and one day whose surroundings hold significantly many pickups.

    ``west`` and ``south`` are hundredths of a degree.  The score is the
    Getis-Ord statistic of a cell and those touching it in space and time.
    Pickups are counted per cell first, so all later steps handle at most as
    many rows as the grid has cells, whatever the number of trips.
    """
    sizes = {"day": days, "column": columns, "row": rows}
    cells = raw.select(
        F.date_diff(parse_time("start_date").cast("date"), F.lit(first_day).cast("date")).alias("day"),
        (hundredths_of_degree("start_longitude") - west).alias("column"),
        (hundredths_of_degree("start_latitude") - south).alias("row"),
    )
    for name, size in sizes.items():
        cells = cells.where(F.col(name).between(0, size - 1))
    cells = cells.groupBy(*sizes).agg(F.count("*").alias("x"))

    near = cells.withColumn("own", F.lit(True))
    for name, size in sizes.items():
        near = near.withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
        near = near.withColumn(name, F.col(name) + F.col("step")).withColumn("own", F.col("own") & (F.col("step") == 0))
        near = near.where(F.col(name).between(0, size - 1))
    near = near.groupBy(*sizes).agg(F.sum(F.when(F.col("own"), F.col("x")).otherwise(0)).alias("trips"), F.sum("x").alias("nearby_trips"))

    n = float(days * columns * rows)
    touching = F.lit(1.0)
    for name, size in sizes.items():
        touching = touching * (F.least(F.col(name) + 1, F.lit(size - 1)) - F.greatest(F.col(name) - 1, F.lit(0)) + 1)
    grid = Window.partitionBy(F.lit(0))
    x = F.col("trips").cast("double")
    near = near.withColumn("w", touching).withColumn("mean", F.sum(x).over(grid) / n)
    near = near.withColumn("deviation", F.sqrt(F.greatest(F.sum(x * x).over(grid) / n - F.col("mean") * F.col("mean"), F.lit(0.0))))
    spread = F.col("deviation") * F.sqrt((n * F.col("w") - F.col("w") * F.col("w")) / (n - 1))
    score = F.try_divide(F.col("nearby_trips") - F.col("mean") * F.col("w"), spread)
    return near.withColumn("z_score", score).where(F.col("z_score") >= least).select(
        F.date_add(F.lit(first_day).cast("date"), F.col("day")).alias("day"),
        ((F.col("column") + west) / F.lit(100)).cast("decimal(5,2)").alias("lon"),
        ((F.col("row") + south) / F.lit(100)).cast("decimal(5,2)").alias("lat"),
        "trips",
        "nearby_trips",
        "z_score",
    )


def _hour(ts: Column) -> Column:
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.second(ts))


def trips_under_way(raw: DataFrame) -> DataFrame:
    """Per hour in which a trip starts: the most trips under way in one second, and the first such second.

    A trip covers its start but not its finish; rows of one trip that overlap
    count once.  Starts and finishes are summed up per second first, and each
    hour then begins with the balance of the hours before, so no trip is
    spread over the hours that it lasts and only one row per hour is sorted as a whole.
    """
    spans = raw.select("trip_id", parse_time("start_date").alias("start"), parse_time("finish_date").alias("finish"))
    spans = spans.where("finish > start").distinct()
    earlier = Window.partitionBy("trip_id").orderBy("start", "finish").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("begin", F.greatest("start", F.max("finish").over(earlier)))
    counts = F.col("finish") > F.col("begin")

    def event(at: Column, change: Column, starts: bool) -> Column:
        return F.struct(at.alias("at"), change.cast("long").alias("change"), F.lit(starts).alias("starts"))

    one = F.when(counts, 1).otherwise(0)
    events = F.array(event(_hour(F.col("start")), F.lit(0), True), event(F.col("begin"), one, False), event(F.col("finish"), -one, False))
    seconds = spans.select(F.inline(events)).groupBy("at").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
    seconds = seconds.withColumn("hour_start", _hour(F.col("at")))

    so_far = Window.partitionBy("hour_start").orderBy("at")
    levels = seconds.withColumn("level", F.sum("change").over(so_far))
    best = F.max(F.struct("level", (-epoch_seconds(F.col("at"))).alias("early"), "at")).alias("best")
    hours = levels.groupBy("hour_start").agg(best, F.sum("change").alias("balance"), F.max("starts").alias("starts"))
    before = Window.partitionBy(F.lit(0)).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("brought", F.coalesce(F.sum("balance").over(before), F.lit(0)))
    return hours.where("starts").select("hour_start", (F.col("brought") + F.col("best.level")).alias("peak"), F.col("best.at").alias("peak_at"))
