"""Fares that stand out among those of trips of the same length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import haversine_km
from tripflow.operators.relational import group_medians
from tripflow.plans.trips import latest_rows, parse_trips
from tripflow.session import stored


def overcharged_trips(raw: DataFrame, least: float = 3.5) -> DataFrame:
    """Trips that cost far more than others as long: trip_id, km, cost, typical_cost and score.

    Trips are compared with those of the same whole number of kilometres.  The
    score is the modified z-score: how far a cost lies above the median, in units
    of the median distance from it, scaled to match standard deviations.  Medians
    aren't moved by the very fares that are looked for.  Left out are rows without
    a valid time, place or cost above 0, those ending at 0, 0 (no position), and
    lengths at which at least half of all trips cost the same.

    There is one pair of medians for each whole kilometre, 20,016 at most on this
    globe, so they can be sent to all tasks.
    """
    typed = parse_trips(raw).dropna().where("cost > 0 and not (finish_lon = 0 and finish_lat = 0)")
    km = haversine_km(*(F.col(c) for c in ("start_lon", "start_lat", "finish_lon", "finish_lat")))
    trips = stored(latest_rows(typed).select("trip_id", km.alias("km"), "cost", F.floor(km).alias("length")), "priced-trips")

    typical = stored(group_medians(trips, "length", "cost").withColumnRenamed("median", "typical_cost"), "typical-costs")
    trips = trips.join(F.broadcast(typical), "length")
    above = F.col("cost") - F.col("typical_cost")
    spread = group_medians(trips.withColumn("apart", F.abs(above)), "length", "apart").where("median > 0")
    scored = trips.join(F.broadcast(spread), "length").withColumn("score", 0.6745 * above / F.col("median"))
    return scored.where(F.col("score") > least).select("trip_id", "km", "cost", "typical_cost", "score")
