"""Shared taxis and pickup zones, on small made-up trips and on the given tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.plans import folder_jobs, sharing

COLUMNS = "trip_id string, start_date string, start_longitude string, start_latitude string, finish_longitude string, finish_latitude string"


def trip(i, at="10:00:00", start=("-73.98", "40.75"), finish=("-73.78", "40.64")):
    return (str(i), f"2015-03-02 {at}", *start, *finish)


def hours(spark, rows):
    return {r.hour_of_day: (r.trips, r.shareable, r.share) for r in sharing.shareable_trips(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_partners_by_time_and_place(spark):
    assert hours(spark, []) == {}
    assert hours(spark, [trip(1), trip(1), trip(1, "10:01:00")]) == {"10": (3, 0, 0.0)}  # one trip is no partner of itself
    assert hours(spark, [trip(1, "10:55:00"), trip(2, "11:05:00")]) == {"10": (1, 1, 1.0), "11": (1, 1, 1.0)}
    assert hours(spark, [trip(1, "10:55:00"), trip(2, "11:05:01")]) == {"10": (1, 0, 0.0), "11": (1, 0, 0.0)}
    near, far = ("-73.98", "40.7544"), ("-73.98", "40.7546")  # 0.49 and 0.51 km to the north
    assert hours(spark, [trip(1), trip(2, start=near)])["10"][1] == 2 and hours(spark, [trip(1), trip(2, start=far)])["10"][1] == 0
    assert hours(spark, [trip(1), trip(2, finish=("0", "0.0")), trip(3, finish=("NaN", "40"))]) == {"10": (1, 0, 0.0)}


def test_partners_across_the_date_line_and_the_pole(spark):
    assert hours(spark, [trip(1, start=("179.999", "0")), trip(2, start=("-179.999", "0"))])["10"][1] == 2
    assert hours(spark, [trip(1, start=("10", "89.999")), trip(2, start=("-170", "89.999"))])["10"][1] == 2


def test_a_busy_rank_is_spread_over_tasks(spark):
    """Two thirds of all trips go from one rank to one place within minutes; the join around that cell is split."""
    busy = F.col("id") < 8000
    rank = spark.range(12_000).select(
        F.col("id").cast("string").alias("trip_id"),
        F.date_format(F.timestamp_seconds(1425290400 + F.col("id") % 600), "yyyy-MM-dd HH:mm:ss").alias("start_date"),
        (F.rand(1) * 0.001 - 73.785).cast("string").alias("start_longitude"), (F.rand(2) * 0.001 + 40.646).cast("string").alias("start_latitude"),
        F.when(busy, (F.rand(3) * 0.001 - 73.99).cast("string")).otherwise((F.col("id") % 75 * 0.02 - 73.9).cast("string")).alias("finish_longitude"),
        F.when(busy, "40.75").otherwise((F.floor(F.col("id") / 75) * 0.02 + 40).cast("string")).alias("finish_latitude"),
    )
    # One more trip starts 0.4 km away, alone in its cell, but not without partners.
    rank = rank.union(spark.createDataFrame([trip("beside", start=("-73.785", "40.6501"), finish=("-73.99", "40.75"))], COLUMNS))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.files.openCostInBytes": "4k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        report = sharing.shareable_trips(rank)
        assert [(r.trips, r.shareable) for r in report.collect()] == [(12_001, 8001)]
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan and "Cartesian" not in plan and "NestedLoop" not in plan
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_few_trips_of_a_busy_place_are_searched(spark, monkeypatch):
    """Whoever is alone in one small cell has company in another, so that the costly search is left with few."""
    searched, store = [], sharing.stored

    def watch(frame, name):
        result = store(frame, name)
        if name == "lone-trips":
            searched.append(result.count())
        return result

    monkeypatch.setattr(sharing, "stored", watch)
    rows = spark.range(6000).select(
        F.col("id").cast("string").alias("trip_id"), F.date_format(F.timestamp_seconds(1425290400 + F.col("id") % 1200), "yyyy-MM-dd HH:mm:ss").alias("start_date"),
        (F.rand(1) * 0.02 - 73.99).cast("string").alias("start_longitude"), (F.rand(2) * 0.015 + 40.74).cast("string").alias("start_latitude"),
        (F.rand(3) * 0.05 - 73.95).cast("string").alias("finish_longitude"), (F.rand(4) * 0.04 + 40.7).cast("string").alias("finish_latitude"),
    )
    report = sharing.shareable_trips(rows).collect()
    assert sum(r.trips for r in report) == 6000 and sum(r.shareable for r in report) > 5900
    assert searched[-1] < 600


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_zones_are_what_they_promise(spark, sf_tiny, table):
    folder = sf_tiny.replace("sf0.001", table)
    zones = folder_jobs.pickup_zones(spark, folder).collect()
    rows = spark.read.parquet(f"{folder}/trip_records.parquet").select("start_longitude", "start_latitude").collect()
    number = lambda text: float(text) if text and text.strip() and text.strip().lower().lstrip("+-") not in ("nan", "infinity", "inf") else math.nan
    points = np.array([(number(r[0]), number(r[1])) for r in rows])
    points = points[np.isfinite(points).all(1)]
    scale = np.array([math.cos(math.radians(40.75)), 1])
    centres = np.array([(z.centre_lon, z.centre_lat) for z in zones])
    apart = (((points[:, None] - centres) * scale) ** 2).sum(2)
    home = apart.argmin(1)
    assert [z.zone for z in zones] == list(range(1, 21)) and sum(z.pickups for z in zones) == len(points)
    assert np.bincount(home, minlength=20).tolist() == [z.pickups for z in zones] == sorted((z.pickups for z in zones), reverse=True)
    assert all(np.abs(points[home == i].mean(0) - centres[i]).max() <= 0.001 for i in range(20))
    assert apart.min(1).mean() <= 0.05 * (((points - points.mean(0)) * scale) ** 2).sum(1).mean()


def test_few_places_are_their_own_zones(spark):
    rows = spark.createDataFrame([trip(1), trip(2), trip(3, start=("-73", "40")), trip(4, start=("x", "40"))], COLUMNS)
    assert [tuple(z) for z in sharing.pickup_zones(rows).collect()] == [(1, -73.98, 40.75, 2), (2, -73.0, 40.0, 1)]
    assert sharing.pickup_zones(rows.limit(0)).count() == 0
    many = [trip(i, start=(str(-74 + i / 100), "40.5")) for i in range(30)]
    assert len(sharing.pickup_zones(spark.createDataFrame(many, COLUMNS), 20).collect()) == 20
