"""Taxi schedules: every plan can be driven, and none needs more taxis than it may."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tripflow.plans import fleet
from tripflow.plans.trips import latest_rows, parse_trips
from tripflow.sources.schemas import RAW_TRIP_SCHEMA


def in_time(one, other):
    """Whether a taxi at 20 km/h can make ``other`` after ``one``."""
    x1, y1, x2, y2 = map(math.radians, (one.finish_lon, one.finish_lat, other.start_lon, other.start_lat))
    h = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return (other.start_ts - one.finish_ts).total_seconds() + 1e-6 >= 2 * 6371 * math.asin(min(1, math.sqrt(h))) * 180


def fewest_taxis(trips):
    """By trying every way to free a taxi for each trip in turn."""
    follower = {}

    def place(trip, tried):
        for one in trips:
            if one.trip_id not in tried and in_time(one, trip):
                tried.add(one.trip_id)
                if one.trip_id not in follower or place(follower[one.trip_id], tried):
                    follower[one.trip_id] = trip
                    return True
        return False

    return len(trips) - sum(place(trip, set()) for trip in trips)


@pytest.mark.parametrize("block, excess", [(4096, 1.0), (16, 1.1)])
def test_few_taxis_that_are_never_late(spark, sf_tiny, block, excess):
    raw = spark.read.parquet(f"{sf_tiny}/trip_records.parquet")
    usable = parse_trips(raw).drop("cost").dropna().where("finish_ts > start_ts and not (finish_lon = 0 and finish_lat = 0)")
    trips = {t.trip_id: t for t in latest_rows(usable).collect()}
    days, taxis = defaultdict(list), defaultdict(dict)
    for trip in trips.values():
        days[trip.start_ts.date()].append(trip)
    plan = fleet.taxi_schedules(raw, block=block).collect()
    assert sorted(p.trip_id for p in plan) == sorted(trips)
    for p in plan:
        assert trips[p.trip_id].start_ts.date() == p.day
        taxis[p.day, p.taxi][p.stop] = trips[p.trip_id]
    for stops in taxis.values():
        assert sorted(stops) == list(range(1, len(stops) + 1))
        assert all(in_time(stops[i], stops[i + 1]) for i in range(1, len(stops)))
    for day in days:
        numbers = sorted(taxi for d, taxi in taxis if d == day)
        assert numbers == list(range(1, len(numbers) + 1))
    fewest = sum(fewest_taxis(day) for day in days.values())
    assert fewest <= len(taxis) <= math.ceil(fewest * excess)


def test_one_taxi_waits_for_the_next_trip(spark):
    here, there = ("-73.98", "40.75"), ("-73.98", "40.80")  # 5.6 km apart, 16 min 41 s
    rows = [
        ("a", "2015-03-02 10:00:00", "2015-03-02 10:10:00", *here, *here, None),
        ("b", "2015-03-02 10:10:00", "2015-03-02 10:20:00", *here, *here, None),  # begins where and when a ends
        ("c", "2015-03-02 10:36:00", "2015-03-02 10:50:00", *there, *here, None),  # too soon after b, not after a
        ("c", "2015-03-02 10:36:00", "2015-03-02 10:40:00", *there, *here, None),  # an earlier row of c
        ("d", "2015-03-03 10:10:00", "2015-03-03 10:20:00", *here, *here, None),
        ("e", "2015-03-02 12:00:00", "2015-03-02 12:00:00", *here, *here, None),
        ("f", "2015-03-02 12:00:00", "2015-03-02 12:10:00", *here, "0", "0.0", None),
    ]
    plan = fleet.taxi_schedules(spark.createDataFrame(rows, RAW_TRIP_SCHEMA)).collect()
    assert sorted(p.trip_id for p in plan) == ["a", "b", "c", "d"]
    assert len({(p.day, p.taxi) for p in plan}) == 3
    assert fleet.taxi_schedules(spark.createDataFrame([], RAW_TRIP_SCHEMA)).count() == 0


def test_a_long_day_is_planned_in_parts(spark):
    """Ten taxis drive all day from one place, with ten seconds between trips; no more are needed in groups far smaller than the day."""
    here, midnight = ("-73.98", "40.75"), datetime(2015, 3, 2)
    rows = []
    for taxi in range(10):
        for trip in range(100):
            start = midnight + timedelta(minutes=10 * trip + taxi)
            rows.append((f"{taxi}-{trip}", str(start), str(start + timedelta(seconds=590)), *here, *here, None))
    plan = fleet.taxi_schedules(spark.createDataFrame(rows, RAW_TRIP_SCHEMA), block=16).collect()
    assert len({p.trip_id for p in plan}) == len(plan) == 1000
    assert {p.taxi for p in plan} == set(range(1, 11))
