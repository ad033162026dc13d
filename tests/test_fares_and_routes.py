"""Exact medians, overcharged trips, and frequent routes from a stream."""

import os
import statistics

import duckdb
import pytest

from tripflow.operators.relational import group_medians
from tripflow.plans.fares import overcharged_trips
from tripflow.plans.fares_sql import FREQUENT_ROUTES_SQL
from tripflow.session import scratch_path
from tripflow.sources.schemas import RAW_TRIP_SCHEMA
from tripflow.streaming.routes import published_routes


def test_medians_of_any_group(spark):
    groups = {1: [3.5], 2: [1.0, 2.0], 3: [-0.5, -0.25, 7.0, 7.0], 4: [5.0] * 9 + [1e300], 5: [0.1, 0.2, 0.3, 9.9, 1000.0], 6: [None, 4.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k int, v double")
    assert dict(map(tuple, group_medians(rows, "k", "v").collect())) == {k: statistics.median(v for v in values if v is not None) for k, values in groups.items()}
    assert group_medians(rows.limit(0), "k", "v").count() == 0


def test_a_fare_far_above_others_of_its_length(spark):
    def trip(i, cost, finish="2015-03-02 10:10:00"):
        return (str(i), "2015-03-02 10:00:00", finish, "-73.98", "40.75", "-73.98", "40.77", cost)

    rows = [trip(i, str(10 + i % 5)) for i in range(20)] + [trip("dear", " 50 "), trip("dear", "50"), trip("free", "free"), trip("mended", "90"), trip("mended", "11", "2015-03-02 10:11:00")]
    (found,) = overcharged_trips(spark.createDataFrame(rows, RAW_TRIP_SCHEMA)).collect()
    assert (found.trip_id, found.cost, found.typical_cost) == ("dear", 50.0, 12.0) and round(found.score, 4) == round(0.6745 * 38, 4)
    same = [trip(i, "10") for i in range(20)] + [trip("dear", "50")]
    assert overcharged_trips(spark.createDataFrame(same, RAW_TRIP_SCHEMA)).count() == 0


def test_no_routes_yet(spark):
    assert published_routes(spark, scratch_path(spark, "routes")).count() == 0
