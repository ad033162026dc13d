import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from edge_rows import EXPECTED, raw_trips
from tripflow.functions.parsing import parse_cost, parse_time, parse_whole_number
from tripflow.plans import trips


def _metrics(spark):
    return {r.trip_id: r for r in trips.trip_metrics(raw_trips(spark)).collect()}


def test_metrics_follow_the_rules(spark):
    got = _metrics(spark)
    for trip_id, (hour, minutes, speed) in EXPECTED.items():
        row = got[trip_id]
        assert row.hour_of_day == hour, trip_id
        if minutes is None:
            assert row.duration_min is None, trip_id
        else:
            assert row.duration_min == pytest.approx(minutes, abs=1e-9), trip_id
        if speed is None:
            assert row.speed is None, trip_id
        else:
            assert row.speed == pytest.approx(speed, abs=1e-5), trip_id


@pytest.mark.parametrize("zone", ["Europe/Athens", "America/New_York", "UTC"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_zone_or_ansi(spark, zone, ansi):
    old_zone, old_ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = _metrics(spark)
        # The trip across the daylight-saving gap keeps its wall-clock length and hour.
        assert got["f"].hour_of_day == "03"
        assert got["f"].duration_min == pytest.approx(15.0)
        assert got["h"].hour_of_day is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)


def test_time_layout_is_strict(spark):
    texts = ["2015-03-11 00:00:00", " 2015-03-11 00:00:00", "2015-03-11", "2015-03-11T00:00:00",
             "2015-3-11 00:00:00", "12015-03-11 00:00:00", "2015-02-30 11:12:13", "2015-03-12 25:10:00",
             "2016-02-29 23:59:59", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_time(F.col("t")).alias("v")).collect()]
    valid = [g is not None for g in got]
    assert valid == [True, False, False, False, False, False, False, False, True, False, False]


def test_cost_and_whole_numbers(spark):
    df = spark.createDataFrame([(" 7.5 ",), ("-4",), ("free",), ("$12.5",), ("1e2",), (None,)], "c string")
    assert [r.v for r in df.select(parse_cost("c").alias("v")).collect()] == [7.5, -4.0, None, None, None, None]
    ages = spark.createDataFrame([(" 12\t",), ("abc",), ("3.5",), ("1e2",), ("-",), ("99999999999",)], "c string")
    assert [r.v for r in ages.select(parse_whole_number("c").alias("v")).collect()] == [12, None, None, None, None, 99999999999]


def test_strict_parse_fails_naming_the_field(spark):
    with pytest.raises((PySparkException, CapturedException)) as err:
        trips.parse_trips(raw_trips(spark), strict=True).select("trip_id").collect()
    assert "malformed start_date: " in str(err.value)


def test_strict_parse_passes_clean_rows(spark):
    clean = raw_trips(spark).filter(F.col("trip_id").isin("a", "b", "c", "d"))
    assert trips.parse_trips(clean, strict=True).count() == 4


def test_q1_and_q2_are_the_same_under_any_zone_or_ansi(spark, sf_tiny):
    from tripflow.sources.files import read_table

    def answers():
        raw = read_table(spark, sf_tiny, "trip_records")
        vendors = read_table(spark, sf_tiny, "trip_vendors")
        hourly = sorted((tuple(r) for r in trips.hourly_duration(raw).collect()), key=str)
        fastest = sorted((tuple(r) for r in trips.fastest_trips(raw, vendors).collect()), key=str)
        return hourly, fastest

    old_zone, old_ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.ansi.enabled", "true")
        base = answers()
        for zone, ansi in [("Europe/Athens", "false"), ("America/New_York", "true"), ("Asia/Kolkata", "false")]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert answers() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)


@pytest.mark.parametrize("zone", ["Europe/Athens", "UTC", "Pacific/Kiritimati"])
def test_epoch_seconds_ignore_the_session_zone(spark, zone):
    from tripflow.functions.temporal import epoch_seconds

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2015-03-29 03:50:00",), ("1969-12-31 23:59:59",), (None,)], "t string")
        got = [r.s for r in df.select(epoch_seconds(parse_time("t")).alias("s")).collect()]
        assert got == [1427601000, -1, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_trailing_line_breaks_and_huge_costs_are_refused(spark):
    from pyspark.sql import functions as F

    from tripflow.functions.parsing import parse_cost, parse_time

    row = spark.range(1).select(
        parse_time(F.lit("2015-03-11 10:00:00\n")).alias("t"), parse_cost(F.lit("7\n")).alias("c"), parse_cost(F.lit("9" * 400)).alias("h"), parse_cost(F.lit("7")).alias("ok")
    ).first()
    assert tuple(row) == (None, None, None, 7.0)
