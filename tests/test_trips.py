import os

import pytest
from pyspark.sql import functions as F

from edge_rows import TRIP_LINES, VENDOR_LINES, raw_trips, raw_vendors, write_lines
from tripflow.plans import jobs, trips


def test_hourly_duration_edge_rows(spark):
    got = {r.HourOfDay: r.AverageTripDuration for r in trips.hourly_duration(raw_trips(spark)).collect()}
    assert got["09"] == pytest.approx(-2.5)
    assert got["00"] == pytest.approx(10.0)
    assert None in got and got[None] is None


def test_fastest_trips_keep_duplicates_and_missing_vendors(spark):
    rows = trips.fastest_trips(raw_trips(spark), raw_vendors(spark)).orderBy(*trips.fastest_order()).collect()
    assert [(r.TripID, r.VendorID) for r in rows] == [
        ("g", "2"), ("a", "1"), ("b", "1"), ("b", "2"), ("f", None), ("d", "2")
    ]
    assert rows[0].Speed == pytest.approx(332880.92072, abs=1e-5)


def test_fastest_trips_k_and_cutoff_are_parameters(spark):
    rows = trips.fastest_trips(raw_trips(spark), raw_vendors(spark), after="2015-03-09", k=1).collect()
    assert [(r.TripID, r.VendorID) for r in rows] == [("g", "2")]
    none = trips.fastest_trips(raw_trips(spark), raw_vendors(spark), after="2015-04-01").collect()
    assert none == []


def test_haversine_ranks_true_kilometres(spark):
    rows = trips.fastest_trips(raw_trips(spark), raw_vendors(spark), formula="haversine").collect()
    g = [r for r in rows if r.TripID == "g"][0]
    # (-74.0, 40.7) to (0, 0) is about 8,600 km; in one second that is ~516,000 km per minute.
    assert 500_000 < g.Speed < 530_000


def test_three_readers_agree_and_reports_have_headers(spark, tmp_dir):
    trips_txt = write_lines(os.path.join(tmp_dir, "trips"), TRIP_LINES)
    vendors_txt = write_lines(os.path.join(tmp_dir, "vendors"), VENDOR_LINES)
    pq_trips, pq_vendors = os.path.join(tmp_dir, "tp"), os.path.join(tmp_dir, "vp")
    raw_trips(spark).write.parquet(pq_trips)
    raw_vendors(spark).write.parquet(pq_vendors)

    def rows(df):
        return sorted(((r[0] or ""), round(r[1], 6) if r[1] is not None else None, *r[2:]) for r in df.collect())

    hourly = [rows(jobs.hourly_duration_job(spark, p, os.path.join(tmp_dir, f"q1-{f}"), f))
              for p, f in [(trips_txt, "text"), (trips_txt, "csv"), (pq_trips, "parquet")]]
    assert hourly[0] == hourly[1] == hourly[2]
    fastest = [rows(jobs.fastest_trips_job(spark, t, v, os.path.join(tmp_dir, f"q2-{f}"), f))
               for t, v, f in [(trips_txt, vendors_txt, "text"), (trips_txt, vendors_txt, "csv"), (pq_trips, pq_vendors, "parquet")]]
    assert fastest[0] == fastest[1] == fastest[2]

    report = spark.read.text(os.path.join(tmp_dir, "q1-text")).collect()
    assert report[0].value == "HourOfDay\tAverageTripDuration"
    assert report[1].value.startswith("00\t\t10.0")
    assert report[-1].value == "\t\t"
    q2 = [r.value for r in spark.read.text(os.path.join(tmp_dir, "q2-text")).collect()]
    assert q2[0] == "Ride\t\tSpeed\t\tVendor"
    assert q2[1].startswith("g\t") and q2[-1].startswith("d\t0.0\t2")
    assert any(line.startswith("f\t") and line.endswith("\t") for line in q2)

    tsv = [r.value for r in spark.read.text(os.path.join(tmp_dir, "q1-parquet")).collect()]
    assert tsv[0].startswith("00\t") and tsv[-1] == "\t"


def test_rerun_overwrites_output(spark, tmp_dir):
    trips_txt = write_lines(os.path.join(tmp_dir, "trips"), TRIP_LINES)
    out = os.path.join(tmp_dir, "out")
    first = jobs.hourly_duration_job(spark, trips_txt, out, "csv").count()
    second = jobs.hourly_duration_job(spark, trips_txt, out, "csv").count()
    assert first == second


def test_quality_counts(spark):
    row = trips.trip_quality_counts(raw_trips(spark), raw_vendors(spark)).collect()[0]
    assert row.rows == 11 and row.vendor_rows == 5
    assert row.missing_start == 3 and row.missing_finish == 1
    assert row.zero_duration == 1 and row.negative_duration == 1
    assert row.finish_at_origin == 1 and row.missing_coordinate == 2
    assert row.after_cutoff == 7


def test_vendor_lookups(spark):
    recent = trips.vendors_of_recent_trips(raw_trips(spark), raw_vendors(spark)).collect()
    assert sorted(tuple(r) for r in recent) == [("a", "1"), ("b", "1"), ("b", "2"), ("d", "2"), ("g", "2")]
    counts = {r.vendor_id: (r.rows, r.trips) for r in trips.vendor_trip_counts(raw_vendors(spark)).collect()}
    assert counts == {"1": (2, 2), "2": (3, 3)}
    joined = trips.trips_with_vendors(raw_trips(spark), raw_vendors(spark))
    assert joined.count() == 12
    listed = trips.trips_in_list(raw_trips(spark), ["a", "a", "zz"]).collect()
    assert [r.trip_id for r in listed] == ["a"]


def test_pickup_share_and_points(spark):
    df = spark.createDataFrame(
        [("-73.985", "40.758"), ("-73.985", "40.758"), ("-73.9", "40.7"), (None, "40.7"), ("NaN", "40.7")],
        "start_longitude string, start_latitude string",
    )
    share = trips.pickup_radius_share(df).collect()[0]
    assert (share.hits, share.total) == (2, 5) and share.share == pytest.approx(0.4)
    points = trips.busiest_pickup_points(df, k=1).collect()
    assert [(p.start_lon, p.start_lat, p.trips) for p in points] == [(-73.985, 40.758, 2)]


def test_layout_by_date_prunes_folders(spark, tmp_dir):
    out = os.path.join(tmp_dir, "by-date")
    stored = jobs.trips_by_date_layout(spark, raw_trips(spark), out)
    assert stored.count() == 11
    folders = sorted(os.listdir(out))
    assert "start_day=__HIVE_DEFAULT_PARTITION__" in folders and "start_day=2015-03-11" in folders
    one_day = stored.filter(F.col("start_day") == F.lit("2015-03-11").cast("date"))
    assert sorted(r.trip_id for r in one_day.collect()) == ["a", "b"]
    assert "PartitionFilters: [isnotnull(start_day" in one_day._jdf.queryExecution().executedPlan().toString()


def test_converted_parquet_feeds_the_jobs(spark, tmp_dir):
    trips_txt = write_lines(os.path.join(tmp_dir, "trips"), TRIP_LINES)
    vendors_txt = write_lines(os.path.join(tmp_dir, "vendors"), VENDOR_LINES)
    t_out, v_out = os.path.join(tmp_dir, "tq"), os.path.join(tmp_dir, "vq")
    converted, vendors = jobs.csv_to_parquet(spark, trips_txt, vendors_txt, t_out, v_out)
    assert converted.columns[0] == "TripID" and converted.count() == len(TRIP_LINES)
    assert converted.filter(F.col("StartLongitude").isNull()).count() == 1
    assert converted.filter(F.col("Cost") == " 7.5 ").count() == 1
    from_csv = sorted(tuple(r) for r in jobs.fastest_trips_job(spark, trips_txt, vendors_txt, os.path.join(tmp_dir, "a"), "csv").collect())
    from_pq = sorted(tuple(r) for r in jobs.fastest_trips_job(spark, t_out, v_out, os.path.join(tmp_dir, "b"), "parquet").collect())
    assert from_csv == from_pq
    typed = jobs.csv_to_typed_parquet(spark, trips_txt, os.path.join(tmp_dir, "typed"))
    assert dict(typed.dtypes)["start_ts"] == "timestamp_ntz" and typed.count() == len(TRIP_LINES)
    got = {r.HourOfDay: r.AverageTripDuration for r in trips.hourly_duration_typed(typed).collect()}
    want = {r.HourOfDay: r.AverageTripDuration for r in trips.hourly_duration(raw_trips(spark)).collect()}
    assert got == want
    fastest_typed = sorted(tuple(r) for r in trips.fastest_trips_typed(typed, raw_vendors(spark)).collect())
    assert fastest_typed == from_pq


def test_fastest_per_vendor_and_day_hour_cells(spark):
    rows = [tuple(r) for r in trips.fastest_trips_by_vendor(raw_trips(spark), raw_vendors(spark), k=2).orderBy("vendor_id", "rank").collect()]
    labels = [(v, rank, t) for v, rank, t, _ in rows]
    assert labels == [(None, 1, "f"), (None, 2, "e"), ("1", 1, "a"), ("1", 2, "b"), ("2", 1, "g"), ("2", 2, "b")]
    cells = {(r.start_day and r.start_day.isoformat(), r.hour_of_day): (r.trips, r.avg_duration_min)
             for r in trips.trips_per_day_and_hour(raw_trips(spark)).collect()}
    assert cells[("2015-03-11", "00")] == (2, 10.0)
    assert cells[("2015-03-12", "09")] == (2, -2.5)
    assert cells[(None, None)] == (3, None)


def test_vendor_speed_profile_edge_rows(spark):
    got = {r.vendor_id: r for r in trips.vendor_speed_profile(raw_trips(spark), raw_vendors(spark)).collect()}
    assert {k: v.trips for k, v in got.items()} == {"1": 2, "2": 3, None: 3}
    assert got["2"].zero_share == pytest.approx(1 / 3)
    assert got["2"].max_speed == pytest.approx(332880.92072, abs=1e-5)
    assert got[None].avg_speed == pytest.approx((29.965088 - 89.895265) / 2, abs=1e-5)


def test_lowest_ids_survive_heavy_repeats(spark, tmp_dir):
    from tripflow.plans.folder_jobs import lowest_trip_ids

    rows = [("a",)] * 100 + [("c",)] * 3 + [("b",), (None,), ("d",)]
    spark.createDataFrame(rows, "trip_id string").write.parquet(os.path.join(tmp_dir, "trip_records.parquet"))
    assert lowest_trip_ids(spark, tmp_dir, 3) == ["a", "b", "c"]
    assert lowest_trip_ids(spark, tmp_dir, 10) == ["a", "b", "c", "d"]


def test_command_line_runs_the_jobs(spark, tmp_dir, capsys):
    from tripflow.__main__ import main

    trips_txt = write_lines(os.path.join(tmp_dir, "trips"), TRIP_LINES)
    vendors_txt = write_lines(os.path.join(tmp_dir, "vendors"), VENDOR_LINES)
    assert main(["hourly-duration", "--trips", trips_txt, "--out", os.path.join(tmp_dir, "q1"), "--format", "text"], spark) == 0
    assert main(["fastest-trips", "--trips", trips_txt, "--vendors", vendors_txt, "--out", os.path.join(tmp_dir, "q2"),
                 "--format", "csv", "-k", "2"], spark) == 0
    out = capsys.readouterr().out
    assert "hourly-duration: 7 rows published" in out and "fastest-trips: 2 rows published" in out
    assert spark.read.text(os.path.join(tmp_dir, "q1")).first().value == "HourOfDay\tAverageTripDuration"


@pytest.mark.parametrize("zone", ["Europe/Athens", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_typed_fastest_trips_ignore_the_session_zone(spark, tmp_dir, zone):
    trips_txt = write_lines(os.path.join(tmp_dir, "trips"), TRIP_LINES)
    typed = jobs.csv_to_typed_parquet(spark, trips_txt, os.path.join(tmp_dir, "typed"))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted((r.TripID, r.VendorID) for r in trips.fastest_trips_typed(typed, raw_vendors(spark), k=7).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    # c starts on the cutoff day and must stay out; a and b start at the first second after it.
    assert [t for t, _ in got].count("c") == 0 and ("a", "1") in got and ("b", "2") in got


def test_vendor_daily_counts_edge_rows(spark):
    got = {(r.vendor_id, r.start_day and r.start_day.isoformat()): r.trips
           for r in trips.vendor_daily_counts(raw_trips(spark), raw_vendors(spark)).collect()}
    assert got[("1", "2015-03-11")] == 2 and got[("2", "2015-03-11")] == 1
    assert got[(None, None)] == 3 and got[(None, "2015-03-10")] == 1
    assert sum(got.values()) == 12


def test_hourly_speed_profile_edge_rows(spark):
    raw = raw_trips(spark)
    speeds = {}
    typed = trips.parse_trips(trips.after_cutoff(raw))
    for r in typed.select(F.hour("start_ts").alias("h"), trips.trip_speed(typed, "legacy").alias("v")).collect():
        speeds.setdefault(f"{r.h:02d}", []).extend([] if r.v is None else [r.v])
    got = {r.hour_of_day: (r.avg_speed, r.max_speed) for r in trips.hourly_speed_profile(raw).collect()}
    assert set(got) == set(speeds)
    for hour, own in speeds.items():
        assert got[hour][1] == max(own, default=None)
        assert got[hour][0] is None if not own else abs(got[hour][0] - sum(own) / len(own)) < 1e-9
