"""Generated inputs: the Spark expressions agree with straightforward Python versions."""

import datetime as dt
import math
import os
import re

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Time-like text: mostly the right shape with fields that may be out of range, plus noise.
_time_like = st.builds(
    lambda y, mo, d, h, mi, s, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}",
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", " ", " ", "T", "  "]),
)
_time_text = st.one_of(_time_like, st.text(max_size=20), st.none(), st.just(""))


def _python_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


_number_text = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["", " 7.5 ", "1e2", "5.", ".5", "+3", "-", "NaN", "Infinity", "1d", "0x1p3", "$1", "1,5"]),
    st.none(),
)


def _python_decimal(text):
    if text is None or not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


_line = st.lists(st.sampled_from(["a", "A", "b", "", " ", "  ", "\t", "é", "x,y", "ünï"]), max_size=12).map("".join)


# Made-up trip rows: a few ids, starts around the cutoff, some bad times and coordinates.
_trip = st.tuples(
    st.sampled_from(["t1", "t2", "t3", "t4", "t5", "t6", "t7"]),
    st.sampled_from(["2015-03-10 23:59:59", "2015-03-11 00:00:00", "2015-03-12 08:30:00", "2015-03-20 17:45:10",
                     "2015-02-30 10:00:00", "bad", None]),
    st.integers(-600, 3600),
    st.sampled_from(["-73.98", "-74.01", "0", "", "NaN", None]),
    st.sampled_from(["40.75", "40.70", "0"]),
    st.sampled_from(["-73.95", "-73.80", "0"]),
    st.sampled_from(["40.78", "40.64", "0", "Infinity"]),
)
_vendor = st.tuples(st.sampled_from(["t1", "t2", "t3", "t4", "t5", "t8"]), st.sampled_from(["1", "2", None]))


def _python_speed(start, finish, lon1, lat1, lon2, lat2):
    s, f = _python_time(start), _python_time(finish)
    coords = [_python_decimal(c) for c in (lon1, lat1, lon2, lat2)]
    if s is None or f is None:
        return None
    minutes = (f - s).total_seconds() / 60
    if minutes == 0:
        return 0.0
    if any(c is None for c in coords):
        return None
    x1, y1, x2, y2 = coords
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h)) / minutes


@settings(max_examples=int(os.environ.get("TRIPFLOW_EXAMPLES", "10")), deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_trip, min_size=1, max_size=25), st.lists(_vendor, max_size=12), st.integers(0, 6))
def test_fastest_trips_match_brute_force(spark, trip_rows, vendor_rows, k):
    from tripflow.plans import trips

    raw = []
    for trip_id, start, secs, lon1, lat1, lon2, lat2 in trip_rows:
        s = _python_time(start)
        finish = (s + dt.timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S") if s else "2015-03-15 00:00:00"
        raw.append((trip_id, start, finish, lon1, lat1, lon2, lat2, "1.0"))
    names = "trip_id string, start_date string, finish_date string, start_longitude string, start_latitude string, " \
            "finish_longitude string, finish_latitude string, cost string"
    got = trips.fastest_trips(spark.createDataFrame(raw, names), spark.createDataFrame(vendor_rows, "trip_id string, vendor_id string"), k=k)

    cutoff = dt.date(2015, 3, 10)
    candidates = [(r[0], _python_speed(*r[1:7])) for r in raw if _python_time(r[1]) and _python_time(r[1]).date() > cutoff]
    candidates.sort(key=lambda c: (c[1] is None, -(c[1] or 0.0), c[0]))
    want = []
    for trip_id, speed in candidates[:k]:
        vendors = [v for t, v in vendor_rows if t == trip_id]
        want += [(trip_id, speed, v) for v in vendors] if vendors else [(trip_id, speed, None)]

    def norm(rows):
        return sorted(((t, None if s is None else round(s, 6), v) for t, s, v in rows), key=str)

    assert norm(tuple(r) for r in got.collect()) == norm(want)


_piece = st.sampled_from(["Ann", " Bob ", "\tCy", "", "12", " 15\t", "-3", "+7", "abc", "3.5", "1e2", "-", "99999999999",
                          "99999999999999999999", "Zoë"])
_person_line = st.lists(_piece, min_size=1, max_size=4).map(",".join)


def _python_typed(line):
    parts = line.split(",")
    name = parts[0]
    age = None
    if len(parts) > 1:
        text = parts[1].strip(" \t")
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
            age = int(text)
    return name, age


@SETTINGS
@given(st.lists(_person_line, min_size=1, max_size=80))
def test_typed_lines_match_python(spark, lines):
    from tripflow.sources.lines import lines_to_typed_table

    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert [tuple(r) for r in lines_to_typed_table(df).collect()] == [_python_typed(x) for x in lines]
