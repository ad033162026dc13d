"""Small hand-written trip and vendor rows covering the edge cases of the trip rules."""

from tripflow.sources.schemas import RAW_TRIP_COLUMNS, RAW_VENDOR_COLUMNS

TRIP_LINES = [
    "a,2015-03-11 00:00:00,2015-03-11 00:10:00,-74.0,40.7,-73.9,40.8,10.0",
    "b,2015-03-11 00:00:00,2015-03-11 00:10:00,-74.0,40.7,-73.9,40.8,10.0",
    "c,2015-03-10 23:59:59,2015-03-11 00:00:29,-74.0,40.7,-73.9,40.8,10.0",
    "d,2015-03-12 09:00:00,2015-03-12 09:00:00,-74.0,40.7,-73.9,40.8,10.0",
    "e,2015-03-12 09:05:00,2015-03-12 09:00:00,-74.0,40.7,-73.9,40.8,10.0",
    "f,2015-03-29 03:50:00,2015-03-29 04:05:00,-74.0,40.7,-73.9,40.8,10.0",
    "g,2015-03-13 12:00:00,2015-03-13 12:00:01,-74.0,40.7,0,0,10.0",
    "h,not a time,2015-03-13 12:00:00,-74.0,40.7,-73.9,40.8,10.0",
    "i,2015-03-14 15:00:00,2015-03-14 15:20:00,,40.7,-73.9,40.8,10.0",
    "j,2015-02-30 11:12:13,2015-03-14 15:20:00,NaN,40.7,-73.9,Infinity, 7.5 ",
    "k,2015-03-12 25:10:00,,-74.0,40.7,-73.9,40.8,$12.5",
]

VENDOR_LINES = ["a,1", "b,1", "b,2", "d,2", "g,2"]

# Expected (hour, minutes, legacy speed) per trip; None where the value is missing.
EXPECTED = {
    "a": ("00", 10.0, 44.947632),
    "b": ("00", 10.0, 44.947632),
    "c": ("23", 0.5, 898.952645),
    "d": ("09", 0.0, 0.0),
    "e": ("09", -5.0, -89.895265),
    "f": ("03", 15.0, 29.965088),
    "g": ("12", 1 / 60, 332880.92072),
    "h": (None, None, None),
    "i": ("15", 20.0, None),
    "j": (None, None, None),
    "k": (None, None, None),
}


def _fields(line, n):
    parts = line.split(",")
    parts += [""] * (n - len(parts))
    return [p if p != "" else None for p in parts[:n]]


def raw_trips(spark):
    return spark.createDataFrame([_fields(x, 8) for x in TRIP_LINES], ", ".join(f"{c} string" for c in RAW_TRIP_COLUMNS))


def raw_vendors(spark):
    return spark.createDataFrame([_fields(x, 2) for x in VENDOR_LINES], ", ".join(f"{c} string" for c in RAW_VENDOR_COLUMNS))


def write_lines(path, lines):
    import os

    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w") as out:
        out.write("\n".join(lines) + "\n")
    return path
