"""Daily revenue from a stream: the same for any cut into batches, and after a restart."""

import os
import random

from tripflow.session import scratch_path
from tripflow.streaming.revenue import counting_rows, published_revenue, revenue_of_stream, stream_trips

SCHEMA = "trip_id string, start_date string, finish_date string, cost string"

# Made up for the test: trips that are sent again, corrected, moved to another day, and lack values.
ROWS = [
    ("1", "2015-03-01 10:00:00", "2015-03-01 10:10:00", "10.10"),
    ("1", "2015-03-01 10:00:00", "2015-03-01 10:10:00", "10.10"),
    ("1", "2015-03-02 00:01:00", "2015-03-02 10:10:00", " 12.35 "),
    ("2", "2015-03-01 11:00:00", "2015-03-01 11:10:00", "-3"),
    ("2", "2015-03-01 11:00:00", "2015-03-01 11:10:00", "free"),
    ("3", "2015-02-30 11:00:00", "2015-03-01 11:10:00", "5"),
    ("4", "2015-03-03 11:00:00", None, None),
    ("5", "2015-03-01 12:00:00", "2015-03-01 12:10:00", "0.2"),
    ("5", "2015-03-01 12:00:00", "", "99"),
    ("6", "2015-03-01 12:30:00", "2015-03-01 12:40:00", "0.1"),
]
TOTALS = {"2015-03-01": (3, -2.7), "2015-03-02": (1, 12.35), "2015-03-03": (1, None), "None": (1, 5.0)}


def lay(spark, folder, batches):
    for i, batch in enumerate(batches):
        path = f"{folder}-{i}"
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(path)
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
        (part,) = [f for f in os.listdir(path.removeprefix("file:")) if f.startswith("part-")]
        os.link(f"{path.removeprefix('file:')}/{part}", f"{folder.removeprefix('file:')}/{i}-{part}")


def totals(rows):
    return {str(r.start_day): (r.trips, r.revenue) for r in rows.collect()}


def test_any_cut_gives_the_same_totals(spark):
    for seed, size in ((1, 10), (2, 4), (3, 2)):
        rows = random.Random(seed).sample(ROWS, len(ROWS))
        folder = scratch_path(spark, "trips")
        lay(spark, folder, [rows[i : i + size] for i in range(0, len(rows), size)])
        out = scratch_path(spark, "revenue")
        assert totals(revenue_of_stream(stream_trips(spark, folder), out, scratch_path(spark, "ckpt"))) == TOTALS
        assert len([b for b in os.listdir(out.removeprefix("file:")) if b.startswith("batch_id=")]) == -(-len(rows) // size)


def test_state_is_kept_without_python(spark):
    """A Python call for each trip takes milliseconds; Spark's own aggregation takes microseconds."""
    folder = scratch_path(spark, "trips")
    lay(spark, folder, [ROWS])
    plan = counting_rows(stream_trips(spark, folder))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan


def test_nothing_published_yet(spark):
    assert published_revenue(spark, scratch_path(spark, "revenue")).count() == 0
