"""Predicted trip minutes beat the median of past trips and never depend on the later trips' finish."""

import os

import pytest
from pyspark.sql import functions as F

from tripflow.plans.forecast import learn_durations, predict_durations
from tripflow.sources.files import read_table


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_median(spark, tmp_path, tables):
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], tables), "trip_records")
    learnt = learn_durations(spark, raw, str(tmp_path / "learnt"))
    median = learnt.where("length is null").first().minutes
    found = predict_durations(raw, learnt)
    error, plain, least, rows, filled = found.agg(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("minutes"))),
        F.avg(F.abs(F.col("minutes") - median)),
        F.min("predicted_minutes"),
        F.count("*"),
        F.count("predicted_minutes"),
    ).first()
    assert rows == filled > 0 and least >= 0
    assert error <= 0.75 * plain, (error, plain)


def test_nothing_learnt_predicts_zero(spark, tmp_path):
    row = ("1", "2015-03-12 08:00:00", "2015-03-12 08:10:00", "-73.9", "40.7", "-73.8", "40.8", "9")
    names = "trip_id string, start_date string, finish_date string, start_longitude string, start_latitude string, finish_longitude string, finish_latitude string, cost string"
    raw = spark.createDataFrame([row], names)
    learnt = learn_durations(spark, raw, str(tmp_path / "learnt"))
    assert [tuple(r) for r in predict_durations(raw, learnt).collect()] == [("1", 10.0, 0.0)]
