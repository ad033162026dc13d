"""How long a trip will take, learnt from past trips with the same length and start hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import haversine_km
from tripflow.functions.temporal import after_date, duration_seconds
from tripflow.plans.trips import DEFAULT_CUTOFF, parse_trips

#: Past trips that a length and hour must have had to be told apart from other hours.
ENOUGH = 30


def _usable(raw: DataFrame) -> DataFrame:
    """Trips with a positive duration and known ends; lengths fall in steps that grow with them (under 60 in all)."""
    typed = parse_trips(raw).where("finish_ts > start_ts").dropna(subset=["start_lon", "start_lat", "finish_lon", "finish_lat"])
    km = haversine_km(F.col("start_lon"), F.col("start_lat"), F.col("finish_lon"), F.col("finish_lat"))
    return typed.select(
        "trip_id",
        "start_ts",
        duration_seconds(F.col("start_ts"), F.col("finish_ts")).alias("seconds"),
        F.floor(F.log2(km + 1) * 4).cast("int").alias("length"),
        F.hour("start_ts").alias("hour"),
    )


def learn_durations(spark: SparkSession, raw: DataFrame, out_path: str, until: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the median minutes per length and start hour, per length, and of all trips up to ``until``.

    A null ``hour`` or ``length`` stands for all of them.  Medians are taken over
    counts of whole seconds, so they are exact and take little memory.
    """
    past = _usable(raw).where(~after_date(F.col("start_ts"), until))
    learnt = past.rollup("length", "hour").agg(F.count("*").alias("trips"), (F.median("seconds") / 60).alias("minutes"))
    learnt.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(learnt.schema).parquet(out_path)


def predict_durations(raw: DataFrame, learnt: DataFrame, after: str = DEFAULT_CUTOFF) -> DataFrame:
    """Real and predicted minutes of every usable trip that starts after a date.

    Hours with few past trips of a length fall back on the length alone, lengths
    never seen on all trips; with nothing learnt the prediction is 0.
    """
    overall = learnt.where("length is null").select("minutes").first()
    by_hour = learnt.where((F.col("trips") >= ENOUGH) & F.col("hour").isNotNull()).select("length", "hour", F.col("minutes").alias("of_hour"))
    by_length = learnt.where("length is not null and hour is null").select("length", F.col("minutes").alias("of_length"))
    rows = _usable(raw).where(after_date(F.col("start_ts"), after))
    rows = rows.join(by_hour, ["length", "hour"], "left").join(by_length, "length", "left")
    fallback = F.lit(float(overall.minutes) if overall and overall.minutes is not None else 0.0)
    return rows.select("trip_id", (F.col("seconds") / 60).alias("minutes"), F.coalesce("of_hour", "of_length", fallback).alias("predicted_minutes"))
