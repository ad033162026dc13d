"""Hot keys: one trip id holding a third of the vendor rows gives the same answers as plain joins."""

from pyspark.sql import functions as F

from tripflow.operators.relational import left_join_skew_safe, left_lookup_few
from tripflow.plans import trips
from tripflow.session import stored

HOT = "100000000001"


def _skewed(spark, n=30_000):
    ids = spark.range(n).select(F.format_string("%012d", F.col("id") + 200000000000).alias("trip_id"))
    vendors = ids.select("trip_id", F.lit("2").alias("vendor_id")).unionByName(
        spark.range(n // 2).select(F.lit(HOT).alias("trip_id"), F.when(F.col("id") % 3 == 0, None).otherwise(F.lit("1")).alias("vendor_id"))
    )
    trip_rows = ids.limit(1000).unionByName(spark.createDataFrame([(HOT,), (HOT,), ("no-vendor",)], "trip_id string"))
    return trip_rows.withColumn("start_date", F.lit("2015-03-20 10:00:00")), vendors


def _bag(df):
    return sorted(((tuple(x)[:-1], x[-1]) for x in df.groupBy(*df.columns).count().collect()), key=str)


def test_skew_safe_left_join_equals_left_join(spark):
    left, right = _skewed(spark)
    assert _bag(left_join_skew_safe(left, right, "trip_id")) == _bag(left.join(right, "trip_id", "left"))


def test_lookup_of_a_hot_key_equals_left_join(spark):
    left, right = _skewed(spark)
    small = left.filter(F.col("trip_id").isin(HOT, "no-vendor", "200000000007"))
    assert _bag(left_lookup_few(small, right, "trip_id")) == _bag(small.join(right, "trip_id", "left"))


def _busy_tasks(df):
    return df.groupBy(F.spark_partition_id()).count().count()


def test_lookups_stay_spread_over_tasks(spark):
    left, right = _skewed(spark)
    # One key with half of all vendor rows: the vendors are never shuffled, so it stays where it is.
    assert _busy_tasks(left_lookup_few(left.filter(F.col("trip_id") == HOT).limit(3), right, "trip_id")) > 1
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # stands in for more data
    try:  # Many keys, joined by a shuffle.
        assert _busy_tasks(left_lookup_few(right.select("trip_id").distinct().limit(20_000), right, "trip_id")) > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_an_id_hot_in_both_tables_joins_few_rows(spark):
    hot = spark.range(3000).select(F.lit(HOT).alias("trip_id"), F.lit("2015-03-20 10:00:00").alias("start_date"))
    vendors = spark.range(4000).select(F.lit(HOT).alias("trip_id"), F.lit("1").alias("vendor_id"))
    assert [tuple(r) for r in trips.vendor_daily_counts(hot, vendors).select("vendor_id", "trips").collect()] == [("1", 12_000_000)]


def test_trips_with_vendors_reuses_the_trip_shuffle(spark, sf_small):
    from tripflow.sources.files import read_table

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = trips.trips_with_vendors(read_table(spark, sf_small, "trip_records"), read_table(spark, sf_small, "trip_vendors"))
        expected = read_table(spark, sf_small, "trip_records").join(read_table(spark, sf_small, "trip_vendors"), "trip_id", "left")
        assert joined.count() == expected.count()
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan and "ReusedExchange" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_top_k_per_group_matches_pandas_on_a_hot_group(spark):
    from tripflow.operators.relational import top_k_per_group

    df = spark.range(20_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.format_string("g%d", F.col("id") % 50)).alias("g"),
        (F.col("id") * 7919 % 1000).cast("double").alias("v"),
        F.format_string("%06d", F.col("id")).alias("t"),
    )
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], 3, [F.col("v").desc(), F.col("t")]).select("g", "rank", "t", "v").collect())
    pdf = df.toPandas().sort_values(["g", "v", "t"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    want = sorted((r.g, r.rank, r.t, r.v) for r in pdf[pdf["rank"] <= 3].itertuples())
    assert got == want
    plan = top_k_per_group(df, ["g"], 3, [F.col("v").desc()])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_joins_with_a_hot_key_are_split(spark):
    """One trip id holds three quarters of the rows of either side; no join of it may stay in one task."""
    def rows(hot):
        ids = F.when(F.col("id") < hot, HOT).otherwise(F.format_string("%012d", F.col("id") % 4000))
        return stored(spark.range(hot + 4000).select(ids.alias("trip_id"), F.md5(F.col("id").cast("string")).alias("vendor_id")).repartition(8), "rows")

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        trip_rows = rows(12_000).select("trip_id", F.lit("2015-03-20 10:00:00").alias("start_date"), F.col("vendor_id").alias("note"))
        for result, count in ((trips.trips_with_vendors(trip_rows, rows(3)), 40_000), (trips.vendors_of_recent_trips(trip_rows, rows(12_000)), 16_000)):
            assert len(result.collect()) == count
            plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            joins = [line for line in plan.splitlines() if "Join" in line]
            assert joins and all("skew=true" in line for line in joins), plan
    finally:
        for name in settings:
            spark.conf.unset(name)
