"""The trip jobs stay in the JVM, prune columns, push bounds and never sort or shuffle whole tables."""

from tripflow.plans import trips
from tripflow.sources.files import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_reads_two_columns_without_python(spark, sf_small):
    plan = _plan(trips.hourly_duration(read_table(spark, sf_small, "trip_records")))
    assert "ReadSchema: struct<start_date:string,finish_date:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_sum" in plan or "partial_count" in plan


def _ranking_plan(spark, monkeypatch, ranked):
    """The plan of the rows that a fastest-trips job ranks, taken where it looks up their vendors."""
    seen = []
    monkeypatch.setattr(trips, "left_lookup_few", lambda best, vendors, key: seen.append(best) or best.join(vendors, key, "left"))
    ranked()
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        return _plan(seen[0].select("*"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_top_k_is_not_a_full_sort_and_pushes_the_date_bound(spark, sf_small, monkeypatch):
    raw, vendors = (read_table(spark, sf_small, t) for t in ("trip_records", "trip_vendors"))
    plan = _ranking_plan(spark, monkeypatch, lambda: trips.fastest_trips(raw, vendors))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(start_date,2015-03-11)" in plan
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.endswith("finish_latitude:string>") and "cost" not in schema


def test_vendor_lookup_scans_no_trips_again(spark, sf_small):
    plan = _plan(trips.fastest_trips(*(read_table(spark, sf_small, t) for t in ("trip_records", "trip_vendors"))))
    assert "trip_vendors" in plan and "trip_records" not in plan


def test_shared_folder_comes_from_the_session(spark):
    from tripflow.session import scratch_path, shared_dir

    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert scratch_path(spark, "x").startswith(shared_dir(spark) + "/x-")


def test_typed_copy_prunes_days_before_the_cutoff(spark, sf_small, monkeypatch):
    from tripflow.plans import folder_jobs

    typed = folder_jobs.typed_trip_copy(spark, sf_small)
    plan = _ranking_plan(spark, monkeypatch, lambda: trips.fastest_trips_typed(typed, read_table(spark, sf_small, "trip_vendors")))
    assert "PartitionFilters: [isnotnull(start_day" in plan and "2015-03-11" in plan
