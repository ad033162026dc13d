import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripflow.sinks.files import write_parquet, write_text_report, write_tsv
from tripflow.sources.files import read_tsv_lines


def test_tsv_round_trip_is_exact(spark, tmp_dir):
    df = spark.createDataFrame([('a"b', 1.5, None), (" pad ", None, "x"), (None, None, None)], "a string, b double, c string")
    out = os.path.join(tmp_dir, "t")
    write_tsv(df, out, order_by=[F.col("a")])
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    back = read_tsv_lines(spark, out, [("a", "string"), ("b", "double"), ("c", "string")])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_text_report_header_first_and_ordered(spark, tmp_dir):
    df = spark.createDataFrame([("b", 2.0), (None, None), ("a", 1.0)], "k string, v double")
    out = os.path.join(tmp_dir, "r")
    write_text_report(df, out, "K|V", "|", [("v", True)])
    assert [r.value for r in spark.read.text(out).collect()] == ["K|V", "b|2.0", "a|1.0", "|"]


def test_parquet_save_modes(spark, tmp_dir):
    df = spark.range(3)
    out = os.path.join(tmp_dir, "p")
    write_parquet(df, out)
    with pytest.raises(AnalysisException):
        write_parquet(df, out)
    write_parquet(df, out, mode="append")
    assert spark.read.parquet(out).count() == 6
    write_parquet(df, out, mode="overwrite")
    assert spark.read.parquet(out).count() == 3


def test_jdbc_partitioned_read_needs_all_bounds(spark):
    from tripflow.sources.jdbc import read_jdbc

    with pytest.raises(ValueError, match="lower_bound"):
        read_jdbc(spark, "jdbc:none://nowhere", "people", partition_column="id", lower_bound=0)


def test_large_ordered_output_is_written_by_several_tasks(spark, tmp_dir):
    import glob

    out = os.path.join(tmp_dir, "many")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # stands in for more data
    try:  # One key for all rows: they are split all the same.
        write_tsv(spark.range(50_000).select(F.lit("hot").alias("k"), "id"), out, order_by=[F.col("k")])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(out + "/part-*")) > 1 and spark.read.text(out).count() == 50_000
