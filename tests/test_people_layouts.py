import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripflow.plans import people
from tripflow.sources.files import read_generic, read_json, sql_on_file
from tripflow.sources.lines import lines_to_dynamic_table, lines_to_typed_table, parse_json_strings

# Made-up person rows for the tests, with padding, case variants, nulls and a repeat.
PEOPLE = [
    (1, "Ann", 30, "red", "hi"),
    (1, "Ann", 30, "red", "hi"),
    (2, " Bob\t", 19, "Red", None),
    (3, "Cé", None, None, ""),
    (4, "Dan", 13, "RED", "x" * 2000),
    (5, "Eve", -1, " blue ", "y"),
]
SCHEMA = "id bigint, name string, age bigint, favorite_color string, comments string"


@pytest.fixture
def folks(spark):
    return spark.createDataFrame(PEOPLE, SCHEMA)


def _rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=str)


def test_projection_filter_and_counts(spark, folks):
    assert _rows(people.project_expressions(folks)) == _rows(
        spark.createDataFrame([(n, a + 1 if a is not None else None) for _, n, a, _, _ in PEOPLE], "name string, age_plus_one bigint")
    )
    assert sorted(r.id for r in people.older_than(folks).collect()) == [1, 1]
    assert sorted(r.name for r in people.teenager_names(spark, folks).collect()) == [" Bob\t", "Dan"]
    counts = {r.age: r["count"] for r in people.count_by_age(folks).collect()}
    assert counts == {30: 2, 19: 1, None: 1, 13: 1, -1: 1}


def test_views_replace_and_share(spark, folks):
    assert people.query_view(spark, folks, "people", "SELECT * FROM people").count() == 6
    assert people.query_view(spark, folks.limit(2), "people", "SELECT * FROM people").count() == 2
    shared = people.query_global_view(spark, folks, "people")
    assert shared.sparkSession is not spark
    assert _rows(shared) == _rows(folks)


def test_partitioned_write_keeps_exact_values(spark, folks, tmp_dir):
    out = os.path.join(tmp_dir, "by-colour")
    back = people.write_by_colour(folks, out)
    assert back.columns[-1] == "favorite_color"
    assert _rows(back, folks.columns) == _rows(folks)
    folders = set(os.listdir(out))
    assert {"favorite_color=red", "favorite_color=Red", "favorite_color=RED", "favorite_color=__HIVE_DEFAULT_PARTITION__"} <= folders
    red = back.filter(F.col("favorite_color") == "red")
    assert red.count() == 2
    assert re.search(r"PartitionFilters: \[[^]]*favorite_color", red._jdf.queryExecution().executedPlan().toString())
    data_files = [f for f in os.listdir(os.path.join(out, "favorite_color=red")) if f.endswith(".parquet")]
    assert "favorite_color" not in spark.read.parquet(os.path.join(out, "favorite_color=red", data_files[0])).columns


def test_bucketed_tables_and_drop(spark, folks, tmp_dir):
    table = people.save_bucketed_by_name(folks, "people_bucketed_t", os.path.join(tmp_dir, "b1"))
    assert _rows(table, folks.columns) == _rows(folks)
    desc = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED people_bucketed_t").collect()}
    assert desc["Num Buckets"] == "42" and "name" in desc["Bucket Columns"] and "age" in desc["Sort Columns"]
    again = people.resave_after_drop(folks, "people_bucketed_t", os.path.join(tmp_dir, "b2"), os.path.join(tmp_dir, "b3"))
    assert _rows(again, folks.columns) == _rows(folks)
    people.drop_table(spark, "people_bucketed_t")
    people.drop_table(spark, "people_bucketed_t")
    assert not spark.catalog.tableExists("people_bucketed_t")
    pb = people.save_partitioned_bucketed(folks, "people_pb_t", os.path.join(tmp_dir, "pb"))
    assert _rows(pb, folks.columns) == _rows(folks)
    desc = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED people_pb_t").collect()}
    assert desc["Num Buckets"] == "42"
    people.drop_table(spark, "people_pb_t")


def test_generic_save_modes_and_formats(spark, folks, tmp_dir):
    out = os.path.join(tmp_dir, "cols")
    back = people.save_columns(folks, out)
    assert back.columns == ["name", "favorite_color"] and back.count() == 6
    with pytest.raises(AnalysisException):
        people.save_columns(folks, out)
    assert people.save_columns(folks, out, mode="overwrite").count() == 6
    as_json = people.save_columns(folks, os.path.join(tmp_dir, "cols-json"), format="json")
    assert _rows(as_json, ["name", "favorite_color"]) == _rows(folks, ["name", "favorite_color"])
    pq = os.path.join(tmp_dir, "pq")
    folks.write.parquet(pq)
    assert _rows(read_generic(spark, pq)) == _rows(folks)
    assert _rows(sql_on_file(spark, pq)) == _rows(folks)


def test_orc_options_reach_the_files(spark, folks, tmp_dir):
    import glob

    out = os.path.join(tmp_dir, "orc")
    back = people.write_orc_indexed(folks.coalesce(1), out)
    assert _rows(back) == _rows(folks)
    assert back.filter(F.col("favorite_color") == "red").count() == 2
    # Read the stripe footer: a bloom filter stream for favorite_color only (column 4 after
    # the root struct), and dictionary encoding for every string column (threshold 1.0).
    jvm = spark._jvm
    orc_file = glob.glob(os.path.join(out, "*.orc"))[0]
    reader = jvm.org.apache.orc.OrcFile.createReader(
        jvm.org.apache.hadoop.fs.Path(orc_file), jvm.org.apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    )
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0))
    streams = {(str(s.getKind()), s.getColumn()) for s in footer.getStreamsList()}
    assert {c for k, c in streams if k.startswith("BLOOM_FILTER")} == {4}
    assert {c for k, c in streams if k == "DICTIONARY_DATA"} == {2, 4, 5}


def test_json_round_trip_infers_long_and_nulls(spark, folks, tmp_dir):
    src = os.path.join(tmp_dir, "json")
    folks.write.json(src)
    back = read_json(spark, src)
    assert back.columns == sorted(folks.columns)
    assert dict(back.dtypes)["age"] == "bigint"
    out = people.json_to_parquet(spark, src, os.path.join(tmp_dir, "name-age"))
    assert _rows(out) == _rows(folks, ["name", "age"])


def test_lines_to_tables(spark):
    # Made-up "name, age" lines with the usual defects.
    lines = spark.createDataFrame(
        [("Ann, 15",), (" Bob ,\t19 ",), ("Cy",), ("Di, abc",), ("Ed, 3.5",), ("",), ("Flo, 17, extra",), ("Gus, 99999999999",)],
        "value string",
    )
    typed = [tuple(r) for r in lines_to_typed_table(lines).collect()]
    assert typed == [("Ann", 15), (" Bob ", 19), ("Cy", None), ("Di", None), ("Ed", None), ("", None), ("Flo", 17), ("Gus", 99999999999)]
    dynamic = [tuple(r) for r in lines_to_dynamic_table(lines, "name age").collect()]
    assert dynamic[1] == (" Bob ", "19") and dynamic[2] == ("Cy", None) and dynamic[3] == ("Di", "abc")
    assert [r.value for r in people.teen_report_lines(lines).collect()] == ["Name: Ann", "Name:  Bob ", "Name: Flo"]


def test_json_strings_to_nested_records(spark):
    # Made-up profile lines, one cut short.
    values = ['{"name":"A","address":{"city":"X","state":"NY"}}', ' { "address" : null , "name" : "B" } ',
              '{"address":{"state":"ny","city":null},"name":"C","zip":"1"}', '{"name":"D","address":{"city":"Y"',
              '{"name":"E","address":{"city":', '{"name":"F"} trailing', '{"name":"G","address":{"city":"Z"}}}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = [(r.name, None if r.address is None else tuple(r.address)) for r in parse_json_strings(df).collect()]
    assert rows == [("A", ("X", "NY")), ("B", None), ("C", (None, "ny")), (None, None), (None, None), (None, None), (None, None)]


def test_merged_schema_and_partition_discovery(spark, tmp_dir):
    from tripflow.sources.files import read_partitioned

    root = os.path.join(tmp_dir, "merged")
    spark.createDataFrame([("t1", "2015-02-28")], "trip_id string, start_date string").write.parquet(f"{root}/month=201502")
    spark.createDataFrame([("t2", "2015-03-01", "7.5")], "trip_id string, start_date string, cost string").write.parquet(f"{root}/month=201503")
    merged = read_partitioned(spark, root)
    assert dict(merged.dtypes)["month"] == "int"
    rows = {r.trip_id: (r.start_date, r.cost, r.month) for r in merged.collect()}
    assert rows == {"t1": ("2015-02-28", None, 201502), "t2": ("2015-03-01", "7.5", 201503)}


def test_layouts_keep_empty_colours_and_few_files(spark, tmp_dir):
    # Made-up people with colours that can't name a folder as they are.
    colours = ["", "=", "=red", None, " red ", "Red"]
    df = spark.createDataFrame([(i, f"n{i % 50}", i % 90, colours[i % 6], None) for i in range(600)], SCHEMA).repartition(16)
    want = sorted((r.id, r.favorite_color) for r in df.collect())
    laid = people.write_by_colour(df, os.path.join(tmp_dir, "colours"))
    assert sorted((r.id, r.favorite_color) for r in laid.collect()) == want
    table = people.save_partitioned_bucketed(df, "people_colour_check", os.path.join(tmp_dir, "pb"))
    assert sorted((r.id, r.favorite_color) for r in table.collect()) == want
    people.drop_table(spark, "people_colour_check")
    bucketed = people.save_bucketed_by_name(df, "people_file_check", os.path.join(tmp_dir, "bf"))
    assert len(bucketed.inputFiles()) <= 42
    people.drop_table(spark, "people_file_check")


def test_json_syntax_and_types(spark):
    # Made-up lines: single quotes are no JSON; a field of another type only loses itself.
    values = ["{'name':'A'}", '{"name":"B","address":"x"}', '{"name":NaN}', "[1]", "7", ""]
    rows = parse_json_strings(spark.createDataFrame([(v,) for v in values], "value string")).select("name", "address").collect()
    assert [tuple(r) for r in rows] == [(None, None), ("B", None), (None, None), (None, None), (None, None), (None, None)]


def test_bucketed_tables_join_without_a_shuffle(spark, folks, tmp_dir):
    a = people.save_bucketed_by_name(folks, "people_bucketed_a", os.path.join(tmp_dir, "ba"))
    b = people.save_bucketed_by_name(folks.select("id", "name", "age", "favorite_color", "comments"), "people_bucketed_b", os.path.join(tmp_dir, "bb"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.alias("a").join(b.alias("b"), "name")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == folks.alias("x").join(folks.alias("y"), "name").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        people.drop_table(spark, "people_bucketed_a")
        people.drop_table(spark, "people_bucketed_b")


def test_each_name_lies_in_one_bucket(spark, tmp_dir):
    # Made-up names with case and padding variants, many rows each.
    names = ["Ann", "ann", " Ann", "Bo", "Cy\t", "Dé"]
    rows = [(i, names[i % len(names)], i % 90, "red", None) for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    table = people.save_bucketed_by_name(df, "people_bucket_check", os.path.join(tmp_dir, "bk"))
    placed = table.select("name", F.regexp_extract(F.input_file_name(), r"_(\d{5})\.", 1).alias("bucket"))
    assert placed.filter(F.col("bucket") == "").count() == 0
    per_name = {r.name: r.buckets for r in placed.groupBy("name").agg(F.countDistinct("bucket").alias("buckets")).collect()}
    assert per_name == {n: 1 for n in names}
    assert placed.select("bucket").distinct().count() > 1
    people.drop_table(spark, "people_bucket_check")
