"""Jobs over the person table: projections, filters, SQL views and table layouts.

The person table (``id, name, age, favorite_color, comments``) is the small
dimension that the layout and format jobs publish in several shapes.  Each
layout job returns what it wrote, read back through the catalog or the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.relational import group_count
from tripflow.sinks.files import folder_text, save_bucketed_table, save_generic, text_of_folder, write_orc_with_options, write_partitioned
from tripflow.sources.lines import lines_to_typed_table

BUCKETS = 42


def project_columns(people: DataFrame, *names: str) -> DataFrame:
    """Keep only the named columns (``name`` by default)."""
    return people.select(*(names or ("name",)))


def project_expressions(people: DataFrame) -> DataFrame:
    """Each person's ``name`` and ``age_plus_one``; null age stays null."""
    return people.selectExpr("name", "age + 1 AS age_plus_one")


def older_than(people: DataFrame, age: int = 21) -> DataFrame:
    """People strictly older than ``age``; a null age never passes."""
    return people.filter(F.col("age") > F.lit(age))


def age_between(people: DataFrame, low: int = 13, high: int = 19) -> DataFrame:
    """People aged ``low`` to ``high`` inclusive."""
    return people.filter(F.col("age").between(low, high))


def count_by_age(people: DataFrame) -> DataFrame:
    """Rows per age value; null age is its own group."""
    return group_count(people, "age")


def register_view(df: DataFrame, name: str) -> None:
    """Register ``df`` as a session view, replacing any view of that name."""
    df.createOrReplaceTempView(name)


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as view ``name`` in this session and answer ``sql`` over it."""
    register_view(df, name)
    return spark.sql(sql)


def teenager_names(spark: SparkSession, people: DataFrame, view: str = "people") -> DataFrame:
    """Names of people aged 13 to 19, answered in SQL over a session view."""
    return query_view(spark, people, view, f"SELECT name FROM {view} WHERE age BETWEEN 13 AND 19")


def query_global_view(spark: SparkSession, df: DataFrame, name: str, sql: str | None = None) -> DataFrame:
    """Share ``df`` application-wide as ``global_temp.<name>`` and query it from a new session."""
    df.createOrReplaceGlobalTempView(name)
    other = spark.newSession()
    return other.sql(sql or f"SELECT * FROM global_temp.{name}")


def teen_report_lines(lines: DataFrame) -> DataFrame:
    """``Name: <name>`` for every ``name, age`` line aged 13 to 19."""
    typed = lines_to_typed_table(lines)
    return age_between(typed).select(F.concat(F.lit("Name: "), F.col("name")).alias("value"))


def drop_table(spark: SparkSession, table: str) -> None:
    """Remove a catalog table; no error when it does not exist."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def save_bucketed_by_name(people: DataFrame, table: str, path: str) -> DataFrame:
    """``table`` with 42 buckets on ``name``, each sorted by ``age``; returns the table."""
    save_bucketed_table(people, table, path, BUCKETS, "name", sort_by="age")
    return people.sparkSession.table(table)


def save_partitioned_bucketed(people: DataFrame, table: str, path: str) -> DataFrame:
    """``table`` partitioned by ``favorite_color``, 42 buckets on ``name`` inside each partition."""
    coded = people.withColumn("favorite_color", folder_text(F.col("favorite_color")))
    save_bucketed_table(coded, table, path, BUCKETS, "name", partition_by="favorite_color")
    return people.sparkSession.table(table).withColumn("favorite_color", text_of_folder(F.col("favorite_color")))


def resave_after_drop(people: DataFrame, table: str, first_path: str, second_path: str) -> DataFrame:
    """Save, drop, drop again (harmless), save again and read ``table``.

    Each save uses its own folder, so the second table never sees the
    first one's files.
    """
    spark = people.sparkSession
    save_bucketed_by_name(people, table, first_path)
    drop_table(spark, table)
    drop_table(spark, table)
    if spark.catalog.tableExists(table):
        raise RuntimeError(f"table {table} still exists after DROP TABLE")
    return save_bucketed_by_name(people, table, second_path)


def write_by_colour(people: DataFrame, path: str) -> DataFrame:
    """One folder per ``favorite_color``; the read-back keeps the exact colour text."""
    write_partitioned(people.withColumn("favorite_color", folder_text(F.col("favorite_color"))), path, "favorite_color")
    schema = people.select(*[c for c in people.columns if c != "favorite_color"], "favorite_color").schema
    return people.sparkSession.read.schema(schema).parquet(path).withColumn("favorite_color", text_of_folder(F.col("favorite_color")))


def save_columns(people: DataFrame, path: str, columns=("name", "favorite_color"), format: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Save chosen columns in a named format (Parquet by default) and read them back."""
    save_generic(people, path, columns=list(columns), format=format, mode=mode)
    return people.sparkSession.read.load(path, format=format)


def write_orc_indexed(people: DataFrame, path: str) -> DataFrame:
    """ORC with a bloom filter on ``favorite_color`` and dictionary threshold 1.0, read back."""
    write_orc_with_options(people, path, bloom_filter_columns=["favorite_color"], dictionary_key_threshold=1.0)
    return people.sparkSession.read.orc(path)


def json_to_parquet(spark: SparkSession, json_path: str, out_path: str) -> DataFrame:
    """Load people from JSON lines, keep ``name`` and ``age``, save as Parquet and read back."""
    spark.read.json(json_path).select("name", "age").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
