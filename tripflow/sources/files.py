"""File and table readers.

Each reader is the Spark call a user would write, with the options that make
it exact for this data (no trimming, empty field as null, declared schemas
instead of inference on large inputs).  Paths are any Hadoop URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``, line breaks removed, nothing else changed."""
    return spark.read.text(path)


def read_csv_with_schema(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Headerless CSV with a declared schema.

    No inference pass over the data, values keep their padding, and an empty
    field reads as null.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_tsv_lines(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Headerless tab-separated text of unquoted values; an empty field is null.

    Read as plain lines split at tabs, so a row whose fields are all null (a
    line holding only tabs) is kept, where the CSV reader would skip it as
    blank.  ``columns`` lists ``(name, type)`` pairs.
    """
    from pyspark.sql import functions as F

    pieces = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        *[F.nullif(F.get(pieces, i), F.lit("")).try_cast(t).alias(n) for i, (n, t) in enumerate(columns)]
    )


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """CSV with a header line, inferring column types from the data.

    Inference reads the input an extra time; prefer a declared schema for
    large inputs.
    """
    return spark.read.load(path, format="csv", sep=sep, inferSchema="true", header="true" if header else "false")


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Parquet with its stored schema; ``merge_schema`` unions differing file schemas."""
    if merge_schema:
        return spark.read.option("mergeSchema", "true").parquet(path)
    return spark.read.parquet(path)


def read_partitioned(spark: SparkSession, root: str, merge_schema: bool = True) -> DataFrame:
    """A folder tree of ``column=value`` sub-folders as one table.

    Partition values become columns (typed by inference, e.g. ``key=1`` gives
    an integer ``key``); with ``merge_schema`` the union of all files' columns
    is read and a column absent from a file is null.
    """
    return read_parquet(spark, root, merge_schema=merge_schema)


def read_generic(spark: SparkSession, path: str, format: str | None = None, **options) -> DataFrame:
    """Read ``path`` in the named format; Parquet when none is named."""
    return spark.read.load(path, format=format, **options)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; without a schema the union of field names is inferred, absent fields are null."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """ORC with its stored schema."""
    return spark.read.orc(path)


def sql_on_file(spark: SparkSession, path: str, format: str = "parquet", columns: str = "*") -> DataFrame:
    """Query a file by path in SQL without registering a table first."""
    if "`" in path:
        raise ValueError("path must not contain a backtick")
    return spark.sql(f"SELECT {columns} FROM {format}.`{path}`")
