"""Database tables through JDBC.

Parallel reads split the table on a numeric column between two bounds; the
bounds only decide the split points, every row is still read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    custom_schema: str | None = None,
    **options,
) -> DataFrame:
    """Read a database table, in parallel when a partition column is given.

    ``custom_schema`` overrides the types of the named columns on read, for
    example ``"id DECIMAL(38, 0), name STRING"``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    if custom_schema is not None:
        reader = reader.option("customSchema", custom_schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_jdbc_with_properties(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """The shorthand form: connection properties as a dictionary."""
    return spark.read.jdbc(url, table, properties=properties)
