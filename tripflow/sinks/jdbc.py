"""Write DataFrames to database tables through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    mode: str = "errorifexists",
    column_types: str | None = None,
    num_partitions: int | None = None,
    **options,
) -> None:
    """Create and fill ``table``; ``mode`` is errorifexists, overwrite or append.

    ``column_types`` chooses the created columns' types, for example
    ``"name CHAR(64), comments VARCHAR(1024)"``.  ``num_partitions`` caps the
    number of concurrent connections by coalescing first.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    if column_types is not None:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
