"""File and table writers.

Writers never trim or quote values behind the caller's back, and each one
states its save mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import format_line


def _in_order(rows: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Sort over all partitions; rows with equal keys may be split between tasks."""
    return rows.withColumn("_row", F.monotonically_increasing_id()).orderBy(*keys, "_row").drop("_row")


def write_tsv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    order_by: Sequence[Column] = (),
) -> None:
    """Headerless tab-separated text; null as an empty field, values untrimmed and unquoted.

    With ``order_by`` the rows are in that order across the part files, which
    are written side by side; adaptive execution puts a small report into one.
    """
    out = _in_order(df, order_by) if order_by else df
    (
        out.write.mode(mode)
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_text_report(
    rows: DataFrame,
    path: str,
    header: str,
    sep: str,
    order_by: Sequence[tuple[str, bool]] = (),
    mode: str = "overwrite",
) -> None:
    """A report: one header line, then one line per row.

    ``order_by`` lists ``(column, descending)`` pairs; nulls sort last.
    Fields are joined with ``sep``; null becomes an empty field and numbers
    keep full precision.  The header and body are sorted as one union, so the
    header is the first line of the first part file.
    """
    body = rows.select(
        F.lit(1).alias("_section"),
        *[F.col(name).alias(f"_k{i}") for i, (name, _) in enumerate(order_by)],
        format_line(sep, *[F.col(c) for c in rows.columns]).alias("value"),
    )
    head = body.sparkSession.createDataFrame([(header,)], "value string").select(
        F.lit(0).alias("_section"),
        *[F.lit(None).cast(body.schema[f"_k{i}"].dataType).alias(f"_k{i}") for i in range(len(order_by))],
        F.col("value"),
    )
    keys = [F.col("_section")] + [
        F.col(f"_k{i}").desc_nulls_last() if desc else F.col(f"_k{i}").asc_nulls_last()
        for i, (_, desc) in enumerate(order_by)
    ]
    report = _in_order(head.unionByName(body), keys).select("value")
    report.write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet; by default fails if the path exists, ``overwrite`` replaces it."""
    df.write.mode(mode).parquet(path)


def save_generic(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    format: str | None = None,
    mode: str = "errorifexists",
    **options,
) -> None:
    """Save chosen columns in a named format, Parquet by default."""
    out = df.select(*columns) if columns else df
    out.write.save(path, format=format, mode=mode, **options)


def write_partitioned(
    df: DataFrame,
    path: str,
    column: str,
    format: str = "parquet",
    mode: str = "overwrite",
    rebalance: bool = True,
) -> None:
    """One folder per value of ``column``; null goes to the default-value folder.

    With ``rebalance`` (the default) rows are first rebalanced by ``column``:
    adaptive execution gathers each value into few, evenly sized partitions
    and splits a value that holds a large share of the rows, so the number of
    files stays near (values x size / target size) whatever the input order.
    Without it each task writes one file per value it holds, which is
    cheaper when the input is already clustered by ``column``.
    """
    out = df.hint("rebalance", column) if rebalance else df.sortWithinPartitions(column)
    out.write.mode(mode).partitionBy(column).format(format).save(path)


def folder_text(value: Column) -> Column:
    """Text as a partition value; the empty string, which no folder can be named for, becomes ``=``."""
    return F.when((value == "") | value.startswith("="), F.concat(F.lit("="), value)).otherwise(value)


def text_of_folder(value: Column) -> Column:
    """The text that :func:`folder_text` stands for."""
    return F.when(value.startswith("="), F.substr(value, F.lit(2))).otherwise(value)


def save_bucketed_table(
    df: DataFrame,
    table: str,
    path: str,
    buckets: int,
    bucket_by: str,
    sort_by: str | None = None,
    partition_by: str | None = None,
    format: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Save ``df`` as a catalog table hashed into ``buckets`` buckets on ``bucket_by``.

    The table's files live at ``path`` (an external table, so saving never
    collides with leftovers in a warehouse folder).  Rows are first rebalanced by
    bucket (and partition), so a bucket gets one file, or a few if it is much
    larger than others; readers then join or group on ``bucket_by`` with tables
    bucketed the same way without a shuffle.
    """
    by = [partition_by] if partition_by else []
    out = df.withColumn("_bucket", F.pmod(F.hash(bucket_by), F.lit(buckets))).hint("rebalance", "_bucket", *by).drop("_bucket")
    writer = out.write.mode(mode).format(format).option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer = writer.bucketBy(buckets, bucket_by)
    if sort_by:
        writer = writer.sortBy(sort_by)
    writer.saveAsTable(table)


def write_orc_with_options(
    df: DataFrame,
    path: str,
    bloom_filter_columns: Sequence[str] = (),
    dictionary_key_threshold: float | None = None,
    mode: str = "overwrite",
) -> None:
    """ORC with bloom filters on chosen columns and a dictionary-encoding threshold."""
    writer = df.write.mode(mode).format("orc")
    if bloom_filter_columns:
        writer = writer.option("orc.bloom.filter.columns", ",".join(bloom_filter_columns))
    if dictionary_key_threshold is not None:
        writer = writer.option("orc.dictionary.key.threshold", str(dictionary_key_threshold))
    writer.save(path)
