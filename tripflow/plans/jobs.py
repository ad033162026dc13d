"""End-to-end trip jobs: read an input, compute, write a published output.

Each job takes its input and output paths and returns the written result read
back, so callers see exactly what was published.  The raw input can be
Parquet, headerless CSV with the declared all-text schema, or plain text lines;
the three readers feed one implementation per question, so the answers agree
by construction.  Outputs are overwritten, so a rerun after a failure gives
the same result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.parsing import parse_time
from tripflow.functions.temporal import start_day
from tripflow.functions.text import split_pieces
from tripflow.plans import trips
from tripflow.session import scratch_path
from tripflow.sinks.files import write_partitioned, write_text_report, write_tsv
from tripflow.sources.files import read_csv_with_schema, read_table, read_text, read_tsv_lines
from tripflow.sources.schemas import (
    CSV_TRIP_COLUMNS,
    CSV_TRIP_SCHEMA,
    CSV_VENDOR_COLUMNS,
    CSV_VENDOR_SCHEMA,
    RAW_TRIP_COLUMNS,
    RAW_VENDOR_COLUMNS,
    TYPED_TRIP_DDL,
)

HOURLY_COLUMNS = [("HourOfDay", "string"), ("AverageTripDuration", "double")]
FASTEST_COLUMNS = [("TripID", "string"), ("Speed", "double"), ("VendorID", "string")]

HOURLY_REPORT_HEADER = "HourOfDay\tAverageTripDuration"
HOURLY_REPORT_SEP = "\t\t"
FASTEST_REPORT_HEADER = "Ride\t\tSpeed\t\tVendor"
FASTEST_REPORT_SEP = "\t"


# ---------------------------------------------------------------- readers


def fields_from_lines(lines: DataFrame, names, sep: str = ",") -> DataFrame:
    """Split delimited lines into named text columns; an empty field becomes null."""
    pieces = split_pieces(F.col("value"), sep)
    return lines.select(*[F.nullif(F.get(pieces, i), F.lit("")).alias(n) for i, n in enumerate(names)])


def raw_trips_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw trips from headerless comma-separated text lines."""
    return fields_from_lines(read_text(spark, path), RAW_TRIP_COLUMNS)


def raw_vendors_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw vendor rows from ``trip_id,vendor_id`` text lines."""
    return fields_from_lines(read_text(spark, path), RAW_VENDOR_COLUMNS)


def raw_trips_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw trips from headerless CSV read with the declared all-text schema."""
    return read_csv_with_schema(spark, path, CSV_TRIP_SCHEMA).toDF(*RAW_TRIP_COLUMNS)


def raw_vendors_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw vendor rows from headerless CSV read with the declared schema."""
    return read_csv_with_schema(spark, path, CSV_VENDOR_SCHEMA).toDF(*RAW_VENDOR_COLUMNS)


def read_raw(spark: SparkSession, path: str, kind: str, fmt: str) -> DataFrame:
    """Raw ``trips`` or ``vendors`` stored as ``parquet``, ``csv`` or ``text``."""
    readers = {
        ("trips", "text"): raw_trips_from_text,
        ("vendors", "text"): raw_vendors_from_text,
        ("trips", "csv"): raw_trips_from_csv,
        ("vendors", "csv"): raw_vendors_from_csv,
    }
    if fmt == "parquet":
        names = RAW_TRIP_COLUMNS if kind == "trips" else RAW_VENDOR_COLUMNS
        declared = CSV_TRIP_COLUMNS if kind == "trips" else CSV_VENDOR_COLUMNS
        stored = spark.read.parquet(path)
        if set(declared) <= set(stored.columns):
            # Output of csv_to_parquet keeps the declared CSV column names.
            return stored.select(*declared).toDF(*names)
        return stored.select(*names)
    if (kind, fmt) not in readers:
        raise ValueError(f"unknown input {kind!r} in format {fmt!r}; use parquet, csv or text")
    return readers[(kind, fmt)](spark, path)


# ---------------------------------------------------------------- Q1: mean duration per start hour


def hourly_duration_job(spark: SparkSession, trips_path: str, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Mean trip minutes per start hour, published as TSV (or a text report for text input).

    Parquet and CSV input give headerless tab-separated ``HourOfDay``,
    ``AverageTripDuration`` ordered by hour.  Text input gives a report with
    a header line and two tabs between fields, as the raw-line tools expect.
    """
    result = trips.hourly_duration(read_raw(spark, trips_path, "trips", fmt))
    if fmt == "text":
        write_text_report(result, out_path, HOURLY_REPORT_HEADER, HOURLY_REPORT_SEP, [("HourOfDay", False)])
        return read_hourly_report(spark, out_path)
    write_tsv(result, out_path, order_by=[F.col("HourOfDay").asc_nulls_last()])
    return read_tsv_lines(spark, out_path, HOURLY_COLUMNS)


def read_hourly_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a mean-duration text report back into ``HourOfDay, AverageTripDuration``."""
    lines = read_text(spark, path).filter(F.col("value") != F.lit(HOURLY_REPORT_HEADER))
    pieces = split_pieces(F.col("value"), HOURLY_REPORT_SEP)
    return lines.select(
        F.nullif(F.get(pieces, 0), F.lit("")).alias("HourOfDay"),
        F.get(pieces, 1).try_cast("double").alias("AverageTripDuration"),
    )


# ---------------------------------------------------------------- Q2: fastest trips with vendors


def fastest_trips_job(
    spark: SparkSession,
    trips_path: str,
    vendors_path: str,
    out_path: str,
    fmt: str = "parquet",
    after: str | _dt.date = trips.DEFAULT_CUTOFF,
    k: int = trips.DEFAULT_K,
    formula: str = "legacy",
) -> DataFrame:
    """The k fastest trips after ``after`` with their vendors, published.

    TSV of ``TripID, Speed, VendorID`` for Parquet and CSV input; a text
    report (header ``Ride``, ``Speed``, ``Vendor`` split by two tabs, rows by
    one tab) for text input.
    """
    result = trips.fastest_trips(
        read_raw(spark, trips_path, "trips", fmt), read_raw(spark, vendors_path, "vendors", fmt), after, k, formula
    )
    if fmt == "text":
        write_text_report(
            result, out_path, FASTEST_REPORT_HEADER, FASTEST_REPORT_SEP, [("Speed", True), ("TripID", False), ("VendorID", False)]
        )
        return read_fastest_report(spark, out_path)
    write_tsv(result, out_path, order_by=trips.fastest_order())
    return read_tsv_lines(spark, out_path, FASTEST_COLUMNS)


def read_fastest_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a fastest-trips text report back into ``TripID, Speed, VendorID``."""
    lines = read_text(spark, path).filter(F.col("value") != F.lit(FASTEST_REPORT_HEADER))
    pieces = split_pieces(F.col("value"), FASTEST_REPORT_SEP)
    return lines.select(
        F.get(pieces, 0).alias("TripID"),
        F.get(pieces, 1).try_cast("double").alias("Speed"),
        F.nullif(F.get(pieces, 2), F.lit("")).alias("VendorID"),
    )


# ---------------------------------------------------------------- conversions and layouts


def csv_to_parquet(
    spark: SparkSession, trips_csv: str, vendors_csv: str, trips_out: str, vendors_out: str
) -> tuple[DataFrame, DataFrame]:
    """Convert headerless trip and vendor CSV to Parquet with the declared all-text schemas.

    Values are not trimmed, parsed or dropped; an empty field becomes null.
    Existing output is overwritten.  Returns both outputs read back.
    """
    read_csv_with_schema(spark, trips_csv, CSV_TRIP_SCHEMA).write.mode("overwrite").parquet(trips_out)
    read_csv_with_schema(spark, vendors_csv, CSV_VENDOR_SCHEMA).write.mode("overwrite").parquet(vendors_out)
    return spark.read.parquet(trips_out), spark.read.parquet(vendors_out)


def csv_to_typed_parquet(spark: SparkSession, trips_csv: str, out_path: str) -> DataFrame:
    """Convert raw trip CSV to typed Parquet (zoneless times, double coordinates and cost).

    Later jobs then read typed columns with working predicate pushdown
    instead of parsing text again.  Existing output is overwritten.
    """
    trips.parse_trips(raw_trips_from_csv(spark, trips_csv)).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(TYPED_TRIP_DDL).parquet(out_path)


def trips_by_date_layout(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Store raw trips partitioned by ``start_day`` so date-bounded reads open only their folders.

    Rows keep every raw column as text; an invalid start goes to the
    null-value folder.  Existing output is overwritten.  Returns the stored
    table read back with an explicit schema, so folder names are never
    re-typed by inference.
    """
    laid = raw.select(*RAW_TRIP_COLUMNS, start_day(parse_time("start_date")).alias("start_day"))
    write_partitioned(laid, out_path, "start_day")
    return spark.read.schema(laid.schema).parquet(out_path)


# ---------------------------------------------------------------- jobs over a folder of tables


def hourly_duration_parquet(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Q1 over ``<tables_dir>/trip_records.parquet``, published as TSV."""
    return hourly_duration_job(
        spark, f"{tables_dir}/trip_records.parquet", out_path or scratch_path(spark, "hourly-duration"), "parquet"
    )


def fastest_trips_parquet(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Q2 (legacy distance) over the stored trip and vendor tables, published as TSV."""
    return fastest_trips_job(
        spark,
        f"{tables_dir}/trip_records.parquet",
        f"{tables_dir}/trip_vendors.parquet",
        out_path or scratch_path(spark, "fastest-trips"),
        "parquet",
    )


def fastest_trips_haversine(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Q2 ranked by true great-circle kilometres per minute, published as TSV."""
    return fastest_trips_job(
        spark,
        f"{tables_dir}/trip_records.parquet",
        f"{tables_dir}/trip_vendors.parquet",
        out_path or scratch_path(spark, "fastest-trips-km"),
        "parquet",
        formula="haversine",
    )


def stored_trips_by_date(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Lay out ``trip_records`` by start date under ``out_path``."""
    raw = read_table(spark, tables_dir, "trip_records")
    return trips_by_date_layout(spark, raw, out_path or scratch_path(spark, "trips-by-date"))
