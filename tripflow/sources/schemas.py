"""Declared schemas of the raw trip inputs.

Trip and vendor files carry every value as text, even when stored as Parquet;
jobs parse them once with :func:`tripflow.plans.trips.parse_trips`.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Column names of the raw trip table, in file order (longitude before latitude).
RAW_TRIP_COLUMNS = (
    "trip_id",
    "start_date",
    "finish_date",
    "start_longitude",
    "start_latitude",
    "finish_longitude",
    "finish_latitude",
    "cost",
)

# The same columns as declared for headerless trip CSV files.
CSV_TRIP_COLUMNS = (
    "TripID",
    "StartDate",
    "FinishDate",
    "StartLongitude",
    "StartLatitude",
    "FinishLongitude",
    "FinishLatitude",
    "Cost",
)

RAW_VENDOR_COLUMNS = ("trip_id", "vendor_id")
CSV_VENDOR_COLUMNS = ("TripID", "VendorID")


def string_schema(names) -> StructType:
    """An all-string, nullable schema with the given column names."""
    return StructType([StructField(n, StringType(), True) for n in names])


CSV_TRIP_SCHEMA = string_schema(CSV_TRIP_COLUMNS)
CSV_VENDOR_SCHEMA = string_schema(CSV_VENDOR_COLUMNS)
RAW_TRIP_SCHEMA = string_schema(RAW_TRIP_COLUMNS)
RAW_VENDOR_SCHEMA = string_schema(RAW_VENDOR_COLUMNS)

TYPED_TRIP_DDL = (
    "trip_id string, start_ts timestamp_ntz, finish_ts timestamp_ntz, start_lon double, "
    "start_lat double, finish_lon double, finish_lat double, cost double"
)
