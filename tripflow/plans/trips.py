"""Trip analytics: parse once, then measure, rank, profile and look up trips.

All plans are built from column expressions, so Catalyst prunes the columns a
report does not need, pushes predicates into the scan and keeps each stage in
generated code.  Aggregations combine map-side before their (small) shuffle,
which keeps a hot pickup rank or a hot hour from overloading one task.

Inputs are the raw, all-text trip and vendor tables (``RAW_TRIP_COLUMNS`` and
``RAW_VENDOR_COLUMNS``); every value is parsed with the rules in
:mod:`tripflow.functions.parsing`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import haversine_km, legacy_distance, speed_per_minute, trip_distance, within_radius
from tripflow.functions.parsing import (
    coordinate_is_malformed,
    parse_coordinate,
    parse_cost,
    parse_time,
    time_is_malformed,
)
from tripflow.functions.temporal import (
    after_date,
    duration_minutes,
    duration_seconds,
    first_text_after,
    hour_label,
    start_day,
    zoneless_literal,
)
from tripflow.operators.relational import (
    count_with_distinct,
    distinct_keys,
    left_join_skew_safe,
    left_lookup_few,
    mean_by,
    share_of,
    top_k,
    top_k_per_group,
)

DEFAULT_CUTOFF = "2015-03-10"
DEFAULT_K = 5

_COORDINATES = ("start_longitude", "start_latitude", "finish_longitude", "finish_latitude")


def parse_trips(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Raw text trips to typed rows: one output row per input row.

    Times become zoneless ``start_ts`` / ``finish_ts``; coordinates and cost
    become doubles; anything unparsable is null.  With ``strict=True`` the job
    instead fails on the first row holding a time or coordinate that is
    present but malformed, naming the field and its text.
    """
    if strict:
        checks = [(name, time_is_malformed(F.col(name))) for name in ("start_date", "finish_date")]
        checks += [(name, coordinate_is_malformed(F.col(name))) for name in _COORDINATES]
        failure = F.lit(None).cast("string")
        for name, bad in reversed(checks):
            failure = F.when(bad, F.concat(F.lit(f"malformed {name}: "), F.col(name))).otherwise(failure)
        # A filter cannot be pruned away, so the check runs whatever the caller selects.
        raw = raw.filter(F.when(failure.isNotNull(), F.raise_error(failure)).otherwise(F.lit(True)))
    return raw.select(
        F.col("trip_id"),
        parse_time("start_date").alias("start_ts"),
        parse_time("finish_date").alias("finish_ts"),
        parse_coordinate("start_longitude").alias("start_lon"),
        parse_coordinate("start_latitude").alias("start_lat"),
        parse_coordinate("finish_longitude").alias("finish_lon"),
        parse_coordinate("finish_latitude").alias("finish_lat"),
        parse_cost("cost").alias("cost"),
    )


def latest_rows(typed: DataFrame) -> DataFrame:
    """One of the typed rows of each trip: the one with the latest finish, then start, then largest other values in column order."""
    values = ["finish_ts", "start_ts", *(c for c in typed.columns if c not in ("trip_id", "start_ts", "finish_ts"))]
    return typed.groupBy("trip_id").agg(F.max(F.struct(*values)).alias("best")).select("trip_id", "best.*")


def trip_speed(typed: DataFrame, formula: str = "legacy") -> Column:
    """Speed column (distance per minute) over a typed trip frame."""
    minutes = duration_minutes(F.col("start_ts"), F.col("finish_ts"))
    distance = trip_distance(F.col("start_lon"), F.col("start_lat"), F.col("finish_lon"), F.col("finish_lat"), formula)
    return speed_per_minute(distance, minutes)


def trip_metrics(raw: DataFrame) -> DataFrame:
    """Per-trip measures for every raw row: hour, day, minutes, both distances, speed."""
    t = parse_trips(raw)
    minutes = duration_minutes(F.col("start_ts"), F.col("finish_ts"))
    coords = (F.col("start_lon"), F.col("start_lat"), F.col("finish_lon"), F.col("finish_lat"))
    legacy = legacy_distance(*coords)
    return t.select(
        "trip_id",
        hour_label(F.col("start_ts")).alias("hour_of_day"),
        start_day(F.col("start_ts")).alias("start_day"),
        minutes.alias("duration_min"),
        legacy.alias("distance_legacy"),
        haversine_km(*coords).alias("distance_km"),
        speed_per_minute(legacy, minutes).alias("speed"),
    )


def hourly_duration(raw: DataFrame) -> DataFrame:
    """Mean trip minutes per start hour: ``HourOfDay``, ``AverageTripDuration``.

    Rows with an invalid start form one group with null ``HourOfDay``; rows
    whose finish is invalid count toward no mean.  Only the two time columns
    are read.
    """
    start = parse_time("start_date")
    finish = parse_time("finish_date")
    hours = raw.select(hour_label(start).alias("HourOfDay"), duration_seconds(start, finish).alias("_secs"))
    return mean_by(hours, ["HourOfDay"], F.col("_secs"), scale=60.0, name="AverageTripDuration")


def hourly_duration_typed(typed: DataFrame) -> DataFrame:
    """:func:`hourly_duration` over typed trips (``start_ts``, ``finish_ts``); same result."""
    start, finish = F.col("start_ts"), F.col("finish_ts")
    hours = typed.select(hour_label(start).alias("HourOfDay"), duration_seconds(start, finish).alias("_secs"))
    return mean_by(hours, ["HourOfDay"], F.col("_secs"), scale=60.0, name="AverageTripDuration")


def fastest_trips_typed(
    typed: DataFrame,
    vendors: DataFrame,
    after: str | _dt.date = DEFAULT_CUTOFF,
    k: int = DEFAULT_K,
    formula: str = "legacy",
) -> DataFrame:
    """:func:`fastest_trips` over typed trips; the date bound is a typed, pushed predicate.

    When the typed trips are laid out by a ``start_day`` partition column, the
    same bound on it prunes whole folders before any file is opened.
    """
    start = F.col("start_ts")
    next_day = as_date_plus_one(after)
    bound = zoneless_literal(f"{next_day.isoformat()} 00:00:00")
    candidates = typed.filter(start >= bound)
    if "start_day" in typed.columns:
        candidates = candidates.filter(F.col("start_day") >= F.lit(next_day))
    scored = candidates.select(F.col("trip_id"), trip_speed(candidates, formula).alias("speed"))
    best = top_k(scored, k, [F.col("speed").desc_nulls_last(), F.col("trip_id").asc_nulls_last()])
    joined = left_lookup_few(best, vendors.select("trip_id", "vendor_id"), "trip_id")
    return joined.select(
        F.col("trip_id").alias("TripID"), F.col("speed").alias("Speed"), F.col("vendor_id").alias("VendorID")
    )


def as_date_plus_one(value: str | _dt.date) -> _dt.date:
    """The day after ``value``."""
    return _dt.date.fromisoformat(first_text_after(value))


def after_cutoff(raw: DataFrame, after: str | _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Raw rows whose valid start time falls on a date strictly after ``after``.

    The redundant text bound ``start_date >= <next day>`` is implied by the
    exact test and is pushed into the Parquet scan to skip row groups.
    """
    start = parse_time("start_date")
    return raw.filter(F.col("start_date") >= F.lit(first_text_after(after))).filter(
        start.isNotNull() & after_date(start, after)
    )


def fastest_order() -> list[Column]:
    """Published order of fastest-trip rows: speed descending (missing last), trip id, vendor."""
    return [F.col("Speed").desc_nulls_last(), F.col("TripID").asc_nulls_last(), F.col("VendorID").asc_nulls_last()]


def fastest_trips(
    raw: DataFrame,
    vendors: DataFrame,
    after: str | _dt.date = DEFAULT_CUTOFF,
    k: int = DEFAULT_K,
    formula: str = "legacy",
) -> DataFrame:
    """The k fastest trips starting after ``after``, with every vendor row of each.

    Returns ``TripID, Speed, VendorID``; :func:`fastest_order` is the
    published row order.  Ranking happens before the vendor join, so a trip with two
    vendor rows yields two rows and a trip without one yields a null vendor.

    Plan: one pass over trips keeps k rows per task (no full sort); the vendor
    table is then cut down to the k ids before it is joined.
    """
    typed = parse_trips(after_cutoff(raw, after))
    scored = typed.select(F.col("trip_id"), trip_speed(typed, formula).alias("speed"))
    best = top_k(scored, k, [F.col("speed").desc_nulls_last(), F.col("trip_id").asc_nulls_last()])
    joined = left_lookup_few(best, vendors.select("trip_id", "vendor_id"), "trip_id")
    return joined.select(
        F.col("trip_id").alias("TripID"), F.col("speed").alias("Speed"), F.col("vendor_id").alias("VendorID")
    )


def _vendor_copies(vendors: DataFrame) -> DataFrame:
    """Vendor rows counted per trip id and label."""
    return vendors.groupBy("trip_id", "vendor_id").agg(F.count(F.lit(1)).alias("copies"))


def fastest_trips_by_vendor(
    raw: DataFrame,
    vendors: DataFrame,
    after: str | _dt.date = DEFAULT_CUTOFF,
    k: int = DEFAULT_K,
    formula: str = "legacy",
) -> DataFrame:
    """The k fastest trips after ``after`` for each vendor label: ``vendor_id, rank, trip_id, speed``.

    Each trip row counts once per vendor row of its trip id; trips with no
    vendor row form the null label.  Ties rank by trip id; repeated rows may
    take two places.  The join is skew-safe and the per-label ranking keeps
    k rows per label and task before its shuffle, so the busiest label never
    funnels all its trips into one task.
    """
    typed = parse_trips(after_cutoff(raw, after))
    order = [F.col("speed").desc_nulls_last(), F.col("trip_id").asc_nulls_last()]
    scored = typed.select(F.col("trip_id"), trip_speed(typed, formula).alias("speed"))
    # No trip id can fill more than k places of a label, so neither side needs more than k of its rows.
    scored = top_k_per_group(scored, ["trip_id"], k, order).drop("rank")
    labels = _vendor_copies(vendors).withColumn("copies", F.least("copies", F.lit(k)).cast("int"))
    labelled = left_join_skew_safe(scored, labels, "trip_id")
    labelled = labelled.select("trip_id", "speed", "vendor_id", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))))
    best = top_k_per_group(labelled, ["vendor_id"], k, order)
    return best.select("vendor_id", "rank", "trip_id", "speed")


def vendor_speed_profile(
    raw: DataFrame, vendors: DataFrame, after: str | _dt.date = DEFAULT_CUTOFF, formula: str = "legacy"
) -> DataFrame:
    """Per vendor label: ``trips`` after ``after``, ``avg_speed``, ``max_speed`` and ``zero_share``.

    Each trip row counts once per vendor row of its id; trips without a
    vendor row form the null label.  ``zero_share`` is the share of those
    rows whose start and finish are the same second.  Both tables are summed
    up per trip id before they are joined, so an id with many rows in both
    joins a few rows only.
    """
    typed = parse_trips(after_cutoff(raw, after))
    secs = duration_seconds(F.col("start_ts"), F.col("finish_ts"))
    scored = typed.select(F.col("trip_id"), trip_speed(typed, formula).alias("speed"), (secs == 0).alias("zero"))
    per_trip = scored.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("speed").alias("speed"),
        F.count("speed").alias("speeds"),
        F.max("speed").alias("max_speed"),
        F.count_if(F.coalesce(F.col("zero"), F.lit(False))).alias("zeros"),
    )
    labelled = left_join_skew_safe(per_trip, _vendor_copies(vendors), "trip_id")
    copies = F.coalesce("copies", F.lit(1))
    return labelled.groupBy("vendor_id").agg(
        F.sum(F.col("trips") * copies).alias("trips"),
        F.try_divide(F.sum(F.col("speed") * copies), F.sum(F.col("speeds") * copies)).alias("avg_speed"),
        F.max("max_speed").alias("max_speed"),
        F.try_divide(F.sum(F.col("zeros") * copies), F.sum(F.col("trips") * copies)).alias("zero_share"),
    )


def vendor_daily_counts(raw: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trip rows per vendor label and calendar start date: ``vendor_id, start_day, trips``.

    Each trip row counts once per vendor row of its id; trips without a
    vendor row form the null label and invalid starts the null date.  Both
    tables are counted per trip id before they are joined.
    """
    days = raw.groupBy("trip_id", start_day(parse_time("start_date")).alias("start_day")).agg(F.count(F.lit(1)).alias("trips"))
    labelled = left_join_skew_safe(days, _vendor_copies(vendors), "trip_id")
    return labelled.groupBy("vendor_id", "start_day").agg(F.sum(F.col("trips") * F.coalesce("copies", F.lit(1))).alias("trips"))


def hourly_speed_profile(raw: DataFrame, after: str | _dt.date = DEFAULT_CUTOFF, formula: str = "legacy") -> DataFrame:
    """Mean and maximum speed per start hour after ``after``: ``hour_of_day, avg_speed, max_speed``.

    Trips without a speed count toward neither; an hour with none gets nulls.
    """
    typed = parse_trips(after_cutoff(raw, after))
    speeds = typed.select(hour_label(F.col("start_ts")).alias("hour_of_day"), trip_speed(typed, formula).alias("speed"))
    return speeds.groupBy("hour_of_day").agg(F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"))


def trips_per_day_and_hour(raw: DataFrame) -> DataFrame:
    """Trip rows and mean minutes per (start date, start hour); invalid starts in one null group."""
    start = parse_time("start_date")
    finish = parse_time("finish_date")
    cells = raw.select(
        start_day(start).alias("start_day"),
        hour_label(start).alias("hour_of_day"),
        duration_seconds(start, finish).alias("_secs"),
    )
    return cells.groupBy("start_day", "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.try_divide(F.sum("_secs"), F.count("_secs")) / F.lit(60.0)).alias("avg_duration_min"),
    )


def trips_after_date(raw: DataFrame, after: str | _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Raw rows, unchanged, whose valid start date is strictly after ``after``."""
    return after_cutoff(raw, after)


def trips_in_list(raw: DataFrame, trip_ids: Sequence[str]) -> DataFrame:
    """Raw rows whose ``trip_id`` equals one of a short list of ids exactly.

    The list becomes an ``IN`` predicate pushed into the scan.
    """
    ids = sorted(set(trip_ids))
    return raw.filter(F.col("trip_id").isin(ids)) if ids else raw.limit(0)


def trips_with_vendors(raw: DataFrame, vendors: DataFrame) -> DataFrame:
    """Left outer join of trips to vendor rows on ``trip_id``; trips without a vendor stay.

    Both sides are fact-sized, so this is a shuffle join, planned so that
    adaptive execution can split a hot trip id on either side.
    """
    return left_join_skew_safe(raw, vendors.select("trip_id", "vendor_id"), "trip_id")


def vendors_of_recent_trips(raw: DataFrame, vendors: DataFrame, after: str | _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Vendor rows whose trip started after ``after``, each kept as often as it occurs.

    The recent trip ids are de-duplicated and stored before the semi-join, which
    never multiplies vendor rows and can be split where a trip has very many.
    """
    keys = distinct_keys(after_cutoff(raw.select("trip_id", "start_date"), after), "trip_id")
    return vendors.select("trip_id", "vendor_id").join(keys, "trip_id", "left_semi")


def vendor_trip_counts(vendors: DataFrame) -> DataFrame:
    """Per vendor label: ``rows`` and distinct ``trips``; null is its own label."""
    return count_with_distinct(vendors, "vendor_id", "trip_id", rows_name="rows", distinct_name="trips")


def daily_trip_summary(raw: DataFrame) -> DataFrame:
    """Rows and mean minutes per calendar start date; invalid starts under a null date."""
    start = parse_time("start_date")
    finish = parse_time("finish_date")
    days = raw.select(start_day(start).alias("start_day"), duration_seconds(start, finish).alias("_secs"))
    return days.groupBy("start_day").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.try_divide(F.sum("_secs"), F.count("_secs")) / F.lit(60.0)).alias("avg_duration_min"),
    )


def busiest_pickup_points(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup points with the most rows, ties by longitude then latitude.

    Points are compared by parsed value.  One rank may hold a large share of
    all rows; the count combines map-side, so the shuffle carries one row per
    point and task.
    """
    points = raw.select(
        parse_coordinate("start_longitude").alias("start_lon"),
        parse_coordinate("start_latitude").alias("start_lat"),
    ).filter(F.col("start_lon").isNotNull() & F.col("start_lat").isNotNull())
    counts = points.groupBy("start_lon", "start_lat").agg(F.count(F.lit(1)).alias("trips"))
    return top_k(counts, k, [F.col("trips").desc(), F.col("start_lon").asc(), F.col("start_lat").asc()])


PICKUP_CENTRE = (-73.985, 40.758)
PICKUP_RADIUS_KM = 2.0


def pickup_radius_share(
    raw: DataFrame,
    centre_lon: float = PICKUP_CENTRE[0],
    centre_lat: float = PICKUP_CENTRE[1],
    radius_km: float = PICKUP_RADIUS_KM,
) -> DataFrame:
    """``hits, total, share`` of rows picked up within ``radius_km`` of the centre."""
    lon = parse_coordinate("start_longitude")
    lat = parse_coordinate("start_latitude")
    return share_of(raw, within_radius(lon, lat, centre_lon, centre_lat, radius_km))


def trip_quality_counts(raw: DataFrame, vendors: DataFrame, after: str | _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """A one-row profile of the trip table plus the vendor row count.

    Both tables are tagged and unioned so that one global aggregation (with
    map-side partial sums) produces every count; no join of single-row results
    is needed.
    """
    start = parse_time("start_date")
    finish = parse_time("finish_date")
    secs = duration_seconds(start, finish)
    coords = [parse_coordinate(c) for c in _COORDINATES]
    missing_coordinate = F.lit(False)
    for c in coords:
        missing_coordinate = missing_coordinate | c.isNull()
    flags = raw.select(
        F.lit(1).alias("is_trip"),
        (start.isNotNull() & after_date(start, after)).alias("after_cutoff"),
        start.isNull().alias("missing_start"),
        finish.isNull().alias("missing_finish"),
        (secs == 0).alias("zero_duration"),
        (secs < 0).alias("negative_duration"),
        missing_coordinate.alias("missing_coordinate"),
        ((coords[2] == 0.0) & (coords[3] == 0.0)).alias("finish_at_origin"),
    )
    vendor_rows = vendors.select(
        F.lit(0).alias("is_trip"),
        *[F.lit(False).alias(n) for n in flags.columns[1:]],
    )
    both = flags.unionByName(vendor_rows)

    def flag_count(name: str) -> Column:
        return F.count_if(F.coalesce(F.col(name), F.lit(False))).alias(name)

    return both.agg(
        F.sum("is_trip").cast("long").alias("rows"),
        *[flag_count(n) for n in flags.columns[1:]],
        F.count_if(F.col("is_trip") == 0).alias("vendor_rows"),
    ).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        *[F.col(n).cast("long") for n in flags.columns[1:]],
        F.col("vendor_rows").cast("long"),
    )
