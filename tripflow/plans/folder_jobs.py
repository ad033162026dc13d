"""Jobs that run over a folder of Parquet tables (``<folder>/<table>.parquet``).

Each function takes the session and the folder and returns a DataFrame; jobs
that publish files write them to a fresh folder under the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import text
from tripflow.operators.udf import apply_scalar_function, map_rows
from tripflow.plans import demand, fares, fleet, forecast, jobs, people, sharing, trips, user_functions
from tripflow.session import scratch_path
from tripflow.sinks.files import write_partitioned
from tripflow.sources.files import read_generic, read_table, sql_on_file
from tripflow.sources.lines import lines_to_dynamic_table, lines_to_typed_table, parse_json_strings


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_records")


def _vendors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_vendors")


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


# ---------------------------------------------------------------- trips

hourly_duration_parquet = jobs.hourly_duration_parquet
fastest_trips_parquet = jobs.fastest_trips_parquet
fastest_trips_haversine = jobs.fastest_trips_haversine
trips_by_date_layout = jobs.stored_trips_by_date


def typed_trip_copy(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Parse ``trip_records`` once and store it as typed Parquet, one folder per start day.

    Returns the stored copy (typed columns plus ``start_day``); date-bounded
    readers prune folders by ``start_day``.
    """
    path = out_path or scratch_path(spark, "typed-trips")
    typed = trips.parse_trips(_trips(spark, folder))
    laid = typed.withColumn("start_day", F.col("start_ts").cast("date"))
    write_partitioned(laid, path, "start_day")
    return spark.read.schema(laid.schema).parquet(path)


_typed_copies: dict[tuple[str, str], DataFrame] = {}


def _typed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The typed copy of a folder's trips, written once in an application."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _typed_copies:
        _typed_copies[key] = typed_trip_copy(spark, folder)
    return _typed_copies[key]


def hourly_duration_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean minutes per start hour over a typed Parquet copy of the trips."""
    return trips.hourly_duration_typed(_typed_trips(spark, folder))


def fastest_trips_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The five fastest trips after 2015-03-10 with vendors, over a typed Parquet copy of the trips."""
    return trips.fastest_trips_typed(_typed_trips(spark, folder), _vendors(spark, folder))


def fastest_trips_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """The five fastest trips after 2015-03-10 for each vendor label."""
    return trips.fastest_trips_by_vendor(_trips(spark, folder), _vendors(spark, folder))


def vendor_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips after 2015-03-10, mean and maximum legacy speed and zero-length share per vendor label."""
    return trips.vendor_speed_profile(_trips(spark, folder), _vendors(spark, folder))


def vendor_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows per vendor label and start date."""
    return trips.vendor_daily_counts(_trips(spark, folder), _vendors(spark, folder))


def hourly_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum legacy speed per start hour after 2015-03-10."""
    return trips.hourly_speed_profile(_trips(spark, folder))


def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One clean typed row per trip, stored beside the table of rejected rows."""
    return demand.load_trips(spark, _trips(spark, folder), _vendors(spark, folder), scratch_path(spark, "loaded-trips"))


def pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Places and days of March 2015 where pickups cluster significantly."""
    return demand.pickup_hotspots(_trips(spark, folder))


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest number of trips under way at once in each hour."""
    return demand.trips_under_way(_trips(spark, folder))


def trip_duration_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted minutes of the trips after 2015-03-10, learnt from those before."""
    raw = _trips(spark, folder)
    return forecast.predict_durations(raw, forecast.learn_durations(spark, raw, scratch_path(spark, "durations")))


def shareable_trips(spark: SparkSession, folder: str) -> DataFrame:
    """How many trips of each start hour could have shared a taxi."""
    return sharing.shareable_trips(_trips(spark, folder))


def overcharged_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that cost far more than others of the same length, to check for detours and wrong fares."""
    return fares.overcharged_trips(_trips(spark, folder))


def taxi_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's trips on as few taxis as possible, to see what fleet is needed."""
    return fleet.taxi_schedules(_trips(spark, folder))


def pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty zones around centres that all pickups divide into."""
    return sharing.pickup_zones(_trips(spark, folder), 20)


def trips_per_day_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows and mean minutes per start date and hour."""
    return trips.trips_per_day_and_hour(_trips(spark, folder))


def parse_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """``trip_records`` parsed into typed columns (lenient mode)."""
    return trips.parse_trips(_trips(spark, folder))


def trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trip hour, day, minutes, distances and speed for every trip row."""
    return trips.trip_metrics(_trips(spark, folder))


def trips_after_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip rows starting after 2015-03-10."""
    return trips.trips_after_date(_trips(spark, folder))


def lowest_trip_ids(spark: SparkSession, folder: str, n: int = 3) -> list[str]:
    """The ``n`` smallest distinct trip ids."""
    ids = _trips(spark, folder).select("trip_id").where("trip_id is not null").distinct()
    return [r.trip_id for r in ids.orderBy("trip_id").limit(n).collect()]


def trips_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows for a handful of ids: the three lowest ids, one listed twice, and one unknown id."""
    ids = lowest_trip_ids(spark, folder)
    return trips.trips_in_list(_trips(spark, folder), ids + ids[:1] + ["no-such-trip"])


def trips_with_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip row with its vendor labels (null when none)."""
    return trips.trips_with_vendors(_trips(spark, folder), _vendors(spark, folder))


def vendors_of_recent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor rows of trips that started after 2015-03-10."""
    return trips.vendors_of_recent_trips(_trips(spark, folder), _vendors(spark, folder))


def vendor_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct trips per vendor label."""
    return trips.vendor_trip_counts(_vendors(spark, folder))


def trip_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One-row quality profile of trips plus the vendor row count."""
    return trips.trip_quality_counts(_trips(spark, folder), _vendors(spark, folder))


def busiest_pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pickup points with the most trip rows."""
    return trips.busiest_pickup_points(_trips(spark, folder))


def daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows and mean minutes per start date."""
    return trips.daily_trip_summary(_trips(spark, folder))


def pickup_radius_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips picked up within 2 km of (-73.985, 40.758)."""
    return trips.pickup_radius_share(_trips(spark, folder))


def apply_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy speed computed by a vectorised Python function over the six raw text columns."""
    cols = ["start_date", "finish_date", "start_longitude", "start_latitude", "finish_longitude", "finish_latitude"]
    return apply_scalar_function(
        _trips(spark, folder), user_functions.legacy_speed, "double", cols, "speed", keep=["trip_id"]
    )


def map_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips after 2015-03-10 mapped to start hour and minutes by Python row functions."""
    raw = _trips(spark, folder).select("trip_id", "start_date", "finish_date")
    return map_rows(
        raw,
        "trip_id string, hour string, minutes double",
        keep=user_functions.started_after(trips.DEFAULT_CUTOFF),
        transform=user_functions.hour_and_minutes,
    )


# ---------------------------------------------------------------- people


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only the ``name`` column of the person table."""
    return people.project_columns(_people(spark, folder), "name")


def project_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's name and age plus one."""
    return people.project_expressions(_people(spark, folder))


def filter_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """People older than 21."""
    return people.older_than(_people(spark, folder), 21)


def teenager_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of people aged 13 to 19, answered in SQL over a session view."""
    return people.teenager_names(spark, _people(spark, folder))


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows per age; null age is its own group."""
    return people.count_by_age(_people(spark, folder))


def sql_temp_view(spark: SparkSession, folder: str) -> DataFrame:
    """The person table registered as session view ``people`` and read back with SQL."""
    return people.query_view(spark, _people(spark, folder), "people", "SELECT * FROM people")


def sql_global_view(spark: SparkSession, folder: str) -> DataFrame:
    """The person table shared as ``global_temp.people`` and read from a new session."""
    return people.query_global_view(spark, _people(spark, folder), "people")


def drop_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save ``people_bucketed``, drop it twice (the second drop is harmless), save again and read it."""
    return people.resave_after_drop(
        _people(spark, folder),
        "people_bucketed",
        scratch_path(spark, "people-bucketed"),
        scratch_path(spark, "people-bucketed"),
    )


def sink_bucketed_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The person table saved as ``people_bucketed``: 42 buckets on name, sorted by age."""
    return people.save_bucketed_by_name(_people(spark, folder), "people_bucketed", scratch_path(spark, "people-bucketed"))


def sink_partitioned_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """The person table saved as ``people_partitioned_bucketed``: folders by colour, 42 buckets on name."""
    return people.save_partitioned_bucketed(
        _people(spark, folder), "people_partitioned_bucketed", scratch_path(spark, "people-part-bucketed")
    )


def sink_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The person table written as one folder per favourite colour, read back."""
    return people.write_by_colour(_people(spark, folder), scratch_path(spark, "people-by-colour"))


def sink_generic(spark: SparkSession, folder: str) -> DataFrame:
    """Name and favourite colour saved as Parquet and read back."""
    return people.save_columns(_people(spark, folder), scratch_path(spark, "people-columns"))


def sink_orc_options(spark: SparkSession, folder: str) -> DataFrame:
    """The person table written as ORC with a colour bloom filter, read back."""
    return people.write_orc_indexed(_people(spark, folder), scratch_path(spark, "people-orc"))


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The person table read from Parquet with its stored schema."""
    return spark.read.parquet(f"{folder}/people.parquet")


def scan_generic(spark: SparkSession, folder: str) -> DataFrame:
    """The person table read by the generic loader with no format named (Parquet)."""
    return read_generic(spark, f"{folder}/people.parquet")


def sql_on_files(spark: SparkSession, folder: str) -> DataFrame:
    """The person Parquet file queried in SQL by its path."""
    return sql_on_file(spark, f"{folder}/people.parquet")


# ---------------------------------------------------------------- lines and JSON


def lines_to_typed(spark: SparkSession, folder: str) -> DataFrame:
    """``name, age`` lines as text names and whole-number ages."""
    return lines_to_typed_table(read_table(spark, folder, "people_lines"))


def lines_to_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """``name, age`` lines as text columns named at run time."""
    return lines_to_dynamic_table(read_table(spark, folder, "people_lines"), "name age")


def teen_names_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``Name: <name>`` for every line aged 13 to 19."""
    return people.teen_report_lines(read_table(spark, folder, "people_lines"))


def parse_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile JSON lines as a nested address record and a name."""
    return parse_json_strings(read_table(spark, folder, "profile_json")).select("address", "name")


# ---------------------------------------------------------------- text feed


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over all feed lines."""
    return text.word_count(read_table(spark, folder, "text_feed"))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent feed words."""
    return text.top_words(read_table(spark, folder, "text_feed"), 20)


def feed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated piece of every feed line with its position."""
    return text.tokenize(read_table(spark, folder, "text_feed"), keep=("file_name", "line_no")).select(
        "file_name", "line_no", F.col("position").cast("int").alias("position"), "word"
    )
