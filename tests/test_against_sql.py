"""Each folder job matches its expected-result SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from tripflow.plans import demand_sql, fares_sql, feed_sql, folder_jobs, people_sql, sharing_sql, trips_sql

CASES = {
    "hourly_duration_parquet": trips_sql.HOURLY_DURATION_SQL,
    "fastest_trips_parquet": trips_sql.FASTEST_TRIPS_SQL,
    "fastest_trips_haversine": trips_sql.FASTEST_TRIPS_KM_SQL,
    "parse_trip_table": trips_sql.PARSE_TRIPS_SQL,
    "fastest_trips_by_vendor": trips_sql.FASTEST_TRIPS_BY_VENDOR_SQL,
    "trips_per_day_and_hour": trips_sql.TRIPS_PER_DAY_AND_HOUR_SQL,
    "vendor_speed_profile": trips_sql.VENDOR_SPEED_PROFILE_SQL,
    "vendor_daily_counts": trips_sql.VENDOR_DAILY_COUNTS_SQL,
    "hourly_duration_typed": trips_sql.HOURLY_DURATION_SQL,
    "fastest_trips_typed": trips_sql.FASTEST_TRIPS_SQL,
    "trip_metrics": trips_sql.TRIP_METRICS_SQL,
    "trips_after_date": trips_sql.TRIPS_AFTER_DATE_SQL,
    "trips_in_list": trips_sql.TRIPS_IN_LIST_SQL,
    "trips_with_vendors": trips_sql.TRIPS_WITH_VENDORS_SQL,
    "vendors_of_recent_trips": trips_sql.VENDORS_OF_RECENT_TRIPS_SQL,
    "vendor_trip_counts": trips_sql.VENDOR_TRIP_COUNTS_SQL,
    "trip_quality_counts": trips_sql.TRIP_QUALITY_COUNTS_SQL,
    "busiest_pickup_points": trips_sql.BUSIEST_PICKUP_POINTS_SQL,
    "daily_trip_summary": trips_sql.DAILY_TRIP_SUMMARY_SQL,
    "pickup_radius_share": trips_sql.PICKUP_RADIUS_SHARE_SQL,
    "trips_by_date_layout": trips_sql.TRIPS_BY_DATE_SQL,
    "apply_user_function": trips_sql.LEGACY_SPEED_SQL,
    "map_user_rows": trips_sql.HOUR_AND_MINUTES_AFTER_CUTOFF_SQL,
    "load_trips": demand_sql.LOAD_TRIPS_SQL,
    "pickup_hotspots": demand_sql.PICKUP_HOTSPOTS_SQL,
    "trips_under_way": demand_sql.TRIPS_UNDER_WAY_SQL,
    "overcharged_trips": fares_sql.OVERCHARGED_TRIPS_SQL,
    "shareable_trips": sharing_sql.SHAREABLE_TRIPS_SQL,
    "project_columns": people_sql.NAMES_SQL,
    "project_expressions": people_sql.AGE_PLUS_ONE_SQL,
    "filter_comparison": people_sql.OLDER_THAN_21_SQL,
    "teenager_names": people_sql.TEENAGER_NAMES_SQL,
    "group_count": people_sql.COUNT_BY_AGE_SQL,
    "sql_temp_view": people_sql.PEOPLE_SQL,
    "sql_global_view": people_sql.PEOPLE_SQL,
    "drop_table": people_sql.PEOPLE_SQL,
    "sink_generic": people_sql.NAME_AND_COLOUR_SQL,
    "sink_partitioned": people_sql.PEOPLE_COLOUR_LAST_SQL,
    "sink_bucketed_sorted": people_sql.PEOPLE_SQL,
    "sink_partitioned_bucketed": people_sql.PEOPLE_COLOUR_LAST_SQL,
    "sink_orc_options": people_sql.PEOPLE_SQL,
    "scan_parquet": people_sql.PEOPLE_SQL,
    "scan_generic": people_sql.PEOPLE_SQL,
    "sql_on_files": people_sql.PEOPLE_SQL,
    "lines_to_typed": people_sql.TYPED_LINES_SQL,
    "lines_to_dynamic": people_sql.DYNAMIC_LINES_SQL,
    "teen_names_from_lines": people_sql.TEEN_LINES_SQL,
    "parse_profiles": people_sql.PROFILES_SQL,
    "word_count": feed_sql.WORD_COUNT_SQL,
    "top_words": feed_sql.TOP_WORDS_SQL,
    "feed_tokens": feed_sql.FEED_TOKENS_SQL,
}

TABLES = ["trip_records", "trip_vendors", "people", "people_lines", "profile_json", "text_feed"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(CASES[name]).fetchall()
    got = getattr(folder_jobs, name)(spark, folder).collect()
    assert _sorted(got) == _sorted(expected)
