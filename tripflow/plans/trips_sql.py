"""Expected-result SQL (DuckDB dialect) for the trip plans, used to test them.

Each constant states, over the raw tables ``trip_records`` and
``trip_vendors``, what the plan of the same name returns.  The parsing rules
are spelled out once below and shared by all statements.
"""

from __future__ import annotations

_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_DECIMAL_RE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_PLAIN_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_TIME_RE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def _coord(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DECIMAL_RE}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _cost(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{_PLAIN_DECIMAL_RE}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _legacy(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    h = f"(pow(sin(({lat2} - {lat1}) / 2), 2) + cos({lat1}) * cos({lat2}) * pow(sin(({lon2} - {lon1}) / 2), 2))"
    hc = f"(CASE WHEN {h} < 0 THEN 0.0 WHEN {h} > 1 THEN 1.0 ELSE {h} END)"
    return f"(6371.0 * atan2(sqrt({hc}), sqrt(1 - {hc})))"


def _km(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    r = [f"radians({x})" for x in (lon1, lat1, lon2, lat2)]
    h = f"(pow(sin(({r[3]} - {r[1]}) / 2), 2) + cos({r[1]}) * cos({r[3]}) * pow(sin(({r[2]} - {r[0]}) / 2), 2))"
    hc = f"(CASE WHEN {h} < 0 THEN 0.0 WHEN {h} > 1 THEN 1.0 ELSE {h} END)"
    return f"(2 * 6371.0 * atan2(sqrt({hc}), sqrt(1 - {hc})))"


# Raw trips with every field parsed: zoneless times, decimal coordinates, trimmed cost,
# plus whole-second duration, both distances and the legacy speed.
PARSED_TRIPS_CTE = f"""
parsed AS (
  SELECT *,
    {_ts('start_date')} AS start_ts,
    {_ts('finish_date')} AS finish_ts,
    {_coord('start_longitude')} AS start_lon,
    {_coord('start_latitude')} AS start_lat,
    {_coord('finish_longitude')} AS finish_lon,
    {_coord('finish_latitude')} AS finish_lat,
    {_cost('cost')} AS cost_value
  FROM trip_records
),
measured AS (
  SELECT *,
    date_diff('second', start_ts, finish_ts) AS secs,
    date_diff('second', start_ts, finish_ts) / 60.0 AS minutes,
    {_legacy('start_lon', 'start_lat', 'finish_lon', 'finish_lat')} AS dist_legacy,
    {_km('start_lon', 'start_lat', 'finish_lon', 'finish_lat')} AS dist_km
  FROM parsed
),
trips AS (
  SELECT *,
    CASE WHEN minutes = 0 THEN 0.0 ELSE dist_legacy / minutes END AS speed_legacy,
    CASE WHEN minutes = 0 THEN 0.0 ELSE dist_km / minutes END AS speed_km,
    (start_ts IS NOT NULL AND CAST(start_ts AS DATE) > DATE '2015-03-10') AS after_cutoff
  FROM measured
)"""

PARSE_TRIPS_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT trip_id, start_ts, finish_ts, start_lon, start_lat, finish_lon, finish_lat, cost_value AS cost FROM trips"""

HOURLY_DURATION_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT lpad(CAST(hour(start_ts) AS VARCHAR), 2, '0') AS HourOfDay,
       CAST(sum(secs) AS DOUBLE) / count(secs) / 60 AS AverageTripDuration
FROM trips GROUP BY 1"""


def _fastest(speed: str) -> str:
    return f"""WITH {PARSED_TRIPS_CTE},
best AS (SELECT trip_id, {speed} AS speed FROM trips WHERE after_cutoff
         ORDER BY speed DESC NULLS LAST, trip_id ASC LIMIT 5)
SELECT best.trip_id AS TripID, best.speed AS Speed, v.vendor_id AS VendorID
FROM best LEFT JOIN trip_vendors v ON v.trip_id = best.trip_id"""


FASTEST_TRIPS_SQL = _fastest("speed_legacy")
FASTEST_TRIPS_KM_SQL = _fastest("speed_km")

TRIP_METRICS_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT trip_id, lpad(CAST(hour(start_ts) AS VARCHAR), 2, '0') AS hour_of_day, CAST(start_ts AS DATE) AS start_day,
       minutes AS duration_min, dist_legacy AS distance_legacy, dist_km AS distance_km, speed_legacy AS speed
FROM trips"""

LEGACY_SPEED_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT trip_id, speed_legacy AS speed FROM trips"""

HOUR_AND_MINUTES_AFTER_CUTOFF_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT trip_id, substr(start_date, 12, 2) AS hour, minutes FROM trips WHERE after_cutoff"""

_RAW = "trip_id, start_date, finish_date, start_longitude, start_latitude, finish_longitude, finish_latitude, cost"

TRIPS_AFTER_DATE_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT {_RAW} FROM trips WHERE after_cutoff"""

TRIPS_IN_LIST_SQL = f"""SELECT {_RAW} FROM trip_records
WHERE trip_id IN (SELECT trip_id FROM (SELECT DISTINCT trip_id FROM trip_records ORDER BY trip_id LIMIT 3))
   OR trip_id = 'no-such-trip'"""

TRIPS_WITH_VENDORS_SQL = f"""SELECT {', '.join('t.' + c for c in _RAW.split(', '))}, v.vendor_id
FROM trip_records t LEFT JOIN trip_vendors v ON t.trip_id = v.trip_id"""

VENDORS_OF_RECENT_TRIPS_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT trip_id, vendor_id FROM trip_vendors WHERE trip_id IN (SELECT trip_id FROM trips WHERE after_cutoff)"""

VENDOR_TRIP_COUNTS_SQL = """SELECT vendor_id, count(*) AS rows, count(DISTINCT trip_id) AS trips
FROM trip_vendors GROUP BY vendor_id"""

TRIP_QUALITY_COUNTS_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT count(*) AS rows,
  count(*) FILTER (WHERE after_cutoff) AS after_cutoff,
  count(*) FILTER (WHERE start_ts IS NULL) AS missing_start,
  count(*) FILTER (WHERE finish_ts IS NULL) AS missing_finish,
  count(*) FILTER (WHERE secs = 0) AS zero_duration,
  count(*) FILTER (WHERE secs < 0) AS negative_duration,
  count(*) FILTER (WHERE start_lon IS NULL OR start_lat IS NULL OR finish_lon IS NULL OR finish_lat IS NULL)
    AS missing_coordinate,
  count(*) FILTER (WHERE finish_lon = 0 AND finish_lat = 0) AS finish_at_origin,
  (SELECT count(*) FROM trip_vendors) AS vendor_rows
FROM trips"""

BUSIEST_PICKUP_POINTS_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT start_lon, start_lat, count(*) AS trips FROM trips
WHERE start_lon IS NOT NULL AND start_lat IS NOT NULL
GROUP BY start_lon, start_lat ORDER BY trips DESC, start_lon, start_lat LIMIT 10"""

DAILY_TRIP_SUMMARY_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT CAST(start_ts AS DATE) AS start_day, count(*) AS trips,
       CAST(sum(secs) AS DOUBLE) / count(secs) / 60 AS avg_duration_min
FROM trips GROUP BY 1"""

PICKUP_RADIUS_SHARE_SQL = f"""WITH {PARSED_TRIPS_CTE},
hits AS (SELECT count(*) FILTER (WHERE {_km('-73.985', '40.758', 'start_lon', 'start_lat')} <= 2.0) AS hits,
                count(*) AS total FROM trips)
SELECT hits, total, CASE WHEN total = 0 THEN NULL ELSE hits / total END AS share FROM hits"""

TRIPS_BY_DATE_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT {_RAW}, CAST(start_ts AS DATE) AS start_day FROM trips"""

FASTEST_TRIPS_BY_VENDOR_SQL = f"""WITH {PARSED_TRIPS_CTE},
labelled AS (SELECT t.trip_id, t.speed_legacy AS speed, v.vendor_id
             FROM trips t LEFT JOIN trip_vendors v ON v.trip_id = t.trip_id WHERE t.after_cutoff),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY speed DESC NULLS LAST, trip_id) AS rank
           FROM labelled)
SELECT vendor_id, CAST(rank AS INTEGER) AS rank, trip_id, speed FROM ranked WHERE rank <= 5"""

TRIPS_PER_DAY_AND_HOUR_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT CAST(start_ts AS DATE) AS start_day, lpad(CAST(hour(start_ts) AS VARCHAR), 2, '0') AS hour_of_day,
       count(*) AS trips, CAST(sum(secs) AS DOUBLE) / count(secs) / 60 AS avg_duration_min
FROM trips GROUP BY 1, 2"""

VENDOR_SPEED_PROFILE_SQL = f"""WITH {PARSED_TRIPS_CTE},
labelled AS (SELECT t.speed_legacy AS speed, t.secs, v.vendor_id
             FROM trips t LEFT JOIN trip_vendors v ON v.trip_id = t.trip_id WHERE t.after_cutoff)
SELECT vendor_id, count(*) AS trips, avg(speed) AS avg_speed, max(speed) AS max_speed,
       count(*) FILTER (WHERE secs = 0) / count(*) AS zero_share
FROM labelled GROUP BY vendor_id"""

VENDOR_DAILY_COUNTS_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT v.vendor_id, CAST(t.start_ts AS DATE) AS start_day, count(*) AS trips
FROM trips t LEFT JOIN trip_vendors v ON v.trip_id = t.trip_id
GROUP BY 1, 2"""

HOURLY_SPEED_PROFILE_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT lpad(CAST(hour(start_ts) AS VARCHAR), 2, '0') AS hour_of_day, avg(speed_legacy) AS avg_speed, max(speed_legacy) AS max_speed
FROM trips WHERE after_cutoff GROUP BY 1"""
