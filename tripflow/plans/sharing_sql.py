"""Expected-result SQL (DuckDB dialect) for the sharing and revenue reports, used to test them."""

from __future__ import annotations

from tripflow.plans.trips_sql import PARSED_TRIPS_CTE


def _km(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    h = f"sin(radians({lat1} - {lat2}) / 2) ** 2 + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon1} - {lon2}) / 2) ** 2"
    return f"2 * 6371 * asin(least(1, sqrt({h})))"


# Every trip is held against every other that starts within ten minutes.
SHAREABLE_TRIPS_SQL = f"""WITH {PARSED_TRIPS_CTE},
usable AS (
  SELECT row_number() OVER () AS id, trip_id, start_ts, start_lon AS a, start_lat AS b, finish_lon AS c, finish_lat AS d FROM parsed
  WHERE start_ts IS NOT NULL AND isfinite(start_lon) AND isfinite(start_lat) AND isfinite(finish_lon) AND isfinite(finish_lat)
    AND NOT (finish_lon = 0 AND finish_lat = 0)
),
sharing AS (
  SELECT DISTINCT x.id FROM usable x JOIN usable y
    ON x.trip_id <> y.trip_id AND y.start_ts BETWEEN x.start_ts - INTERVAL 10 MINUTE AND x.start_ts + INTERVAL 10 MINUTE
  WHERE {_km("x.a", "x.b", "y.a", "y.b")} <= 0.5 AND {_km("x.c", "x.d", "y.c", "y.d")} <= 1
)
SELECT strftime(start_ts, '%H') AS hour_of_day, count(*), count(sharing.id), count(sharing.id) / count(*)
FROM usable LEFT JOIN sharing USING (id) GROUP BY hour_of_day"""

# One row for each trip: the latest finish, then the latest start, then the highest cost.
DAILY_REVENUE_SQL = f"""WITH {PARSED_TRIPS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY finish_ts DESC NULLS LAST, start_ts DESC NULLS LAST, cost_value DESC NULLS LAST) AS place FROM parsed
)
SELECT CAST(start_ts AS DATE), count(*), sum(cost_value) FROM ranked WHERE place = 1 GROUP BY ALL"""
