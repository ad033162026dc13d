"""Expected-result SQL (DuckDB dialect) for the demand reports, used to test them."""

from __future__ import annotations

from tripflow.plans.trips_sql import PARSED_TRIPS_CTE

LOAD_TRIPS_SQL = f"""WITH {PARSED_TRIPS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY finish_ts DESC, start_ts DESC, start_lon DESC, start_lat DESC,
    finish_lon DESC, finish_lat DESC, cost_value DESC NULLS LAST) AS place
  FROM parsed
  WHERE start_ts IS NOT NULL AND finish_ts IS NOT NULL AND isfinite(start_lon) AND isfinite(start_lat)
    AND isfinite(finish_lon) AND isfinite(finish_lat)
),
labels AS (SELECT trip_id, count(DISTINCT vendor_id) AS n, min(vendor_id) AS label FROM trip_vendors GROUP BY trip_id)
SELECT trip_id, start_ts, finish_ts, start_lon, start_lat, finish_lon, finish_lat, cost_value,
  CASE WHEN n = 1 THEN label END, coalesce(n, 0)
FROM ranked LEFT JOIN labels USING (trip_id) WHERE place = 1"""

PICKUP_HOTSPOTS_SQL = f"""WITH {PARSED_TRIPS_CTE},
grid AS (
  SELECT d, i, j FROM range(31) a(d), range(-7425, -7370) b(i), range(4050, 4090) c(j)
),
pickups AS (
  SELECT date_diff('day', DATE '2015-03-01', CAST(start_ts AS DATE)) AS d,
    CAST(floor(TRY_CAST(trim(start_longitude) AS DECIMAL(30, 20)) * 100) AS BIGINT) AS i,
    CAST(floor(TRY_CAST(trim(start_latitude) AS DECIMAL(30, 20)) * 100) AS BIGINT) AS j
  FROM parsed WHERE start_ts IS NOT NULL AND start_lon BETWEEN -75 AND -73 AND start_lat BETWEEN 40 AND 41
),
cells AS (SELECT d, i, j, count(p.d) AS x FROM grid LEFT JOIN pickups p USING (d, i, j) GROUP BY d, i, j),
steps AS (SELECT a.s AS sd, b.s AS si, c.s AS sj FROM range(-1, 2) a(s), range(-1, 2) b(s), range(-1, 2) c(s)),
near AS (
  SELECT o.d, o.i, o.j, any_value(o.x) AS x, count(*) AS w, sum(t.x) AS near_x
  FROM (SELECT * FROM cells, steps) o JOIN cells t ON t.d = o.d + sd AND t.i = o.i + si AND t.j = o.j + sj
  GROUP BY o.d, o.i, o.j
),
whole AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM cells),
scored AS (SELECT *, (near_x - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) AS z FROM near, whole WHERE s > 0)
SELECT DATE '2015-03-01' + CAST(d AS INTEGER), CAST(i / 100 AS DECIMAL(5, 2)), CAST(j / 100 AS DECIMAL(5, 2)), x, CAST(near_x AS BIGINT), z
FROM scored WHERE z >= 2.576"""

# Every second of every trip, counted one by one.
TRIPS_UNDER_WAY_SQL = f"""WITH {PARSED_TRIPS_CTE},
spans AS (SELECT trip_id, start_ts, finish_ts FROM parsed WHERE finish_ts > start_ts),
covered AS (SELECT DISTINCT trip_id, unnest(range(CAST(epoch(start_ts) AS BIGINT), CAST(epoch(finish_ts) AS BIGINT))) AS s FROM spans),
levels AS (SELECT s, count(*) AS level FROM covered GROUP BY s),
hours AS (SELECT s // 3600 AS h, max(level) AS peak, arg_min(s, (-level, s)) AS peak_at FROM levels GROUP BY h)
SELECT make_timestamp(h * 3600000000), peak, make_timestamp(peak_at * 1000000) FROM hours
WHERE h IN (SELECT CAST(epoch(start_ts) AS BIGINT) // 3600 FROM spans)"""
