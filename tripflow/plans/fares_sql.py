"""Expected-result SQL (DuckDB dialect) for the reports on fares and routes, used to test them."""

from __future__ import annotations

from tripflow.plans.trips_sql import PARSED_TRIPS_CTE

OVERCHARGED_TRIPS_SQL = f"""WITH {PARSED_TRIPS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY finish_ts DESC, start_ts DESC, start_lon DESC, start_lat DESC,
    finish_lon DESC, finish_lat DESC, cost_value DESC) AS place
  FROM measured
  WHERE start_ts IS NOT NULL AND finish_ts IS NOT NULL AND isfinite(start_lon) AND isfinite(start_lat)
    AND isfinite(finish_lon) AND isfinite(finish_lat) AND NOT (finish_lon = 0 AND finish_lat = 0) AND cost_value > 0
),
priced AS (SELECT trip_id, dist_km, cost_value AS cost, median(cost_value) OVER (PARTITION BY floor(dist_km)) AS typical FROM ranked WHERE place = 1),
spreads AS (SELECT *, median(abs(cost - typical)) OVER (PARTITION BY floor(dist_km)) AS spread FROM priced)
SELECT trip_id, dist_km, cost, typical, 0.6745 * (cost - typical) / spread FROM spreads
WHERE spread > 0 AND 0.6745 * (cost - typical) / spread > 3.5"""

# Each trip is counted in the six windows that its finish lies in.
FREQUENT_ROUTES_SQL = f"""WITH {PARSED_TRIPS_CTE},
placed AS (
  SELECT trip_id, CAST(epoch(finish_ts) AS BIGINT) // 600 AS slot,
    {", ".join(f"TRY_CAST(trim({c}) AS DECIMAL(30, 20)) AS {n}" for c, n in (("start_longitude", "a"), ("start_latitude", "b"), ("finish_longitude", "c"), ("finish_latitude", "d")))}
  FROM parsed WHERE finish_ts IS NOT NULL AND isfinite(start_lon) AND isfinite(start_lat) AND isfinite(finish_lon) AND isfinite(finish_lat)
),
routes AS (
  SELECT trip_id, unnest(range(slot + 1, slot + 7)) AS slot,
    {", ".join(f"CAST(floor({c} * 20) / 20 AS DECIMAL(5, 2)) AS {c}" for c in "abcd")}
  FROM placed WHERE a >= -74.25 AND a < -73.70 AND c >= -74.25 AND c < -73.70 AND b >= 40.50 AND b < 40.90 AND d >= 40.50 AND d < 40.90
),
counts AS (SELECT slot, a, b, c, d, count(DISTINCT trip_id) AS trips FROM routes GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY slot ORDER BY trips DESC, a, b, c, d) AS place FROM counts)
SELECT make_timestamp(slot * 600000000), place, a, b, c, d, trips FROM ranked WHERE place <= 10"""
