"""Which trips could have shared a taxi, and where taxi ranks should stand."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import EARTH_RADIUS_KM
from tripflow.functions.parsing import parse_coordinate, parse_time
from tripflow.functions.temporal import epoch_seconds, hour_label
from tripflow.session import stored

#: Side of a cell in which candidates are looked up, in multiples of the greatest distance between partners.
CELL = 4

#: Up to as many grids of small cells are laid over all trips, each shifted otherwise: a trip at the edge of one cell is inside another.
GRIDS = 4

#: Rounding errors must not part what belongs together.
MARGIN = 1e-6


def _on_globe(lon: str, lat: str) -> list[Column]:
    """A place as three coordinates in kilometres from the centre of the earth.

    Unlike degrees, these have no edges and are as fine everywhere.
    """
    x, y = F.radians(lon), F.radians(lat)
    return [EARTH_RADIUS_KM * c for c in (F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y))]


def _seen_from(side: Column, prefix: str) -> list[Column]:
    """A place on a flat map of one side of the earth, 0, 1 or 2 for the axis that is looked along."""
    x, y, z = (F.col(f"{prefix}_{axis}") for axis in "xyz")
    return [F.when(side == 0, y).otherwise(x), F.when(side == 2, y).otherwise(z)]


def _sides(prefix: str, km: float) -> Column:
    """The sides from which places up to ``km`` away are seen: each from the side that it faces most."""
    heights = [F.abs(f"{prefix}_{axis}") for axis in "xyz"]
    return F.array_compact(F.array(*(F.when(height + 2 * km >= F.greatest(*heights), F.lit(i)) for i, height in enumerate(heights))))


def _close_places(lon: str, lat: str, km: float, shift: float, lon_shift: float) -> list[Column]:
    """A cell, as a band of latitude and a part of it, in which no two places are more than ``km`` apart."""
    side = km * (1 - MARGIN) / math.sqrt(2) / EARTH_RADIUS_KM
    band = F.floor(F.radians(lat) / side + shift)
    # A degree of longitude is nowhere in the band longer than this; places beyond the date line are left to the search.
    longest = F.abs(F.cos((band - shift + 0.5) * side)) + side
    return [band.alias(f"band_{lat}"), F.floor(F.radians(lon) * longest / side + lon_shift).alias(f"part_{lon}")]


def shareable_trips(raw: DataFrame, minutes: float = 10, pickup_km: float = 0.5, dropoff_km: float = 1.0) -> DataFrame:
    """Per start hour: trip rows, and how many of them could have shared a taxi with another trip.

    Two trips could share if they start at most ``minutes`` apart and both their
    pickups and their drop-offs are close.  Counted are rows with a valid start
    and all coordinates, but for those ending at 0, 0, which means no position.

    Places and times are cut into cells so small that any two trips in one could
    share, several times over with other borders while that settles many trips.
    Most trips of a busy place are settled by that, however many they are.  Only
    trips that are alone in all their cells are compared with those in larger cells
    around, so the work grows with the number of trips and not with its square.
    Both sides of that join are plain shuffles, of which Spark splits a busy cell
    over many tasks.
    """
    start = parse_time("start_date")
    coordinates = {n: parse_coordinate(c) for n, c in (("lon", "start_longitude"), ("lat", "start_latitude"), ("to_lon", "finish_longitude"), ("to_lat", "finish_latitude"))}
    rows = raw.select("trip_id", epoch_seconds(start).alias("at"), hour_label(start).alias("hour_of_day"), *(c.alias(n) for n, c in coordinates.items()))
    rows = stored(rows.dropna(subset=["at", *coordinates]).where("not (to_lon = 0 and to_lat = 0)"), "trip-places")

    alone, left = rows, rows.count()
    for grid in range(GRIDS):
        shifts = [grid * math.sqrt(prime) % 1 for prime in (2, 3, 5, 7, 11)]  # in cells, unrelated to each other
        close = [F.floor(F.col("at") / (60.0 * minutes) + shifts[0]).alias("time")]
        close += _close_places("lon", "lat", pickup_km, *shifts[1:3]) + _close_places("to_lon", "to_lat", dropoff_km, *shifts[3:])
        # Numbers far outside the globe are too coarse for cells.  Trips with different hashes are different trips.
        on_map = rows.where(F.greatest(*(F.abs(c) for c in coordinates)) <= 360).select(*close, F.xxhash64("trip_id").alias("trip"))
        cell = on_map.columns[:-1]
        shared = on_map.groupBy(cell).agg(F.min("trip").alias("low"), F.max("trip").alias("high")).where("low <> high").select(cell)
        alone = stored(alone.select(*rows.columns, *close).join(stored(shared, "shared-cells"), cell, "left_anti").select(rows.columns), "lone-trips")
        before, left = left, alone.count()
        if left > 0.8 * before:
            break  # Trips are so sparse that more grids would settle few.
    alone = alone.groupBy(rows.columns).agg(F.count(F.lit(1)).alias("trips"))
    alone = stored(alone.withColumn("id", F.monotonically_increasing_id()), "lone-trips")

    places = {f"{prefix}_{axis}": place for prefix, at in (("from", ("lon", "lat")), ("to", ("to_lon", "to_lat"))) for axis, place in zip("xyz", _on_globe(*at), strict=True)}
    told = ["trip_id", "at", *places]
    around, others = alone.withColumns(places).select("id", *told), rows.withColumns(places).select(*told)
    cell = []

    def look_up(name: str, value: Column, reach: float) -> None:
        """Put ``others`` into cells along one measure, and ``around`` into all that are within reach."""
        nonlocal around, others
        low, high = (F.floor((value + way * reach * (1 + MARGIN)) / (reach * CELL)) for way in (-1, 1))
        around = around.withColumn(name, F.explode(F.sequence(low, high)))
        others = others.withColumn(name, F.floor(value / (reach * CELL)))
        cell.append(name)

    look_up("in_time", F.col("at"), 60.0 * minutes)
    for prefix, km in (("from", pickup_km), ("to", dropoff_km)):
        side = f"{prefix}_side"
        around = around.withColumn(side, F.explode(_sides(prefix, km)))
        others = others.withColumn(side, _sides(prefix, 0)[0])
        cell.append(side)
        for i, measure in enumerate(_seen_from(F.col(side), prefix)):
            look_up(f"{prefix}_{i}", measure, km)
    # One number for a cell keeps the many rows short; should two cells have the same, their trips are told apart below.
    around = around.select(F.xxhash64(*cell).alias("cell"), "id", *told)
    others = others.select(F.xxhash64(*cell).alias("cell"), *(F.col(c).alias(f"other_{c}") for c in told))

    def apart(prefix: str) -> Column:
        """Squared distance straight through the earth."""
        return sum((F.col(f"{prefix}_{a}") - F.col(f"other_{prefix}_{a}")) ** 2 for a in "xyz")

    partner = (F.col("trip_id") != F.col("other_trip_id")) & (F.abs(F.col("at") - F.col("other_at")) <= 60 * minutes)
    for prefix, km in (("from", pickup_km), ("to", dropoff_km)):
        chord = 2 * EARTH_RADIUS_KM * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)  # as long as km over ground
        partner = partner & (apart(prefix) <= chord**2)
    found = around.join(others, "cell").where(partner).select("id").distinct()
    found = alone.join(found, "id", "left_semi")

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    parts = rows.select("hour_of_day", one.alias("trips"), one.alias("sharing"))
    parts = parts.union(alone.select("hour_of_day", none, -F.col("trips"))).union(found.select("hour_of_day", none, "trips"))
    hours = parts.groupBy("hour_of_day").agg(F.sum("trips").alias("trips"), F.sum("sharing").alias("shareable"))
    return hours.withColumn("share", F.col("shareable") / F.col("trips"))


#: A degree of longitude is this much of one of latitude in New York.
LONGITUDE_SCALE = math.cos(math.radians(40.75))


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Squared distance in degrees to the nearest centre, and its number."""
    return F.array_min(F.array(*(
        F.struct((((F.col("lon") - x) * LONGITUDE_SCALE) ** 2 + (F.col("lat") - y) ** 2).alias("apart"), F.lit(i).alias("zone")) for i, (x, y) in enumerate(centres)
    )))


def pickup_zones(raw: DataFrame, k: int = 20, tolerance: float = 2e-4, tries: int = 4, spread: float = 0.045) -> DataFrame:
    """``k`` zones around centres that all pickups divide into: zone, centre_lon, centre_lat and pickups.

    Each pickup belongs to the zone with the nearest centre, and each centre is
    the mean of its pickups to within ``tolerance`` degrees.  Zones are numbered
    by descending pickups.  Equal places are counted once first, with a weight.
    Other starting points are tried, up to ``tries``, while zones are wider than
    the share ``spread`` of the squared spread of all pickups.  With fewer than
    ``k`` different places every place is a zone.
    """
    spark = raw.sparkSession
    places = raw.select(parse_coordinate("start_longitude").alias("lon"), parse_coordinate("start_latitude").alias("lat")).dropna()
    places = stored(places.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("pickups")), "pickup-places")
    schema = "zone int, centre_lon double, centre_lat double, pickups long"
    few = places.limit(k + 1).collect()
    if len(few) <= k:
        rows = sorted(few, key=lambda r: -r["pickups"])
        return spark.createDataFrame([(i + 1, r["lon"], r["lat"], r["pickups"]) for i, r in enumerate(rows)], schema)

    weight = F.col("pickups").cast("double")
    whole = places.agg(*(F.sum(F.col(c) * weight).alias(c) for c in ("lon", "lat")), F.sum(weight).alias("n")).first()
    middle = [(whole["lon"] / whole["n"], whole["lat"] / whole["n"])]
    everywhere = places.agg(F.sum(_nearest(middle)["apart"] * weight)).first()[0]
    learn = places.select(array_to_vector(F.array(F.col("lon") * LONGITUDE_SCALE, F.col("lat"))).alias("features"), weight.alias("weight"))

    best = None
    for seed in range(1, tries + 1):
        model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=100, tol=tolerance / 2).fit(learn)
        cost, zones = _settle(places, [(float(x) / LONGITUDE_SCALE, float(y)) for x, y in model.clusterCenters()], k, tolerance)
        if best is None or cost < best[0]:
            best = cost, zones
        if best[0] <= spread * everywhere:
            break
    rows = sorted(best[1], key=lambda zone: -zone[2])
    return spark.createDataFrame([(i + 1, *zone) for i, zone in enumerate(rows)], schema)


def _settle(places: DataFrame, centres: list[tuple[float, float]], k: int, tolerance: float) -> tuple[float, list[tuple[float, float, int]]]:
    """Move centres to the means of their zones until they stay; a missing zone begins at the place farthest from all others."""
    weight = F.col("pickups").cast("double")
    while True:
        near = places.withColumn("near", _nearest(centres))
        zones = near.groupBy("near.zone").agg(
            F.sum("pickups").alias("pickups"),
            *((F.sum(F.col(c) * weight) / F.sum(weight)).alias(c) for c in ("lon", "lat")),
            F.sum(F.col("near.apart") * weight).alias("cost"),
            F.max(F.struct("near.apart", "lon", "lat")).alias("farthest"),
        ).collect()  # k rows at most
        moved = max(max(abs(r["lon"] - centres[r["zone"]][0]), abs(r["lat"] - centres[r["zone"]][1])) for r in zones)
        if len(zones) == k and moved <= tolerance:
            return sum(r["cost"] for r in zones), [(*centres[r["zone"]], r["pickups"]) for r in zones]
        centres = [(r["lon"], r["lat"]) for r in zones]
        lost = sorted((r["farthest"] for r in zones), key=lambda place: -place["apart"])
        centres += [(place["lon"], place["lat"]) for place in lost[: k - len(centres)]]
