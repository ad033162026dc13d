"""Plan the trips of each day onto as few taxis as possible.

A plan is a set of turns: at each, a taxi ends one trip and goes on to the next.
Every turn saves a taxi, so the fewest taxis come from the most turns.  At first
every end and every start of a trip is open.  Ends and starts close to each other
are joined first, then ever farther ones, so that taxis lose little time on the
way.  Then groups of turns are taken apart and put together again in the way that
closes the most of what is still open in the group.  A day that fits in one group
gets the fewest taxis possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import EARTH_RADIUS_KM
from tripflow.functions.temporal import epoch_seconds
from tripflow.plans.trips import latest_rows, parse_trips
from tripflow.session import stored

#: A turn: the trip that ends and the one that starts, each with its time and place; one of them may be missing.
_END, _START = ("ended", "finish", "finish_lon", "finish_lat"), ("started", "start", "start_lon", "start_lat")
_TURNS = "day date, " + ", ".join(f"{trip} long, {time} long, {lon} double, {lat} double" for trip, time, lon, lat in (_END, _START))


def _on_globe(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    x, y = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)])


def _in_time(ends: np.ndarray, finish: np.ndarray, starts: np.ndarray, start: np.ndarray, kmh: float) -> np.ndarray:
    """Whether a taxi gets from the ends to the starts in time; places are points on the globe."""
    chord = sum((e - s) ** 2 for e, s in zip(ends, starts, strict=True))
    # Rounding must not make a taxi late.
    angle = (start - finish) * (kmh / 3600 / EARTH_RADIUS_KM / (1 + 1e-9))
    return (angle >= 0) & (chord <= (2 * np.sin(np.minimum(angle, np.pi) / 2)) ** 2)


def _sides(turns: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The ends and the starts of some turns, by time; a start knows its end's row as ``before`` (-1 if it has none)."""
    ends = turns.loc[turns["ended"].notna(), list(_END)].sort_values(["finish", "ended"])
    starts = turns.loc[turns["started"].notna(), list(_START)].sort_values(["start", "started"])
    starts["before"] = ends.index.get_indexer(starts.index)
    return ends.reset_index(drop=True), starts.reset_index(drop=True)


def _joined(day: object, ends: pd.DataFrame, starts: pd.DataFrame, before: np.ndarray) -> pd.DataFrame:
    """The turns in which each start comes after the end in row ``before``, and what is open."""
    left = np.setdiff1d(np.arange(len(ends)), before)
    ends = ends.reindex(np.concatenate([before, left])).reset_index(drop=True)
    turns = pd.concat([ends, starts[list(_START)]], axis=1)
    for column in ("ended", "finish", "started", "start"):
        turns[column] = turns[column].astype("Int64")
    turns.insert(0, "day", day)
    return turns


def _reaches(nearest: float, farthest: float) -> Iterator[float]:
    """Kilometres in small steps, each 3 % and 50 m more than the last."""
    while nearest < farthest:
        yield nearest
        nearest = nearest * 1.03 + 0.05


def join_near(kmh: float, farthest: float, all_day: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that joins open ends with open starts, near ones first.

    Places are divided into ever larger squares.  Within a square, the taxi that
    became free last takes the next trip, unless it would stand idle for longer
    than the drive through half the square.  With ``all_day``, taxis that are left
    over take any trip that they can reach in the end.
    """

    def join(turns: pd.DataFrame) -> pd.DataFrame:
        ends, starts = _sides(turns)
        n, before = len(ends), starts["before"].to_numpy().copy()
        time = np.concatenate([ends["finish"], starts["start"]]).astype(float)
        lon, lat = (np.mod(np.concatenate([ends[f"finish_{c}"], starts[f"start_{c}"]]).astype(float), 360) for c in ("lon", "lat"))
        globe = _on_globe(lon, lat)
        rows = np.arange(len(time))  # ends, then starts
        steps = [(km, km / 2, km / 2 * 3600 / kmh) for km in _reaches(0.1, farthest)]
        if all_day:
            steps += [(None, km, np.inf) for km in (0, 1, 2, 4, 8, 16, 32) for _ in range(2)]
        for step, (km, drive, wait) in enumerate(steps):
            is_end = rows < n
            if is_end.all() or not is_end.any():
                break
            ready = time[rows] + np.where(is_end, drive * 3600 / kmh, 0)
            square = np.zeros(len(rows), int)
            if km:
                side, shift = np.degrees(km / EARTH_RADIUS_KM), step * 0.38 % 1
                row = np.floor(lat[rows] / side + shift)
                square = (row * 2**31 + np.floor(lon[rows] * np.cos(np.radians(row * side)) / side + shift)).astype(int)
            order = np.lexsort((~is_end, ready, square))
            square, ready, is_end, at = square[order], ready[order], is_end[order], rows[order]
            # As with brackets: an end opens a level of its square, the next start on that level closes it.
            level = np.cumsum(np.where(is_end, 1, -1)) + ~is_end
            order = np.lexsort((level, square))
            one, other = order[:-1], order[1:]
            pair = is_end[one] & ~is_end[other] & (square[one] == square[other]) & (level[one] == level[other]) & (ready[other] - ready[one] <= wait)
            end, start = at[one[pair]], at[other[pair]]
            good = _in_time(globe[:, end], time[end], globe[:, start], time[start], kmh)
            before[start[good] - n] = end[good]
            still_open = np.ones(len(time), bool)
            still_open[end[good]] = still_open[start[good]] = False
            rows = rows[still_open[rows]]
        return _joined(turns["day"].iloc[0], ends, starts, before)

    return join


def join_most(kmh: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that rearranges turns so that as few ends and starts as possible stay open."""

    def join(turns: pd.DataFrame) -> pd.DataFrame:
        ends, starts = _sides(turns)
        before = starts["before"].to_numpy().copy()
        if not len(ends) or (before >= 0).all():
            return turns[["day", *_END, *_START]]
        after = np.full(len(ends), -1)
        after[before[before >= 0]] = np.flatnonzero(before >= 0)
        finish, start = ends["finish"].to_numpy(float), starts["start"].to_numpy(float)
        here, there = (_on_globe(side[f"{way}_lon"].to_numpy(), side[f"{way}_lat"].to_numpy()) for side, way in ((ends, "finish"), (starts, "start")))
        reach = np.empty((len(starts), len(ends)), bool)
        for at in range(0, len(starts), 64):
            part = slice(at, at + 64)
            reach[part] = _in_time(here[:, None], finish, there[:, part, None], start[part, None], kmh)
        lost, via = np.zeros(len(ends), bool), np.empty(len(ends), int)
        for first in np.flatnonzero(before < 0):
            # Look for a taxi that is free; or for one whose next trip another taxi can take over, and so on.
            seen, queue = lost.copy(), [first]
            for trip in queue:
                found = np.flatnonzero(reach[trip] & ~seen)
                seen[found], via[found] = True, trip
                free = found[after[found] < 0]
                if len(free):
                    taxi = free[-1]
                    while taxi >= 0:
                        trip = via[taxi]
                        after[taxi], before[trip], taxi = trip, taxi, before[trip]
                    break
                queue.extend(after[found])
            else:
                lost = seen  # No free taxi can be found from these any more.
        return _joined(turns["day"].iloc[0], ends, starts, before)

    return join


def _dealt(turns: DataFrame, size: int) -> DataFrame:
    """The turns of each day dealt to as few groups of about ``size`` as hold them: ``hand``."""
    hands = turns.groupBy("day").agg(F.ceil(F.count("*") / size).alias("hands"))  # one row for each date
    hand = F.pmod(F.xxhash64("ended", "started"), F.col("hands"))
    return turns.join(F.broadcast(hands), "day").withColumn("hand", hand)


def _sliced(turns: DataFrame, size: int) -> DataFrame:
    """The turns of each day cut by time into groups of about ``size``: ``hand``."""
    minute = F.floor(F.coalesce("finish", "start") / 60)
    turns = turns.withColumn("minute", minute)
    minutes = turns.groupBy("day", "minute").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("day").orderBy("minute")) - F.col("n")
    place = F.col("earlier") + F.pmod(F.xxhash64("ended", "started"), F.col("n"))
    return turns.join(stored(minutes.withColumn("earlier", earlier), "day-minutes"), ["day", "minute"]).withColumn("hand", F.floor(place / size))


def _regrouped(turns: DataFrame, join: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    return turns.groupBy("day", "hand").applyInPandas(join, _TURNS)


def taxi_schedules(raw: DataFrame, kmh: float = 20, block: int = 4096) -> DataFrame:
    """Each trip's taxi and its place in that taxi's day: day, taxi, stop and trip_id.

    Days are planned alone, by start date.  A taxi begins anywhere and drives at
    ``kmh`` from one trip to the next.  Left out are rows without valid times and
    places, those that end before they start or at 0, 0 (no position).  Days of up
    to ``block`` trips get the fewest taxis.  No group holds more than about 32
    times ``block`` ends and starts, however many a day has.
    """
    typed = parse_trips(raw).drop("cost").dropna().where("finish_ts > start_ts and not (finish_lon = 0 and finish_lat = 0)")
    day = F.col("start_ts").cast("date").alias("day")
    times = (epoch_seconds(F.col(f"{c}_ts")).alias(c) for c in ("start", "finish"))
    trips = latest_rows(typed).select(F.monotonically_increasing_id().alias("id"), day, "trip_id", *times, *_END[2:], *_START[2:])
    trips = stored(trips, "day-trips")

    crowd = 32 * block
    sizes = trips.groupBy("day").agg(F.count("*").alias("trips"))  # one row for each date
    sides = F.explode(F.array(F.lit(True), F.lit(False))).alias("is_end")
    trip = {"ended": "id", "started": "id"}

    def side(columns: tuple[str, ...], is_end: bool) -> list[Column]:
        return [F.when(F.col("is_end") == is_end, F.col(trip.get(c, c))).alias(c) for c in columns]

    turns = trips.select("*", sides).select("day", *side(_END, True), *side(_START, False))
    long_days = sizes.where(F.col("trips") * 2 > crowd).select("day")
    if not long_days.isEmpty():
        near = _regrouped(_sliced(turns.join(F.broadcast(long_days), "day"), crowd), join_near(kmh, 8, all_day=False))
        turns = stored(turns.join(F.broadcast(long_days), "day", "left_anti").union(near), "near-turns")
    is_open = F.col("ended").isNull() | F.col("started").isNull()
    rest = _regrouped(_dealt(turns.where(is_open), crowd), join_near(kmh, 80, all_day=True))
    turns = stored(turns.where(~is_open).union(rest), "turns")

    # Days that were cut by time have so many trips close to each other that little is left to gain.
    sizes = sizes.where(F.col("trips") * 2 <= crowd)
    hands = F.when(F.col("trips") <= block, 1).otherwise(F.ceil(F.col("trips") * 4 / block))
    short_days = turns.join(F.broadcast(sizes), "day").withColumn("hand", F.pmod(F.xxhash64("ended", "started"), hands))
    done = turns.join(F.broadcast(sizes), "day", "left_anti").union(_regrouped(short_days, join_most(kmh)))
    return _numbered(trips, stored(done, "turns"), block)


def _numbered(trips: DataFrame, turns: DataFrame, block: int) -> DataFrame:
    """Number the taxis of each day, and the trips of each taxi."""
    # Each trip looks at one before it, then at the one that this looks at, and so on: twice as far each time.
    stops = turns.where("started is not null").select(F.col("started").alias("id"), F.coalesce("ended", "started").alias("first"), F.col("ended").isNotNull().cast("long").alias("stop"))
    stops, reach = stored(stops, "stops"), 1
    while (stops.agg(F.max("stop")).first()[0] or 0) >= reach:
        ahead = stops.select(F.col("id").alias("first"), F.col("first").alias("further"), F.col("stop").alias("more"))
        stops = stored(stops.join(ahead, "first").select("id", F.col("further").alias("first"), (F.col("stop") + F.col("more")).alias("stop")), "stops")
        reach *= 2

    firsts = turns.where("ended is null").select("day", F.col("started").alias("first"), F.floor(F.col("started") / block).alias("block"))
    sizes = firsts.groupBy("day", "block").agg(F.count("*").alias("n"))
    sizes = sizes.select("day", "block", (F.sum("n").over(Window.partitionBy("day").orderBy("block")) - F.col("n")).alias("earlier"))
    number = F.col("earlier") + F.row_number().over(Window.partitionBy("day", "block").orderBy("first"))
    taxis = stored(firsts.join(sizes, ["day", "block"]).select("first", number.alias("taxi")), "taxis")
    return trips.select("id", "day", "trip_id").join(stops, "id").join(taxis, "first").select("day", "taxi", (F.col("stop") + 1).alias("stop"), "trip_id")
