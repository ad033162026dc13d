"""Time arithmetic on zoneless timestamps.

Trip times are wall-clock readings with no zone.  These helpers never pass
through the session time zone, so a trip that spans a daylight-saving jump
keeps its true length and start hour.  (``date_format`` and ``timestampdiff``
would apply the session zone and are avoided on purpose.)
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

_SECONDS = DayTimeIntervalType(DayTimeIntervalType.SECOND, DayTimeIntervalType.SECOND)


def duration_seconds(start: Column, finish: Column) -> Column:
    """Signed whole seconds from ``start`` to ``finish``; null if either is null."""
    return (finish - start).cast(_SECONDS).cast("long")


def zoneless_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ constant from ``yyyy-MM-dd HH:mm:ss`` text.

    Built from text on purpose: a Python ``datetime`` literal enters Spark as a
    session-zone timestamp, and casting that to a zoneless one shifts it.
    """
    return F.lit(text).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zoneless time, as wall-clock readings.

    Computed as a difference of zoneless times, so the session time zone
    never enters; null stays null.
    """
    return duration_seconds(zoneless_literal("1970-01-01 00:00:00"), ts)


def duration_minutes(start: Column, finish: Column) -> Column:
    """Signed fractional minutes from ``start`` to ``finish``."""
    return duration_seconds(start, finish) / F.lit(60.0)


def hour_label(ts: Column) -> Column:
    """The hour of a zoneless time as two digits, ``"00"`` to ``"23"``."""
    return F.lpad(F.hour(ts).cast("string"), 2, "0")


def start_day(ts: Column) -> Column:
    """Calendar date of a zoneless time."""
    return ts.cast("date")


def as_date(value: str | _dt.date) -> _dt.date:
    """Accept ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def after_date(ts: Column, cutoff: str | _dt.date) -> Column:
    """True when the calendar date of ``ts`` is strictly later than ``cutoff``."""
    return ts.cast("date") > F.lit(as_date(cutoff))


def first_text_after(cutoff: str | _dt.date) -> str:
    """Smallest ``yyyy-MM-dd`` text of a day after ``cutoff``.

    Valid time text sorts like the time itself, so ``text >= first_text_after(d)``
    is implied by "date after d".  Adding it as an extra predicate on the raw
    column lets Parquet skip row groups by their min/max statistics.
    """
    return (as_date(cutoff) + _dt.timedelta(days=1)).isoformat()
