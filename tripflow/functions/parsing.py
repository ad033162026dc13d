"""Parse raw trip text into typed values without ever failing a job.

Every parser returns null for text it does not accept, whatever the session's
ANSI setting or time zone, so one bad field nulls only itself.  All of them are
built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted time layout: yyyy-MM-dd HH:mm:ss, ASCII digits, nothing around it.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A decimal number, optionally signed, with an optional exponent; surrounding
# white space is allowed.  NaN, Infinity, hex floats and suffixes like 1d are not.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# A plain decimal number: optional sign, digits, optional fraction, no exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A plain whole number: optional sign and digits.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Zoneless wall-clock time from ``yyyy-MM-dd HH:mm:ss`` text.

    The layout is checked first because the cast alone also accepts bare dates,
    padding, ``T`` separators and five-digit years.  The cast then rejects
    seconds that do not exist on the calendar (``2015-02-30``, hour 25).
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def time_is_malformed(c: Column | str) -> Column:
    """True when a time field holds text that is present but not a valid time."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("")) & parse_time(c).isNull()


def parse_coordinate(c: Column | str) -> Column:
    """Degrees as a double; null, empty, unparsable, NaN or infinite text is null."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def hundredths_of_degree(c: str) -> Column:
    """The 0.01 degree step that a coordinate text lies in, by its exact decimal value."""
    exact = F.trim(c).try_cast("decimal(32,24)")
    return F.when(parse_coordinate(c).isNotNull(), F.floor(exact * 100).cast("int"))


def coordinate_is_malformed(c: Column | str) -> Column:
    """True when a coordinate holds text that is present but not a number.

    ``NaN`` and ``Infinity`` are the feed's markers for a missing reading, so
    they count as missing, not malformed.
    """
    c = _col(c)
    t = F.lower(F.trim(c))
    markers = t.isin("nan", "+nan", "-nan", "infinity", "+infinity", "-infinity", "inf", "+inf", "-inf")
    return c.isNotNull() & (t != F.lit("")) & ~markers & parse_coordinate(c).isNull()


def parse_cost(c: Column | str) -> Column:
    """Fare as a double after trimming surrounding spaces; sign kept.

    Only a plain decimal number is accepted, so ``free``, ``$12.5`` or an
    exponent give null, and so does a number too large for a double.
    """
    t = F.trim(_col(c))
    value = t.try_cast("double")
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_whole_number(c: Column | str, strip: str = " \t") -> Column:
    """64-bit integer from text after stripping ``strip``; null unless a plain whole number."""
    t = F.btrim(_col(c), F.lit(strip))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))
