"""Text helpers for delimited lines, reports and word streams."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by strip_whitespace: space and tab, the padding found in feeds.
PADDING = " \t"


def split_pieces(c: Column, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``; empty pieces are kept."""
    return F.split(c, re.escape(sep), -1)


def split_field(c: Column, sep: str, index: int) -> Column:
    """Piece ``index`` (from 0) of ``c`` cut at ``sep``; null when the line is shorter."""
    return F.get(split_pieces(c, sep), index)


def strip_whitespace(c: Column, chars: str = PADDING) -> Column:
    """Remove surrounding spaces and tabs (``trim`` alone removes only spaces)."""
    return F.btrim(c, F.lit(chars))


def format_line(sep: str, *values: Column) -> Column:
    """Join values into one text line; a null value becomes an empty field."""
    return F.concat_ws(sep, *[F.coalesce(v.cast("string"), F.lit("")) for v in values])


def tokens(c: Column) -> Column:
    """Words of a line: pieces between single spaces, empty pieces included."""
    return F.split(c, " ", -1)
