"""Feed dates and instants.

The feed writes days as ``yyyyMMdd`` integers and instants as ``yyyyMMddHHmmss``
integers, both UTC.  Impossible values (``20250230``, a 25th hour) become NULL
rather than failing the job, which ANSI casts would do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "yyyyMMdd"
INSTANT_PATTERN = "yyyyMMddHHmmss"
HEADING_PATTERN = "EEE MMM dd yyyy"


def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def day_of_text(col: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless it is exactly a real date."""
    t = _text(col)
    return F.when(F.length(t) == 8, F.try_to_date(t, DAY_PATTERN))


def day_of_int(col: Column | str) -> Column:
    """The integer ``yyyyMMdd`` day of the feed to a date, NULL when impossible."""
    return day_of_text(col)


def instant_of(col: Column | str) -> Column:
    """A ``yyyyMMddHHmmss`` integer or text to a timestamp (session time zone, UTC)."""
    t = _text(col)
    return F.when(F.length(t) == 14, F.try_to_timestamp(t, F.lit(INSTANT_PATTERN)))


def mention_day(col: Column | str) -> Column:
    """The day in the first eight digits of a ``yyyyMMddHHmmss`` instant."""
    return day_of_text(F.substring(_text(col), 1, 8))


def day_key(col: Column | str) -> Column:
    """A date as the payload key text ``yyyyMMdd``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, DAY_PATTERN)


def day_heading(col: Column | str) -> Column:
    """A date as the map heading, e.g. ``Sun Oct 05 2025``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, HEADING_PATTERN)
