"""Row filters: which events describe the actor, which mentions are web
mentions, and date, instant, country and tone-class ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.functions.tones import FIXED_TONE_EDGES, tone_class

WEB = 1


def actor_code(code: str = "USAGOV") -> Column:
    """First actor's code equals ``code`` exactly."""
    return F.col("Actor1Code") == F.lit(code)


def actor_code_or_country(code: str = "USAGOV", role: str = "GOV", country: str = "USA") -> Column:
    """Code ``code``, or role ``role`` with actor country ``country``."""
    return actor_code(code) | ((F.col("Actor1Code") == F.lit(role)) & (F.col("Actor1CountryCode") == F.lit(country)))


def actor_geo(role: str = "GOV", geo: str = "US") -> Column:
    """Role ``role`` located (first actor's geography) in FIPS country ``geo``."""
    return (F.col("Actor1Code") == F.lit(role)) & (F.col("Actor1Geo_CountryCode") == F.lit(geo))


def actor_name_geo(role: str = "GOV", name: str = "PRESIDENT", geo: str = "US") -> Column:
    """``actor_geo`` with the first actor's name ``name``."""
    return actor_geo(role, geo) & (F.col("Actor1Name") == F.lit(name))


def actor_code_or_geo(code: str = "USAGOV", role: str = "GOV", geo: str = "US") -> Column:
    """``actor_code`` or ``actor_geo``."""
    return actor_code(code) | actor_geo(role, geo)


# The five ways the project describes the US government as an event's first actor.
ACTOR_PRESETS = {
    "code": actor_code,
    "code_or_country": actor_code_or_country,
    "geo": actor_geo,
    "name_geo": actor_name_geo,
    "code_or_geo": actor_code_or_geo,
}


def actor_preset(name: str) -> Column:
    try:
        return ACTOR_PRESETS[name]()
    except KeyError:
        raise ValueError(f"unknown actor preset {name!r}; choose from {sorted(ACTOR_PRESETS)}") from None


def holds(condition: Column) -> Column:
    """A condition as a strict boolean: NULL (a NULL field) counts as false."""
    return F.coalesce(condition, F.lit(False))


def filter_events(events: DataFrame, condition: Column | None = None) -> DataFrame:
    """Events whose first actor meets ``condition`` (default: code ``USAGOV``).

    ``where`` drops rows whose condition is NULL, so the bare comparison keeps
    exact semantics and stays pushable into the Parquet scan.
    """
    return events.where(actor_code() if condition is None else condition)


def is_web() -> Column:
    """The mention was published on the web (``MentionType`` 1)."""
    return F.col("MentionType") == WEB


def filter_web_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions published on the web."""
    return mentions.where(is_web())


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(dt.datetime.strptime(value, "%Y%m%d").date() if "-" not in value else dt.date.fromisoformat(value))
    return F.lit(value)


def filter_raw_days(mentions: DataFrame, start: int, end: int) -> DataFrame:
    """Mentions whose raw instant can be in the days ``start <= day < end``
    (``yyyyMMdd``), as a filter that the Parquet scan applies.  Instants that
    don't have 14 digits pass: only the exact day filter can judge them."""
    raw = F.col("MentionTimeDate")
    return mentions.where(((raw >= start * 10**6) & (raw < end * 10**6)) | (raw < 10**13) | (raw >= 10**14))


def filter_day_range(df: DataFrame, start, end, col: str = "day") -> DataFrame:
    """Half-open day range ``start <= day < end``."""
    return df.where((F.col(col) >= _as_date(start)) & (F.col(col) < _as_date(end)))


def filter_int_day_range(df: DataFrame, start: int, end: int, col: str = "Day") -> DataFrame:
    """Half-open range on an integer ``yyyyMMdd`` day; bounds need not be real dates."""
    return df.where((F.col(col) >= F.lit(int(start))) & (F.col(col) < F.lit(int(end))))


def filter_instant_range(df: DataFrame, start: int, end: int, col: str = "MentionTimeDate", closed: str = "both") -> DataFrame:
    """Range on a ``yyyyMMddHHmmss`` instant column.

    ``closed`` is ``both`` (default), ``left``, ``right`` or ``neither``.
    Comparing the integers directly keeps the filter pushable into the scan.
    """
    c = F.col(col)
    lo = c >= F.lit(int(start)) if closed in ("both", "left") else c > F.lit(int(start))
    hi = c <= F.lit(int(end)) if closed in ("both", "right") else c < F.lit(int(end))
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError(f"closed must be both, left, right or neither, got {closed!r}")
    return df.where(lo & hi)


def filter_country(df: DataFrame, code: str, col: str = "country") -> DataFrame:
    """One publisher country, compared exactly."""
    return df.where(F.col(col) == F.lit(code))


def filter_day(df: DataFrame, day, col: str = "day") -> DataFrame:
    """One day's rows."""
    return df.where(F.col(col) == _as_date(day))


def filter_tone_class(df: DataFrame, k: int, tone: str = "AvgTone", edges=FIXED_TONE_EDGES) -> DataFrame:
    """Rows whose tone falls in class ``k``; a NULL tone is in no class."""
    return df.where(tone_class(tone, edges) == F.lit(int(k)))
