"""Joins of mentions with publishers and events.

Two semantics coexist and both are kept:

* The counting join: an inner join with every exact publisher listing and every
  matching event row, so repeated listings and repeated events count again.
* The lookup join: the publisher country is the first (smallest) listing, no
  mention is lost or multiplied, and a mention qualifies once when any
  matching event exists (a semi join).

Repeats are carried as an integer weight ``w`` instead of duplicated rows: the
publisher side is reduced to one row per (domain, country) with its number of
listings, the event side to one row per id with its number of matching rows.
Both reduced sides have unique keys, so no join ever multiplies rows, and the
counts are sums of weights.  Reduced sides are broadcast only after their row
count is checked against a bound; beyond it the join shuffles, and adaptive
execution splits skewed partitions.  The reduced event side is stored first, so
counting and joining it read the events once, and so does a stream that joins
it in every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from presswatch import session
from presswatch.operators.filters import filter_events, filter_web_mentions

# Row bounds below which a reduced side is broadcast to every task.
MAX_BROADCAST_LISTINGS = 2_000_000
MAX_BROADCAST_EVENT_IDS = 4_000_000


def sized_broadcast(df: DataFrame, max_rows: int | None) -> tuple[DataFrame, bool]:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Returns the frame and whether it is broadcast.  With ``max_rows=None`` nothing
    is counted or marked: Spark picks the smaller side itself.  The count is one pass over
    a side that is already reduced, so it is cheap next to the fact table.
    """
    if max_rows is not None and df.count() <= max_rows:
        return F.broadcast(df), True
    return df, False


def publisher_listings(media: DataFrame) -> DataFrame:
    """One row per exact (domain, country) listing with its number of listings."""
    return (
        media.where(F.col("DomainName").isNotNull())
        .groupBy("DomainName", "FIPSCountryCode")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def publisher_first_country(media: DataFrame) -> DataFrame:
    """One row per domain: the smallest non-NULL listed country (NULL when none)."""
    return (
        media.where(F.col("DomainName").isNotNull())
        .groupBy("DomainName")
        .agg(F.min("FIPSCountryCode").alias("FIPSCountryCode"))
    )


def event_multiplicity(events: DataFrame, condition: Column | None = None) -> DataFrame:
    """One row per event id meeting ``condition`` with its number of such rows."""
    return (
        filter_events(events.select("GlobalEventID", "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1Geo_CountryCode"), condition)
        .groupBy("GlobalEventID")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def join_listings(mentions: DataFrame, media: DataFrame, max_rows: int = MAX_BROADCAST_LISTINGS) -> DataFrame:
    """Mentions paired with every exact listing of their domain (inner).

    Adds ``FIPSCountryCode`` and the weight ``w`` = number of identical listings.
    Unlisted and NULL domains drop.
    """
    listings, _ = sized_broadcast(publisher_listings(media), max_rows)
    joined = mentions.join(listings, mentions["MentionSourceName"] == listings["DomainName"], "inner")
    return joined.drop("DomainName").withColumnRenamed("listings", "w")


def lookup_first_country(mentions: DataFrame, media: DataFrame, max_rows: int = MAX_BROADCAST_LISTINGS) -> DataFrame:
    """Mentions with the first listing's country merged in; row count unchanged."""
    first, _ = sized_broadcast(publisher_first_country(media), max_rows)
    joined = mentions.join(first, mentions["MentionSourceName"] == first["DomainName"], "left")
    return joined.drop("DomainName")


def join_events_weighted(
    mentions: DataFrame,
    events: DataFrame,
    condition: Column | None = None,
    max_rows: int = MAX_BROADCAST_EVENT_IDS,
    semi: bool = False,
) -> DataFrame:
    """Mentions of events meeting ``condition``.

    ``semi=False`` (counting join): every matching event row counts, so ``w`` is
    multiplied by the number of matching rows.  ``semi=True`` (lookup join): a
    mention counts once when any matching row exists.
    """
    ids, _ = event_ids(events, condition, max_rows)
    if semi:
        return mentions.join(ids.select("GlobalEventID"), "GlobalEventID", "left_semi")
    joined = mentions.join(ids, "GlobalEventID", "inner")
    if "w" in mentions.columns:
        return joined.withColumn("w", F.col("w") * F.col("n_events")).drop("n_events")
    return joined.withColumnRenamed("n_events", "w")


def event_ids(events: DataFrame, condition: Column | None = None, max_rows: int = MAX_BROADCAST_EVENT_IDS) -> tuple[DataFrame, bool]:
    """Reduced event side (``GlobalEventID``, ``n_events``), stored, and broadcast when small."""
    return sized_broadcast(session.stored(event_multiplicity(events, condition), "event-ids"), max_rows)


EVENT_FIELDS_NESTED = (
    "GlobalEventID",
    "Day",
    "Actor1Code",
    "Actor1Name",
    "Actor1CountryCode",
    "Actor1Geo_CountryCode",
)


def nested_events(
    mentions: DataFrame,
    events: DataFrame,
    condition: Column | None = None,
    how: str = "left",
    max_rows: int = MAX_BROADCAST_EVENT_IDS,
) -> DataFrame:
    """Mentions with an ``events`` array of their matching event rows (``[]`` if
    none), repeats of an event row kept in the array.

    Matching events are reduced to one row per distinct event variant with its
    number of copies, then to one short list of variants per id; the array is
    expanded with ``array_repeat`` only on the joined rows.  An id stored a
    million times is therefore one small row in every shuffle, never a
    million-element group.  ``max_rows`` bounds the variants broadcast, not the ids.
    """
    variant = F.struct(*EVENT_FIELDS_NESTED)
    per_variant = (
        filter_events(events.select(*EVENT_FIELDS_NESTED), condition)
        .groupBy("GlobalEventID", variant.alias("event"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = per_variant.groupBy("GlobalEventID").agg(
        F.collect_list(F.struct("event", "copies")).alias("_variants")
    )
    per_id = session.stored(per_id, "event-variants")
    variants = per_id.agg(F.sum(F.size("_variants"))).first()[0] or 0
    if variants <= max_rows:
        per_id = F.broadcast(per_id)
    joined = mentions.join(per_id, "GlobalEventID", how)
    expanded = F.flatten(F.transform("_variants", lambda v: F.array_repeat(v["event"], v["copies"].cast("int"))))
    empty = F.array().cast(ArrayType(per_variant.schema["event"].dataType))
    return joined.withColumn("events", F.coalesce(expanded, empty)).drop("_variants")


def web_mentions(mentions: DataFrame, *cols: str) -> DataFrame:
    """Web mentions with only the columns later steps read (pruned at the scan)."""
    return filter_web_mentions(mentions).select(*cols)

