"""Recoding publisher countries with the ``country_codes`` table.

A code table has one row per country code (a few hundred); its reduced
lookup is broadcast after its row count is checked, and joined with a shuffle
beyond the bound.  Codes are matched exactly; anything that does not match
becomes the unknown code (``XXX`` or ``XX``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.functions.countries import UNKNOWN_ALPHA2, UNKNOWN_ALPHA3, letters_only
from presswatch.operators.joins import sized_broadcast

# Row bound below which a code lookup is broadcast.
MAX_CODES = 100_000


def fips_to_alpha3_table(codes: DataFrame) -> DataFrame:
    """FIPS code to ISO alpha-3 (FIPS codes are unique in the table)."""
    return codes.select(F.col("fips_code").alias("_key"), F.col("iso_alpha3").alias("_alpha"))


def iso2_to_alpha3_table(codes: DataFrame) -> DataFrame:
    """ISO alpha-2 to alpha-3; rows sharing an alpha-2 share one alpha-3."""
    return (
        codes.where(F.col("iso_alpha2").isNotNull())
        .groupBy(F.col("iso_alpha2").alias("_key"))
        .agg(F.min("iso_alpha3").alias("_alpha"))
    )


def alpha3_to_alpha2_table(codes: DataFrame) -> DataFrame:
    """ISO alpha-3 to alpha-2."""
    return (
        codes.where(F.col("iso_alpha3").isNotNull())
        .groupBy(F.col("iso_alpha3").alias("_key"))
        .agg(F.min("iso_alpha2").alias("_alpha"))
    )


def recode(df: DataFrame, key: Column, table: DataFrame, out: str, unknown: str) -> DataFrame:
    """Add column ``out``: the table's code for ``key``, else ``unknown``."""
    keyed = df.withColumn("_key", key)
    lookup, _ = sized_broadcast(table, MAX_CODES)
    joined = keyed.join(lookup, "_key", "left")
    return joined.withColumn(out, F.coalesce(F.col("_alpha"), F.lit(unknown))).drop("_key", "_alpha")


def to_alpha3(df: DataFrame, codes: DataFrame, country: str = "country", system: str = "fips", out: str = "alpha3") -> DataFrame:
    """Recode a stored publisher country to ISO alpha-3.

    ``system="fips"`` reads the code as FIPS 10-4 (what the feed stores);
    ``system="iso"`` reads it as ISO alpha-2, as some consumers do, which
    turns Germany's ``GM`` into Gambia.  Non-letters are stripped first.
    """
    table = {"fips": fips_to_alpha3_table, "iso": iso2_to_alpha3_table}[system](codes)
    return recode(df, letters_only(country), table, out, UNKNOWN_ALPHA3)


def to_alpha2(df: DataFrame, codes: DataFrame, country: str = "Country", out: str = "alpha2") -> DataFrame:
    """Recode an ISO alpha-3 country to alpha-2, ``XX`` when unknown."""
    return recode(df, F.col(country), alpha3_to_alpha2_table(codes), out, UNKNOWN_ALPHA2)


def map_universe(codes: DataFrame) -> DataFrame:
    """One row: ``universe``, the ISO alpha-3 codes of countries drawn on the map,
    in order."""
    drawn = codes.where(F.col("on_map") & F.col("iso_alpha3").isNotNull())
    return drawn.agg(F.sort_array(F.collect_set("iso_alpha3")).alias("universe"))


def fill_countries(days: DataFrame, universe: DataFrame, out: str = "alpha3") -> DataFrame:
    """Each day row once for every map country, with the country's place ``_pos``.

    ``universe`` is read as a scalar of the plan, so the grid needs no join."""
    return days.withColumn("_universe", universe.scalar()).select(*days.columns, F.posexplode("_universe").alias("_pos", out))
