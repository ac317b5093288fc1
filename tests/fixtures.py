"""Small hand-made feed tables for edge cases.

All rows are made up for the tests.  Events 1 and 2 describe the US
government by code (event 2 is stored twice), 3 by role and actor country,
4 and 5 by role and place, 6 by another code.  Domain ``d.example`` is listed
with two countries; ``z.example`` is not listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_COLUMNS = "GlobalEventID long, Day int, Actor1Code string, Actor1Name string, Actor1CountryCode string, Actor1Geo_CountryCode string, Actor2Code string, Actor2CountryCode string, Actor2Geo_CountryCode string"

EVENTS = [
    (1, 20170101, "USAGOV", "PRESIDENT", "USA", "US", None, None, None),
    (2, 20170101, "USAGOV", "ADMINISTRATION", "USA", "US", "RUSGOV", "RUS", "RS"),
    (2, 20170101, "USAGOV", "ADMINISTRATION", "USA", "US", "RUSGOV", "RUS", "RS"),
    (3, 20170101, "GOV", "PRESIDENT", "USA", "FR", None, None, None),
    (4, 20170230, "GOV", "PRESIDENT", None, "US", None, None, None),
    (5, 20170101, "GOV", "AUTHORITIES", None, "US", None, None, None),
    (6, 20170101, "USAGOVMIL", "AUTHORITIES", "USA", "US", None, None, None),
    (7, 20170101, "usagov", "AUTHORITIES", "USA", "US", None, None, None),
    (8, 20170101, None, None, None, None, None, None, None),
]

MEDIA = [
    ("a.example", "US", "United States"),
    ("b.example", "UK", "United Kingdom"),
    ("c.example", "JA", "Japan"),
    ("d.example", "FR", "France"),
    ("d.example", "GM", "Germany"),
]

MENTION_COLUMNS = "GlobalEventID long, MentionTimeDate long, MentionType int, MentionSourceName string, MentionDocTone double, MentionIdentifier string"

MENTIONS = [
    (1, 20170101000000, 1, "a.example", -3.7, "u1"),
    (1, 20170101120000, 1, "a.example", 0.9, "u2"),
    (2, 20170101234500, 1, "a.example", 2.5, "u3"),
    (1, 20170101073000, 1, "b.example", -6.0, "u4"),
    (1, 20170101073000, 1, "c.example", 7.0, "u5"),
    (1, 20170102000000, 1, "d.example", 1.5, "u6"),
    (1, 20170102000000, 1, "a.example", None, "u7"),
    (1, 20170101073000, 2, "a.example", 9.0, "u8"),
    (1, 20170101073000, 1, "z.example", 4.0, "u9"),
    (3, 20170101073000, 1, "a.example", 5.0, "u10"),
    (9, 20170101073000, 1, "a.example", 5.0, "u11"),
    (1, 20170101073000, 1, None, 5.0, "u12"),
]

CODES = [
    ("US", "US", "USA", True),
    ("UK", "GB", "GBR", True),
    ("JA", "JP", "JPN", True),
    ("FR", "FR", "FRA", True),
    ("GM", "DE", "DEU", True),
    ("GA", "GM", "GMB", True),
    ("AS", "AU", "AUS", True),
    ("AQ", "AS", "ASM", False),
    ("OS", None, None, False),
]


def events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EVENTS, EVENT_COLUMNS)


def media(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MEDIA, "DomainName string, FIPSCountryCode string, CountryHumanName string")


def mentions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MENTIONS, MENTION_COLUMNS)


def codes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CODES, "fips_code string, iso_alpha2 string, iso_alpha3 string, on_map boolean")
