"""Schemas of the feed files and of the tables the jobs build.

The feed's event export has 61 positional fields and the mention file 16; both
are headerless and tab-separated.  The lists below give the field names in
their positional order with the Spark type each is read as.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()


def _geo(prefix: str) -> list[tuple[str, object]]:
    # One geography block: type, full name, FIPS country, ADM1, ADM2, lat, long, feature id.
    return [
        (f"{prefix}_Type", I),
        (f"{prefix}_FullName", S),
        (f"{prefix}_CountryCode", S),
        (f"{prefix}_ADM1Code", S),
        (f"{prefix}_ADM2Code", S),
        (f"{prefix}_Lat", D),
        (f"{prefix}_Long", D),
        (f"{prefix}_FeatureID", S),
    ]


def _actor(n: int) -> list[tuple[str, object]]:
    # One actor block: code, name, country, known group, ethnic, two religions, three types.
    return [
        (f"Actor{n}{suffix}", S)
        for suffix in (
            "Code",
            "Name",
            "CountryCode",
            "KnownGroupCode",
            "EthnicCode",
            "Religion1Code",
            "Religion2Code",
            "Type1Code",
            "Type2Code",
            "Type3Code",
        )
    ]


# Event export fields, positions 0 to 60.
EVENT_FIELDS: list[tuple[str, object]] = (
    [("GlobalEventID", L), ("Day", I), ("MonthYear", I), ("Year", I), ("FractionDate", D)]
    + _actor(1)
    + _actor(2)
    + [
        ("IsRootEvent", I),
        ("EventCode", S),
        ("EventBaseCode", S),
        ("EventRootCode", S),
        ("QuadClass", I),
        ("GoldsteinScale", D),
        ("NumMentions", I),
        ("NumSources", I),
        ("NumArticles", I),
        ("AvgTone", D),
    ]
    + _geo("Actor1Geo")
    + _geo("Actor2Geo")
    + _geo("ActionGeo")
    + [("DATEADDED", L), ("SOURCEURL", S)]
)

# Mention file fields, positions 0 to 15.
MENTION_FIELDS: list[tuple[str, object]] = [
    ("GlobalEventID", L),
    ("EventTimeDate", L),
    ("MentionTimeDate", L),
    ("MentionType", I),
    ("MentionSourceName", S),
    ("MentionIdentifier", S),
    ("SentenceID", I),
    ("Actor1CharOffset", I),
    ("Actor2CharOffset", I),
    ("ActionCharOffset", I),
    ("InRawText", I),
    ("Confidence", I),
    ("MentionDocLen", I),
    ("MentionDocTone", D),
    ("MentionDocTranslationInfo", S),
    ("Extras", S),
]

assert len(EVENT_FIELDS) == 61 and len(MENTION_FIELDS) == 16


def struct_of(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EVENT_EXPORT = struct_of(EVENT_FIELDS + [("feed_file", S)])
EVENT_MENTIONS = struct_of(MENTION_FIELDS + [("feed_file", S)])

# The nine-column events table the opinion join reads.
EVENTS_COLUMNS = [
    "GlobalEventID",
    "Day",
    "Actor1Code",
    "Actor1Name",
    "Actor1CountryCode",
    "Actor1Geo_CountryCode",
    "Actor2Code",
    "Actor2CountryCode",
    "Actor2Geo_CountryCode",
]
EVENTS = struct_of(
    [("GlobalEventID", L), ("Day", DateType())] + [(c, S) for c in EVENTS_COLUMNS[2:]]
)

# The five-column mentions table.
MENTIONS = struct_of(
    [
        ("GlobalEventID", L),
        ("MentionIdentifier", S),
        ("MentionDocTone", D),
        ("MentionDate", DateType()),
        ("CountryCode", S),
    ]
)

MEDIA = struct_of([("DomainName", S), ("FIPSCountryCode", S), ("CountryHumanName", S)])

COUNTRY_CODES = StructType(
    [
        StructField("fips_code", S),
        StructField("iso_alpha2", S),
        StructField("iso_alpha3", S),
        StructField("on_map", BooleanType()),
    ]
)

# What a binaryFile listing returns.
ARCHIVE_LISTING = StructType(
    [
        StructField("path", S),
        StructField("modificationTime", TimestampType()),
        StructField("length", L),
        StructField("content", BinaryType()),
    ]
)

# One decoded line of one archive entry.
ARCHIVE_LINES = StructType(
    [
        StructField("path", S),
        StructField("entry", S),
        StructField("line_no", I),
        StructField("line", S),
        StructField("entry_size", L),
    ]
)

OPINIONS = struct_of(
    [("day", DateType()), ("country", S), ("Num_Mentions", L), ("AvgTone", D)]
)

OPINION_CELLS = struct_of([("Day", I), ("Country", S), ("Mention", L), ("Avg", D)])

PAYLOAD_FREQUENCY = "map<string,map<string,bigint>>"
PAYLOAD_TONE = "map<string,map<string,double>>"

EVENT_STRUCT = ArrayType(
    struct_of(
        [
            ("GlobalEventID", L),
            ("Day", I),
            ("Actor1Code", S),
            ("Actor1Name", S),
            ("Actor1CountryCode", S),
            ("Actor1Geo_CountryCode", S),
        ]
    )
)
