"""Serving: what the HTTP API and the map client read.

``opinion_records`` returns the stored rows of a date range; the payloads nest
a range's cells as ``measure -> day -> country -> value`` maps keyed by ISO
codes.  A payload is one object by nature, but it is built from aggregated
cells (days x countries), never from mentions: cells are merged per (day,
country code) first, nested per day in parallel, and only the per-day maps
meet in the final row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswatch import schemas, session
from presswatch.functions.dates import day_key
from presswatch.functions.text import count_label, country_label
from presswatch.functions.tones import tone_class
from presswatch.operators import aggregates as agg
from presswatch.operators.countries import fill_countries, map_universe, to_alpha2, to_alpha3
from presswatch.operators.filters import filter_day_range, filter_int_day_range
from presswatch.plans.opinions import CELLS_CTE, daily_opinions_frame, feed


def parse_bound(text: str) -> dt.date:
    """A ``yyyyMMdd`` request bound; anything else fails the request."""
    if not (isinstance(text, str) and len(text) == 8 and text.isdigit()):
        raise ValueError(f"bound must be yyyyMMdd text, got {text!r}")
    return dt.datetime.strptime(text, "%Y%m%d").date()


def opinion_records(opinions: DataFrame, start: str, end: str) -> DataFrame:
    """Stored opinion rows with ``start <= day < end`` (``yyyyMMdd`` bounds)."""
    return filter_day_range(opinions, parse_bound(start), parse_bound(end)).select(
        "day", "country", "Num_Mentions", "AvgTone"
    )


def opinion_records_v1(cells: DataFrame, start: int, end: int) -> DataFrame:
    """Stored v1 cells with ``start <= Day < end`` compared as integers."""
    return filter_int_day_range(cells, start, end, "Day").select("Day", "Country", "Mention", "Avg")


JSON_OPTIONS = {"ignoreNullFields": "false"}  # a record keeps its fields whatever they hold


def records_json(df: DataFrame) -> DataFrame:
    """One row, ``json``: all rows as one JSON array of records, ordered by their
    fields; ``[]`` without rows.  For a range of aggregated cells."""
    records = F.sort_array(F.collect_list(F.struct(*df.columns)))
    return df.agg(F.to_json(records, JSON_OPTIONS).alias("json"))


def write_text(texts: DataFrame, folder: str) -> None:
    """Write the rows of a text column as lines in ``folder``."""
    texts.write.text(folder)


def merged_cells(cells: DataFrame, codes: DataFrame, system: str = "fips", on_duplicate: str = "merge") -> DataFrame:
    """Cells recoded to ISO alpha-3 with one row per (day, alpha3):
    ``day``, ``alpha3``, ``count``, ``tone``.

    ``merge`` adds counts and weights tones by count; ``first`` keeps the cell
    with the smallest source code (NULL last) and drops the others.
    """
    coded = to_alpha3(cells, codes, "country", system)
    if on_duplicate == "merge":
        t = F.col("AvgTone")
        return coded.groupBy("day", "alpha3").agg(
            F.sum("Num_Mentions").cast("long").alias("count"),
            (F.sum(F.when(t.isNotNull(), t * F.col("Num_Mentions"))) / F.sum(F.when(t.isNotNull(), F.col("Num_Mentions")))).alias("tone"),
        )
    if on_duplicate == "first":
        w = Window.partitionBy("day", "alpha3").orderBy(F.col("country").asc_nulls_last())
        return coded.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
            "day", "alpha3", F.col("Num_Mentions").cast("long").alias("count"), F.col("AvgTone").alias("tone")
        )
    raise ValueError("on_duplicate must be 'merge' or 'first'")


def nest_payload(merged: DataFrame, day_col: str = "day_key", key_col: str = "alpha3") -> DataFrame:
    """One row: ``Frequency`` and ``Tone`` maps day key -> country -> value."""
    return agg.nest_to_map(merged, day_col, key_col, {"Frequency": "count", "Tone": "tone"}).select(
        F.col("Frequency").cast(schemas.PAYLOAD_FREQUENCY).alias("Frequency"),
        F.col("Tone").cast(schemas.PAYLOAD_TONE).alias("Tone"),
    )


def opinion_payload(opinions: DataFrame, codes: DataFrame, start, end, system: str = "fips", on_duplicate: str = "merge") -> DataFrame:
    """The map's payload over ``[start, end)``: counts and tones nested by day
    key and ISO alpha-3 country.  An empty range gives two empty maps."""
    cells = filter_day_range(opinions, start, end)
    merged = merged_cells(cells, codes, system, on_duplicate).select(day_key("day").alias("day_key"), "alpha3", "count", "tone")
    return nest_payload(merged)


def opinion_payload_api(opinions: DataFrame, codes: DataFrame, start, end) -> DataFrame:
    """The ISO-reading payload: stored codes read as ISO alpha-2, the first cell
    winning a collision instead of merging."""
    return opinion_payload(opinions, codes, start, end, system="iso", on_duplicate="first")


def opinion_payload_v1(cells: DataFrame, codes: DataFrame, start: int, end: int) -> DataFrame:
    """The payload of stored v1 cells (integer days, ISO alpha-3): integer day text ->
    ISO alpha-2 -> summed count and count-weighted tone."""
    ranged = filter_int_day_range(cells, start, end, "Day")
    coded = to_alpha2(ranged, codes, "Country", "alpha2")
    a = F.col("Avg")
    merged = coded.groupBy(F.col("Day").cast("string").alias("day_key"), "alpha2").agg(
        F.sum("Mention").cast("long").alias("count"),
        F.try_divide(F.sum(F.when(a.isNotNull(), a * F.col("Mention"))), F.sum(F.when(a.isNotNull(), F.col("Mention")))).alias("tone"),
    )
    return nest_payload(merged, "day_key", "alpha2")


def payload_json(payload: DataFrame) -> DataFrame:
    """The payload serialised as JSON text (column ``payload``)."""
    return payload.select(F.to_json(F.struct("Frequency", "Tone"), JSON_OPTIONS).alias("payload"))


def payload_rows(payload: DataFrame) -> DataFrame:
    """Unnest a payload: one row per (day_key, alpha3) path of ``Frequency`` with
    the ``Tone`` value at the same path (NULL when absent)."""
    days = payload.select(F.explode("Frequency").alias("day_key", "_counts"), "Tone")
    paths = days.select("day_key", F.explode("_counts").alias("alpha3", "frequency"), "Tone")
    tone = F.try_element_at(F.try_element_at(F.col("Tone"), F.col("day_key")), F.col("alpha3"))
    return paths.select("day_key", "alpha3", "frequency", tone.alias("tone"))


PAYLOAD_READ_SCHEMA = "struct<Frequency: map<string, map<string, double>>, Tone: map<string, map<string, double>>>"


def decode_payload(texts: DataFrame, day: str, measure: str, col: str = "payload") -> DataFrame:
    """Parse payload JSON texts and read one measure of one day as ``country``,
    ``value`` rows.  Malformed text, or a missing day or measure, gives no rows."""
    if measure not in ("Frequency", "Tone"):
        return texts.sparkSession.createDataFrame([], "country string, value double")
    parsed = texts.select(F.from_json(F.col(col), PAYLOAD_READ_SCHEMA, {"mode": "PERMISSIVE"}).alias("p"))
    day_map = parsed.select(F.try_element_at(F.col(f"p.{measure}"), F.lit(day)).alias("m"))
    return day_map.select(F.explode("m").alias("country", "value"))


def map_frames(opinions: DataFrame, codes: DataFrame, start, end) -> DataFrame:
    """For each day in ``[start, end)`` and each country drawn on the map: tone,
    class, labels, count, bar height and the country's rank in the day.

    The merged cells are read once: each day's cells become one map (at most
    one entry per country), the day's largest count is taken over all of them
    (``XXX`` and countries off the map included), and the day row fans out over
    the sorted map universe, looking each country up in the day's map.
    """
    cells = filter_day_range(opinions, start, end)
    merged = merged_cells(cells, codes, "fips", "merge")
    per_day = merged.groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("alpha3", F.struct("count", "tone")))).alias("_cells"),
        F.max("count").alias("_max"),
    )
    grid = fill_countries(per_day, map_universe(codes))
    cell = F.try_element_at(F.col("_cells"), F.col("alpha3"))
    framed = grid.select("day", "alpha3", "_max", "_pos", cell["count"].alias("count"), cell["tone"].alias("tone"))
    return framed.select(
        "day",
        "alpha3",
        "tone",
        tone_class("tone").alias("tone_class"),
        country_label("alpha3", "tone").alias("label"),
        "count",
        F.when(F.col("count").isNotNull(), count_label("count")).alias("count_label"),
        (F.col("count") / F.col("_max")).alias("bar"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
    )


def recode_countries(media: DataFrame, codes: DataFrame, system: str = "fips") -> DataFrame:
    """Each distinct stored publisher country (NULL included) with its alpha-3."""
    distinct = media.select("FIPSCountryCode").distinct()
    return to_alpha3(distinct, codes, "FIPSCountryCode", system, "alpha3").select("FIPSCountryCode", "alpha3")


def alpha3_to_alpha2(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """Each distinct stored v1 country (NULL included) with its alpha-2."""
    distinct = cells.select("Country").distinct()
    return to_alpha2(distinct, codes, "Country", "alpha2").select("Country", "alpha2")


# ---------------------------------------------------------------- stored tables

DEFAULT_RANGE = ("20251001", "20251101")
DEFAULT_DAY_KEY = "20251005"
DEFAULT_MEASURE = "Tone"


# Expected-result SQL (DuckDB) of the serving queries over the default parameters.
_LO, _HI = (f"DATE '{d[:4]}-{d[4:6]}-{d[6:]}'" for d in DEFAULT_RANGE)

OPINION_RECORDS_SQL = f"{CELLS_CTE} SELECT * FROM cells WHERE day >= {_LO} AND day < {_HI}"

OPINION_RECORDS_V1_SQL = f"""
SELECT Day, Country, Mention, Avg FROM opinion_cells
WHERE Day >= {int(DEFAULT_RANGE[0])} AND Day < {int(DEFAULT_RANGE[1])}
"""

FIPS_ALPHA3_SQL = "COALESCE((SELECT c.iso_alpha3 FROM country_codes c WHERE c.fips_code = regexp_replace({x}, '[^\\p{{L}}]', '', 'g')), 'XXX')"
ISO_ALPHA3_SQL = "COALESCE((SELECT MIN(c.iso_alpha3) FROM country_codes c WHERE c.iso_alpha2 = regexp_replace({x}, '[^\\p{{L}}]', '', 'g')), 'XXX')"

RECODE_COUNTRIES_FIPS_SQL = f"""
SELECT FIPSCountryCode, {FIPS_ALPHA3_SQL.format(x='FIPSCountryCode')} AS alpha3
FROM (SELECT DISTINCT FIPSCountryCode FROM media_sources)
"""

RECODE_COUNTRIES_ISO_SQL = f"""
SELECT FIPSCountryCode, {ISO_ALPHA3_SQL.format(x='FIPSCountryCode')} AS alpha3
FROM (SELECT DISTINCT FIPSCountryCode FROM media_sources)
"""

ALPHA3_TO_ALPHA2_SQL = """
SELECT Country, COALESCE((SELECT MIN(c.iso_alpha2) FROM country_codes c WHERE c.iso_alpha3 = Country), 'XX') AS alpha2
FROM (SELECT DISTINCT Country FROM opinion_cells)
"""

PAYLOAD_ROWS_SQL = f"""{CELLS_CTE}
SELECT strftime(day, '%Y%m%d') AS day_key, alpha3, SUM(Num_Mentions) AS frequency,
       SUM(AvgTone * Num_Mentions) FILTER (WHERE AvgTone IS NOT NULL)
         / SUM(Num_Mentions) FILTER (WHERE AvgTone IS NOT NULL) AS tone
FROM (SELECT *, {FIPS_ALPHA3_SQL.format(x='country')} AS alpha3 FROM cells WHERE day >= {_LO} AND day < {_HI})
GROUP BY 1, 2
"""


def _range_dates(start: str, end: str) -> tuple[dt.date, dt.date]:
    return parse_bound(start), parse_bound(end)


def _cells_in(spark: SparkSession, tables_dir: str, start: str, end: str, opinions_location: str | None) -> DataFrame:
    """Opinions of a range: from the stored table at ``opinions_location``, which is
    partitioned by day, or computed from that range's mentions."""
    if opinions_location:
        return spark.read.schema(schemas.OPINIONS).parquet(opinions_location)
    return daily_opinions_frame(spark, tables_dir, int(start), int(end))


def _served_records(records: DataFrame, name: str) -> DataFrame:
    """Write ``records`` as one JSON array to a new folder of the run; return them."""
    spark = records.sparkSession
    session.checkpoint_root(spark)
    records = records.checkpoint()
    write_text(records_json(records), f"{session.new_run_dir(spark, name)}/records")
    return records


def _served_payload(payload: DataFrame, name: str) -> DataFrame:
    """Write ``payload`` as JSON text to a new folder of the run; return it."""
    spark = payload.sparkSession
    session.checkpoint_root(spark)
    payload = payload.checkpoint()
    write_text(payload_json(payload), f"{session.new_run_dir(spark, name)}/payload")
    return payload


def opinion_records_job(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1], opinions_location: str | None = None
) -> DataFrame:
    cells = _cells_in(spark, tables_dir, start, end, opinions_location)
    return _served_records(opinion_records(cells, start, end), "opinion_records")


def opinion_records_v1_job(spark: SparkSession, tables_dir: str, start: int = int(DEFAULT_RANGE[0]), end: int = int(DEFAULT_RANGE[1])) -> DataFrame:
    return _served_records(opinion_records_v1(feed(spark, tables_dir).opinion_cells, start, end), "opinion_records_v1")


def ranged_payload(
    spark: SparkSession, tables_dir: str, start: str, end: str, opinions_location: str | None = None, system: str = "fips", on_duplicate: str = "merge"
) -> DataFrame:
    """The payload over a range of the stored tables."""
    cells = _cells_in(spark, tables_dir, start, end, opinions_location)
    return opinion_payload(cells, feed(spark, tables_dir).country_codes, *_range_dates(start, end), system, on_duplicate)


def opinion_payload_job(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1], opinions_location: str | None = None
) -> DataFrame:
    return _served_payload(ranged_payload(spark, tables_dir, start, end, opinions_location), "opinion_payload")


def opinion_payload_api_job(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1], opinions_location: str | None = None
) -> DataFrame:
    return _served_payload(ranged_payload(spark, tables_dir, start, end, opinions_location, "iso", "first"), "opinion_payload_api")


def opinion_payload_v1_job(spark: SparkSession, tables_dir: str, start: int = int(DEFAULT_RANGE[0]), end: int = int(DEFAULT_RANGE[1])) -> DataFrame:
    t = feed(spark, tables_dir)
    return _served_payload(opinion_payload_v1(t.opinion_cells, t.country_codes, start, end), "opinion_payload_v1")


def payload_rows_job(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]) -> DataFrame:
    return payload_rows(ranged_payload(spark, tables_dir, start, end))


def decode_payload_job(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY_KEY,
    measure: str = DEFAULT_MEASURE,
    start: str = DEFAULT_RANGE[0],
    end: str = DEFAULT_RANGE[1],
) -> DataFrame:
    texts = payload_json(ranged_payload(spark, tables_dir, start, end))
    return decode_payload(texts, day, measure)


def map_frames_job(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]) -> DataFrame:
    t = feed(spark, tables_dir)
    return map_frames(daily_opinions_frame(spark, tables_dir, int(start), int(end)), t.country_codes, *_range_dates(start, end))


def recode_countries_fips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return recode_countries(t.media_sources, t.country_codes, "fips")


def recode_countries_iso_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return recode_countries(t.media_sources, t.country_codes, "iso")


def alpha3_to_alpha2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return alpha3_to_alpha2(t.opinion_cells, t.country_codes)

