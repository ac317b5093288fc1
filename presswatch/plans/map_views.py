"""What the world map shows, computed over opinion cells.

A cell is one row of the opinions table: a day, a publisher country (FIPS, a
NULL country included) with its mention count and mean tone.  Cells are an
aggregate (days x countries), so every step here is small next to the join
that makes them; steps that compare a cell with its day use window functions
partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswatch.functions.dates import day_heading, day_key
from presswatch.functions.text import count_label, country_label
from presswatch.functions.tones import FIXED_TONE_EDGES, tone_class
from presswatch.operators import analytics
from presswatch.operators.filters import filter_day, filter_day_range, filter_tone_class
from presswatch.plans.opinions import CELLS_CTE, daily_opinions_frame

QUANTILE_PROBS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def tone_classes(cells: DataFrame, edges=FIXED_TONE_EDGES) -> DataFrame:
    """Each cell's tone class: 0 below -6, 1 below 0, 2 below 2, 3 below 7, else 4."""
    return cells.select("day", "country", "AvgTone", tone_class("AvgTone", edges).alias("tone_class"))


def countries_in_tone_class(cells: DataFrame, k: int, edges=FIXED_TONE_EDGES) -> DataFrame:
    """The cells of tone class ``k``, as a hovered legend entry highlights them."""
    return filter_tone_class(cells, k, "AvgTone", edges).select("day", "country", "AvgTone", "Num_Mentions")


def daily_tone_quantiles(cells: DataFrame, probs=QUANTILE_PROBS) -> DataFrame:
    """Per day, the ceiling of the linearly interpolated quantiles of the
    countries' mean tones; one row per (day, p)."""
    per_day = cells.where(F.col("AvgTone").isNotNull()).groupBy("day").agg(
        F.percentile("AvgTone", F.array(*[F.lit(float(p)) for p in probs])).alias("_q")
    )
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return per_day.select(
        "day",
        F.posexplode(F.arrays_zip(probs_col.alias("p"), F.col("_q").alias("q"))).alias("_i", "_z"),
    ).select("day", F.col("_z.p").alias("p"), F.ceil(F.col("_z.q")).cast("long").alias("edge"))


def daily_max_mentions(cells: DataFrame) -> DataFrame:
    """Per day, the largest country count: the top of the bar scale."""
    return cells.groupBy("day").agg(F.max("Num_Mentions").alias("max_mentions"))


def bar_scale(cells: DataFrame) -> DataFrame:
    """Each cell's count divided by its day's largest count."""
    return cells.select("day", "country", "Num_Mentions", analytics.scale_to_daily_max().alias("bar"))


def tone_class_legend(cells: DataFrame, probs=QUANTILE_PROBS) -> DataFrame:
    """Legend entries for the fixed class edges (``day`` NULL) and for each day's
    quantile edges: ``i``, ``low``, ``high``, ``label``.  Cells without a day are in
    no day's edges."""
    spark = cells.sparkSession
    fixed = spark.createDataFrame(
        [(None, i, e) for i, e in enumerate(FIXED_TONE_EDGES)], "day date, i int, edge bigint"
    )
    per_day = daily_tone_quantiles(cells.where(F.col("day").isNotNull()), probs).select(
        "day",
        F.row_number().over(Window.partitionBy("day").orderBy("p")).cast("int").alias("_r"),
        "edge",
    ).select("day", (F.col("_r") - 1).alias("i"), "edge")
    return analytics.pair_class_edges(fixed.unionByName(per_day), "day", "i", "edge")


def sort_countries(cells: DataFrame) -> DataFrame:
    """Cells with ``position``: the country's 1-based rank in its day, ascending
    by code point, the NULL country last."""
    return cells.select(
        "day", "country", "Num_Mentions", "AvgTone", analytics.position_in_day("country").cast("int").alias("position")
    )


def daily_sorted_tones(cells: DataFrame) -> DataFrame:
    """Per day, the countries' non-NULL mean tones in ascending order."""
    return cells.groupBy("day").agg(F.sort_array(F.collect_list("AvgTone")).alias("tones"))


def cell_labels(cells: DataFrame) -> DataFrame:
    """Tooltip texts: ``<country>, <tone>`` and the count with thousands separators."""
    return cells.where(F.col("country").isNotNull()).select(
        "day",
        "country",
        country_label("country", "AvgTone").alias("label"),
        count_label("Num_Mentions").alias("count_label"),
    )


def format_days(cells: DataFrame) -> DataFrame:
    """Each distinct day as payload key (``20251005``) and heading (``Sun Oct 05 2025``)."""
    days = cells.select("day").distinct()
    return days.select("day", day_key("day").alias("day_key"), day_heading("day").alias("heading"))


def mention_geography(cells: DataFrame, start, end) -> DataFrame:
    """Each country's daily count and share of the day's mentions over ``[start, end)``."""
    ranged = filter_day_range(cells, start, end)
    return ranged.select("day", "country", "Num_Mentions", analytics.share_of_day().alias("share"))


def day_snapshot(cells: DataFrame, day) -> DataFrame:
    """One day's cells, as the map shows them when the day slider moves."""
    return filter_day(cells, day).select("day", "country", "Num_Mentions", "AvgTone")


# ---------------------------------------------------------------- stored tables

DEFAULT_TONE_CLASS = 1
DEFAULT_DAY = "2025-10-05"
DEFAULT_RANGE = ("2025-10-01", "2025-11-01")

# Expected-result SQL (DuckDB) of the map views over the default parameters.
TONE_CLASS_SQL = "CASE WHEN AvgTone IS NULL THEN NULL WHEN AvgTone < -6 THEN 0 WHEN AvgTone < 0 THEN 1 WHEN AvgTone < 2 THEN 2 WHEN AvgTone < 7 THEN 3 ELSE 4 END"

TONE_CLASSES_SQL = f"{CELLS_CTE} SELECT day, country, AvgTone, {TONE_CLASS_SQL} AS tone_class FROM cells"

COUNTRIES_IN_TONE_CLASS_SQL = (
    f"{CELLS_CTE} SELECT day, country, AvgTone, Num_Mentions FROM cells WHERE {TONE_CLASS_SQL} = {DEFAULT_TONE_CLASS}"
)

DAILY_TONE_QUANTILES_SQL = f"""{CELLS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT day, CAST({p} AS DOUBLE) AS p, CAST(ceil(quantile_cont(AvgTone, {p})) AS BIGINT) AS edge "
    "FROM cells WHERE AvgTone IS NOT NULL GROUP BY day"
    for p in QUANTILE_PROBS
)

DAILY_MAX_MENTIONS_SQL = f"{CELLS_CTE} SELECT day, MAX(Num_Mentions) AS max_mentions FROM cells GROUP BY day"

BAR_SCALE_SQL = f"""{CELLS_CTE}
SELECT day, country, Num_Mentions, Num_Mentions / MAX(Num_Mentions) OVER (PARTITION BY day) AS bar FROM cells
"""

SORT_COUNTRIES_SQL = f"""{CELLS_CTE}
SELECT day, country, Num_Mentions, AvgTone,
       CAST(row_number() OVER (PARTITION BY day ORDER BY country ASC NULLS LAST) AS INTEGER) AS position
FROM cells
"""

DAILY_SORTED_TONES_SQL = f"""{CELLS_CTE}
SELECT day, list_sort(list(AvgTone) FILTER (WHERE AvgTone IS NOT NULL)) AS tones FROM cells GROUP BY day
"""

FORMAT_DAYS_SQL = f"""{CELLS_CTE}
SELECT DISTINCT day, strftime(day, '%Y%m%d') AS day_key, strftime(day, '%a %b %d %Y') AS heading FROM cells
"""

MENTION_GEOGRAPHY_SQL = f"""{CELLS_CTE}
SELECT day, country, Num_Mentions, Num_Mentions / SUM(Num_Mentions) OVER (PARTITION BY day) AS share
FROM cells WHERE day >= DATE '{DEFAULT_RANGE[0]}' AND day < DATE '{DEFAULT_RANGE[1]}'
"""

DAY_SNAPSHOT_SQL = f"{CELLS_CTE} SELECT day, country, Num_Mentions, AvgTone FROM cells WHERE day = DATE '{DEFAULT_DAY}'"


def tone_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tone_classes(daily_opinions_frame(spark, tables_dir))


def countries_in_tone_class_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TONE_CLASS) -> DataFrame:
    return countries_in_tone_class(daily_opinions_frame(spark, tables_dir), k)


def daily_tone_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_tone_quantiles(daily_opinions_frame(spark, tables_dir))


def daily_max_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_max_mentions(daily_opinions_frame(spark, tables_dir))


def bar_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_scale(daily_opinions_frame(spark, tables_dir))


def tone_class_legend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tone_class_legend(daily_opinions_frame(spark, tables_dir))


def sort_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_countries(daily_opinions_frame(spark, tables_dir))


def daily_sorted_tones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sorted_tones(daily_opinions_frame(spark, tables_dir))


def cell_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_labels(daily_opinions_frame(spark, tables_dir))


def format_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_days(daily_opinions_frame(spark, tables_dir))


def _day_number(day: str) -> int:
    return int(str(day).replace("-", ""))


def mention_geography_job(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]) -> DataFrame:
    return mention_geography(daily_opinions_frame(spark, tables_dir, _day_number(start), _day_number(end)), start, end)


def day_snapshot_job(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return day_snapshot(daily_opinions_frame(spark, tables_dir, _day_number(day), _day_number(day) + 1), day)
