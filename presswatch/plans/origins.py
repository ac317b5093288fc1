"""When the origin of mentions shifts: days on which the mix of publisher countries
changes more than chance explains.

Each day's coming week is compared with the week before it.  Daily cells are copied to
the weeks they belong to, so the work follows the number of cells, not of mentions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswatch import session
from presswatch.plans.opinions import CELLS_CTE, daily_opinions_frame

WEEK = 7
THRESHOLD = 5.0

ORIGIN_SHIFTS_SQL = f"""
{CELLS_CTE}, c AS (SELECT * FROM cells WHERE day IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day) + 7, max(day) - 6, INTERVAL 1 DAY))::DATE AS day FROM c),
w AS (
  SELECT days.day, country, COALESCE(SUM(Num_Mentions) FILTER (c.day < days.day), 0) AS a, COALESCE(SUM(Num_Mentions) FILTER (c.day >= days.day), 0) AS b
  FROM days JOIN c ON c.day BETWEEN days.day - 7 AND days.day + 6 GROUP BY ALL
), t AS (SELECT day, SUM(a) AS sa, SUM(b) AS sb, COUNT(*) AS k FROM w GROUP BY 1 HAVING SUM(a) > 0 AND SUM(b) > 0
), s AS (
  SELECT day, SUM(abs(a / sa - b / sb)) / 2 AS distance,
         CASE WHEN k = 1 THEN 0.0 ELSE round((SUM(pow(a - (a + b) * sa / (sa + sb), 2) / ((a + b) * sa / (sa + sb)) + pow(b - (a + b) * sb / (sa + sb), 2) / ((a + b) * sb / (sa + sb))) - (k - 1)) / sqrt(2 * (k - 1)), 6) END AS score
  FROM w JOIN t USING (day) GROUP BY day, k
)
SELECT day, distance, score, score >= 5 AND NOT EXISTS (
  SELECT 1 FROM s o WHERE abs(date_diff('day', o.day, s.day)) <= 6 AND (o.score > s.score OR (o.score = s.score AND o.day < s.day)))
FROM s
"""


def origin_shifts(cells: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``day, distance, score, shift`` for each day with a full week of the feed before
    it and from it on, if both weeks have mentions.

    ``distance`` is the share of mentions that would have to change country.  ``score``
    tells by how many standard deviations the chi-squared statistic of both weeks'
    counts exceeds what chance gives.  A ``shift`` has at least ``threshold`` and the
    highest score within six days, the first of equal ones.  ``cells``: daily opinions;
    a NULL country is one too, and cells without a day are left out.
    """
    cells = session.stored(cells.where("day IS NOT NULL").select("day", "country", F.col("Num_Mentions").alias("n")), "origin-cells")
    first, last = cells.agg(F.min("day"), F.max("day")).first()
    span = (first + dt.timedelta(WEEK), last - dt.timedelta(WEEK - 1)) if first else (None, None)

    # A cell is in the coming week of its own day and the six before, then in the week before of seven more.
    move = F.explode(F.sequence(F.lit(1 - WEEK), F.lit(WEEK))).alias("move")
    weeks = cells.select("*", move).select(F.date_add("day", F.col("move")).alias("day"), "country", "n", (F.col("move") > 0).alias("past"))
    weeks = weeks.where(F.col("day").between(*map(F.lit, span))).groupBy("day", "country")
    counts = weeks.agg(F.sum(F.when(F.col("past"), F.col("n")).otherwise(0)).alias("a"), F.sum(F.when(F.col("past"), 0).otherwise(F.col("n"))).alias("b"))
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    of_day = Window.partitionBy("day")  # a row for each country
    counts = counts.select("day", a.alias("a"), b.alias("b"), F.sum(a).over(of_day).alias("sa"), F.sum(b).over(of_day).alias("sb")).where("sa > 0 AND sb > 0")
    squares = F.expr("pow(a * sb - b * sa, 2) / (sa * sb * (a + b))")
    scored = counts.groupBy("day").agg((F.sum(F.expr("abs(a / sa - b / sb)")) / 2).alias("distance"), F.sum(squares).alias("chi"), (F.count(F.lit(1)) - 1).alias("free"))
    score = F.when(F.col("free") == 0, 0.0).otherwise(F.round((F.col("chi") - F.col("free")) / F.sqrt(2 * F.greatest("free", F.lit(1))), 6))
    scored = scored.select("day", "distance", score.alias("score"))

    in_order = Window.orderBy(F.unix_date("day"))  # one row a day
    before, after = (F.max("score").over(in_order.rangeBetween(*r)) for r in ((1 - WEEK, -1), (1, WEEK - 1)))
    highest = (F.col("score") > F.coalesce(before, F.lit(float("-inf")))) & (F.col("score") >= F.coalesce(after, F.lit(float("-inf"))))
    return scored.withColumn("shift", (F.col("score") >= threshold) & highest)


def origin_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return origin_shifts(daily_opinions_frame(spark, tables_dir))
