"""Page texts without the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.shared import column, stored

MAX_RATIO = 0.2  # of a site's pages that may hold a line
MIN_PAGES = 5  # of a site whose lines are judged

LARGE_SITES = 1000  # a site with more than one in so many of all pages is large: there can't be more of them

HIDDEN = r"(?is)<!--.*?-->|<(script|style|head|template)\b.*?</\1\s*>"
BREAKS = r"(?i)</?(p|div|br|li|ul|ol|h[1-6]|tr|td|th|table|article|section|nav|header|footer|main|aside|title|body|html|form|blockquote|pre|hr|dl|dt|dd)\b[^>]*>"
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}  # &amp; last, so that it is read once


def visible_lines(html: Column) -> Column:
    """The lines of text that a page shows, trimmed; none is empty."""
    text = F.regexp_replace(html, HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, r"\s+", " "), BREAKS, "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.filter(F.transform(F.split(text, "\n"), F.trim), lambda line: line != "")


def drop_site_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Each page's text without its site's boilerplate.

    A site is a host name in lower case.  A line is boilerplate if more than
    ``max_ratio`` of the site's pages hold it; sites of fewer than ``min_pages``
    pages keep all lines.  Returns ``key``, ``host``, ``host_pages``, ``n_lines``,
    ``n_dropped`` and ``text`` (the lines left, in order).

    Pages without a host keep all lines.  A NULL page has no lines and an empty
    text.  Repeated rows are pages of their own.  Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(column(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    lines = F.coalesce(visible_lines(column(html)), F.array().cast("array<string>"))
    rows = stored(pages.select(column(key).alias("key"), F.when(host != "", host).alias("host"), lines.alias("lines")), "page-lines")

    sites = rows.where("host IS NOT NULL").groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    # Counted before the shuffle, so a line on every page of a large site is a few rows.
    holders = rows.where("host IS NOT NULL").select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line")).groupBy("host", "line").count()
    # A site has at most (lines a page) / max_ratio such lines.
    common = holders.join(sites, "host").where((F.col("host_pages") >= min_pages) & (F.col("count") > max_ratio * F.col("host_pages"))).groupBy("host").agg(F.collect_list("line").alias("common"))
    known = stored(sites.join(common, "host", "left"), "site-lines")
    # Pages of large sites, or of none, aren't shuffled: they would meet in one task.
    large = F.broadcast(known.where(F.col("host_pages") * LARGE_SITES > rows.count()))
    of_small = rows.where("host IS NOT NULL").join(large.select("host"), "host", "left_anti").join(known, "host")
    judged = of_small.unionByName(rows.join(large, "host")).unionByName(rows.where("host IS NULL"), allowMissingColumns=True)
    left = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("common", F.xxhash64(line)), F.lit(False)))
    return judged.withColumn("left", left).select(
        F.col("key").alias(key),
        "host",
        "host_pages",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("left")).alias("n_dropped"),
        F.array_join("left", "\n").alias("text"),
    )


def drop_site_lines_job(spark, tables_dir: str) -> DataFrame:
    """All web pages' texts without their sites' boilerplate."""
    return drop_site_lines(spark.read.parquet(f"{tables_dir}/pages.parquet"))
