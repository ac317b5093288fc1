"""The publisher table: web domain to FIPS country of the publisher.

It arrives as a CSV file with a header.  The domain column's header differs
between producers (``mentionsourcename``, ``Domain``, ``DomainName``), so the
reader takes its name and renames it ``DomainName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def read_media_csv(spark: SparkSession, path: str, key_col: str = "mentionsourcename") -> DataFrame:
    """Read the publisher CSV, all columns as text, the ``key_col`` column named
    ``DomainName``.  Header names matter, positions do not; empty fields are NULL."""
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    if key_col not in df.columns:
        raise ValueError(f"publisher CSV {path} has no column {key_col!r}: {df.columns}")
    return df.withColumnRenamed(key_col, "DomainName").select(
        "DomainName", "FIPSCountryCode", "CountryHumanName"
    )


def write_media_csv(media: DataFrame, path: str, key_col: str = "mentionsourcename") -> None:
    """Write a publisher table as CSV with a header, ``DomainName`` named ``key_col``."""
    (
        media.select(
            media["DomainName"].alias(key_col), "FIPSCountryCode", "CountryHumanName"
        )
        .write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine" and k != "mode"})
        .option("quoteAll", "false")
        .csv(path)
    )
