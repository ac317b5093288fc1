"""Texts shown to map readers: tooltips and count labels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _shortest_decimal_udf():
    # Built inside a function so Spark ships it by value: executors need only numpy and pandas.
    def shortest(values: pd.Series) -> pd.Series:
        out = [
            None if v is None or pd.isna(v) else np.format_float_positional(v, unique=True, trim="-")
            for v in values
        ]
        return pd.Series(out, dtype=object)

    return pandas_udf(shortest, "string")


def shortest_decimal(col: Column | str) -> Column:
    """The shortest decimal text that reads back to the same double, without exponent
    and without a trailing ``.0`` (``-0.4612``, ``7``).

    Java's ``Double.toString`` switches to exponent form and, before JDK 19, is
    not always shortest, so this one expression runs as an Arrow-batched pandas
    UDF.  It is applied to aggregated cells only.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _shortest_decimal_udf()(c)


def country_label(country: Column | str, tone: Column | str) -> Column:
    """``<country>, <tone>`` or ``<country>, N/A`` for a missing tone."""
    c = F.col(country) if isinstance(country, str) else country
    t = F.col(tone) if isinstance(tone, str) else tone
    return F.concat(c, F.lit(", "), F.coalesce(shortest_decimal(t), F.lit("N/A")))


def count_label(col: Column | str) -> Column:
    """A count with comma thousands separators and no decimals (``32,445``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 0)
