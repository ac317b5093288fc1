"""Country code expressions.

Publisher countries are stored as FIPS 10-4 codes; the map speaks ISO 3166.
Recoding joins with the ``country_codes`` table (see ``operators.countries``);
this module holds the per-value clean-up applied first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_ALPHA3 = "XXX"
UNKNOWN_ALPHA2 = "XX"


def letters_only(col: Column | str) -> Column:
    """Remove every character that is not a letter, keeping case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^\p{L}]", "")
