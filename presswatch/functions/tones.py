"""Tone expressions: truncation and the map's five tone classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The map's fixed class edges: five classes between -10 and 10, cut at -6, 0, 2 and 7.
FIXED_TONE_EDGES: tuple[int, ...] = (-10, -6, 0, 2, 7, 10)


def truncate_tone(col: Column | str) -> Column:
    """Truncate toward zero to a whole number, kept as a double (-3.7 gives -3.0)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(c < 0, F.ceil(c)).otherwise(F.floor(c)).cast("double")
    )


def tone_class(col: Column | str, edges: Sequence[float] = FIXED_TONE_EDGES) -> Column:
    """Class 0..len(edges)-2 of a tone; a value on an inner cut goes up, NULL stays NULL.

    Only the inner cuts matter: values beyond the outer edges fall in the end classes.
    """
    c = F.col(col) if isinstance(col, str) else col
    inner = list(edges)[1:-1]
    expr = F.lit(len(inner))
    for k in range(len(inner) - 1, -1, -1):
        expr = F.when(c < F.lit(inner[k]), F.lit(k)).otherwise(expr)
    return F.when(c.isNotNull(), expr).cast("int")
