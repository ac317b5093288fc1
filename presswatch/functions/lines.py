"""Splitting and typing of the feed's tab-separated lines.

The feed has no quoting: a field starting with ``"`` is ordinary text.  Empty,
missing and unparsable fields all become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType


def split_fields(line: Column | str) -> Column:
    """Split on tab only, keeping trailing empty fields."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, "\t", -1)


def field_at(fields: Column, i: int) -> Column:
    """Zero-based field ``i``; NULL when the line is shorter or the field is empty."""
    v = F.get(fields, i)
    return F.when(v != "", v)


def typed_field(fields: Column, i: int, dtype: DataType) -> Column:
    """Field ``i`` cast to ``dtype``; text that does not parse gives NULL."""
    v = field_at(fields, i)
    if isinstance(dtype, StringType):
        return v
    if isinstance(dtype, (LongType, IntegerType)):
        # Integers must be written as integers: "12.5" is not an id.
        return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast(dtype))
    if isinstance(dtype, DoubleType):
        return v.try_cast(dtype)
    return v.try_cast(dtype)
