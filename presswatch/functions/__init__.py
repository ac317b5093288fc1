"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

All of them are built-in Spark expressions that stay inside whole-stage code
generation, except ``shortest_decimal`` (a vectorised pandas UDF used only on
aggregated cells).
"""

from presswatch.functions.countries import letters_only
from presswatch.functions.dates import (
    day_heading,
    day_key,
    day_of_int,
    day_of_text,
    instant_of,
    mention_day,
)
from presswatch.functions.lines import field_at, split_fields, typed_field
from presswatch.functions.text import count_label, country_label, shortest_decimal
from presswatch.functions.tones import FIXED_TONE_EDGES, tone_class, truncate_tone

__all__ = [
    "FIXED_TONE_EDGES",
    "count_label",
    "country_label",
    "day_heading",
    "day_key",
    "day_of_int",
    "day_of_text",
    "field_at",
    "instant_of",
    "letters_only",
    "mention_day",
    "shortest_decimal",
    "split_fields",
    "tone_class",
    "truncate_tone",
    "typed_field",
]
