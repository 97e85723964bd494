"""Column functions for trimming text and mapping labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the separators U+001C to U+001F, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITESPACE))


def map_labels(
    label: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Map labels case-sensitively. Unmapped and null labels become ``default``, or are unchanged if it is None."""
    fallback = label if default is None else F.lit(default)
    if not mapping:
        return fallback
    label_map = F.create_map(
        *(F.lit(text) for pair in mapping.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(label_map, label), fallback)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in the given order, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
