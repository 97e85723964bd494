"""Lenient text parsers: malformed values become null instead of failing the job, regardless of ANSI mode.

Every parser validates with a regex first, because Spark's casts are too permissive for source data (``1d`` as a
number, ``2026`` as a date) and are slow to reject invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in CSV sources.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")
# Decimal type that is exact over the full 64-bit range and allows a fractional part.
EXACT_DECIMAL_TYPE = "decimal(38,19)"

_PADDING = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL = rf"{_MANTISSA}(?:[eE][+-]?\d++)?"
# Candidate types for type inference, narrowest first, with the regex their values must match.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d{1,18}",
    "double": _DECIMAL,
    "boolean": "(?i:true|false)",
}


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def null_if_missing(
    text: Column, missing_words: tuple[str, ...] = NULL_MARKERS
) -> Column:
    """Replace values that exactly match a null marker with null."""
    return F.when(~text.isin(*missing_words), text)


def parse_day(text: Column | str) -> Column:
    """Parse a valid leading ``yyyy-MM-dd`` date, ignoring whitespace padding and any time component."""
    return F.try_to_date(
        F.regexp_extract(text, rf"^{_PADDING}((?!0000)\d{{4}}-\d\d-\d\d)", 1)
    )


def parse_integer(text: Column, max_digits: int = 19) -> Column:
    """Parse an integer, allowing surrounding spaces and the ``.0`` suffix that spreadsheets append."""
    is_integer = text.rlike(rf"^ *+[+-]?\d{{1,{max_digits}}}(?:\.0)? *+\z")
    return F.when(is_integer, F.substring_index(text, ".", 1).try_cast("bigint"))


def parse_double(text: Column | str) -> Column:
    """Parse a decimal literal with optional sign, fraction and exponent as a double."""
    return _extract_or_null(text, rf"^{_PADDING}({_DECIMAL}){_PADDING}\z").try_cast(
        "double"
    )


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal literal exactly over the full 64-bit range, where a double would lose precision."""
    pattern = rf"^{_PADDING}({_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})?){_PADDING}\z"
    return _extract_or_null(text, pattern).try_cast(EXACT_DECIMAL_TYPE)


def parse_whole(text: Column) -> Column:
    """Parse an integer in any notation (``631``, ``631.00``, ``6.31e2``), trying the cheaper plain form first."""
    number = parse_decimal(text)
    return F.coalesce(
        parse_integer(text), F.when(number % 1 == 0, number.try_cast("bigint"))
    )


def parse_numeric_id(text: Column) -> Column:
    """Normalise an integer in any notation to a plain decimal string."""
    return parse_whole(text).cast("string")


def parse_as(
    text: Column, data_type: str, missing_words: tuple[str, ...] = NULL_MARKERS
) -> Column:
    """Parse a CSV field as the named Spark type. The numeric and date parsers already reject null markers."""
    parsers = {
        "bigint": parse_whole,
        EXACT_DECIMAL_TYPE: parse_decimal,
        "double": parse_double,
        "date": parse_day,
    }
    if data_type in parsers:
        return parsers[data_type](text)
    return null_if_missing(text, missing_words).try_cast(data_type)


def narrowest_type(text: Column) -> Column:
    """Aggregate to the first of empty, bigint, double, boolean and string that fits every non-null value."""
    inferred_type = F.when(F.count(text) == 0, "empty")
    for data_type, pattern in _TYPE_PATTERNS.items():
        inferred_type = inferred_type.when(
            F.bool_and(text.rlike(rf"^ *+(?:{pattern}) *+\z")), data_type
        )
    return inferred_type.otherwise("string")
