"""Conversions from source column types to warehouse types.

Source types vary by feed: an id may arrive as an integer, as a double because a value was missing, or as a string.
Each conversion therefore takes both the column and its current data type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    StringType,
)

from touchline.functions.columns import null_to_zero
from touchline.functions.parsing import parse_day, parse_decimal, parse_double
from touchline.functions.text import strip

Conversion = Callable[[Column, DataType], Column]


def as_is(value: Column, data_type: DataType) -> Column:
    """Keep the source type, replacing NaN with null so that missing values have a single representation."""
    return (
        F.when(~F.isnan(value), value)
        if isinstance(data_type, FloatType | DoubleType)
        else value
    )


def as_id(value: Column, data_type: DataType) -> Column:
    """Cast a key to string, formatting whole numbers without a fraction or exponent so that 631.0 matches 631."""
    if not isinstance(data_type, FractionalType):
        return value.cast("string")
    number = as_is(value, data_type)
    integer = number.try_cast("bigint")
    return F.when(integer == number, integer.cast("string")).otherwise(
        number.cast("string")
    )


def as_day(value: Column, data_type: DataType) -> Column:
    """Convert to a date, returning null if the value does not start with a valid ISO date."""
    return value if isinstance(data_type, DateType) else parse_day(value.cast("string"))


def make_date_conversion(date_format: str) -> Conversion:
    """Create a conversion that parses dates in a custom format, such as ``dd/MM/yyyy``."""
    return lambda value, _data_type: F.try_to_date(
        strip(value.cast("string")), date_format
    )


def as_number(value: Column, data_type: DataType) -> Column:
    """Convert to a double, returning null for non-numeric values."""
    if isinstance(data_type, StringType):
        return parse_double(value)
    return as_is(value, data_type).cast("double")


def as_count(value: Column, data_type: DataType) -> Column:
    """Convert to a bigint, truncating toward zero. Missing or non-numeric values become 0; negatives are kept."""
    number = (
        parse_decimal(value)
        if isinstance(data_type, StringType)
        else as_is(value, data_type)
    )
    return null_to_zero(number.try_cast("bigint"))
