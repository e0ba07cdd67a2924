"""Strict parsers for the fields of delimited lines. Each returns null for invalid input.

Spark's built-in casts are more lenient: they trim integers and accept ``NaN``, ``1d`` or a date
without a time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for each field type.
INTEGER_PATTERN = r"[+-]?[0-9]+"
PRICE_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DECIMAL_LIST_PATTERN = rf" *+{DECIMAL_PATTERN} *+(?:, *+{DECIMAL_PATTERN} *+)*+,*+"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as an integer that fits ``data_type``."""
    return F.when(_is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_price(text: Column) -> Column:
    """Parse digits with an optional sign and fractional part as a double."""
    return F.when(_is_full_match(text, PRICE_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without a time zone."""
    return F.when(
        _is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_decimals(text: Column) -> Column:
    """Parse comma-separated decimals. Allows exponents, surrounding spaces and trailing commas."""
    numbers = F.split(F.rtrim(text, F.lit(",")), ",")
    return F.when(
        _is_full_match(text, DECIMAL_LIST_PATTERN), numbers.try_cast("array<double>")
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` so the optimizer does not inline it into each downstream filter."""
    return F.explode(F.array(expr))
