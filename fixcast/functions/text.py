"""String parsing and formatting: CSV fields, integers, address lists and percentages."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    call_function,
    concat,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line into an array of unquoted fields, or return null if its quoting is invalid.

    Spark's built-in CSV parser would silently repair invalid quoting and read empty fields as null.
    """

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),")), unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(line.rlike(_RECORD), fields)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint, or return null if invalid."""
    return when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("bigint"))


def split_comma_separated(text: Column) -> Column:
    """Split on commas, trim each entry and drop empty entries."""
    return array_remove(transform(split(text, ","), lambda entry: trim(entry)), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result is locale-independent."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage such as ``"75.0000%"``, using integer arithmetic to round half to even."""
    scaled = numerator.cast("decimal(20,0)") * 1_000_000
    quotient = call_function("div", scaled, denominator)
    midpoint_diff = scaled % denominator * 2 - denominator
    rounded = quotient + (
        (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
    ).cast("bigint")
    return format_string(
        "%d.%04d%%", call_function("div", rounded, lit(10_000)), rounded % 10_000
    )
