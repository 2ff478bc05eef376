"""Parsing, rounding, bucketing and formatting numbers."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    concat,
    floor,
    format_number,
    lit,
    replace,
    substring_index,
    when,
)

# Regexes for plain numeric strings. The digit limits guarantee that a match can be cast without overflow.
NUMBER_PATTERNS = {
    "int": r"[+-]?\d{1,9}",
    "bigint": r"[+-]?\d{1,18}",
    "double": r"[+-]?\d{1,18}(?:\.\d+)?",
}


def is_number(text: Column, sql_type: str) -> Column:
    """Check that the entire string is a plain number of ``sql_type``: no spaces, exponents or non-ASCII digits."""
    return text.rlike(rf"\A{NUMBER_PATTERNS[sql_type]}\z")


def parse_number(text: Column, sql_type: str) -> Column:
    """Cast the string to ``sql_type``, or return null if it is not a plain number of that type."""
    return when(is_number(text, sql_type), text.cast(sql_type))


def narrowest_type(text: Column) -> Column:
    """Aggregate to the inferred type: 'bigint' or 'double' if non-null values exist and all match, else 'string'."""
    is_bigint = is_number(text, "bigint")
    is_double = is_number(text, "double")
    return (
        when(bool_and(is_bigint), "bigint")
        .when(bool_and(is_double), "double")
        .otherwise("string")
    )


def parse_amount(text: Column) -> Column:
    """Parse the integer part of a user-entered amount such as ``' 1,250.75'``, or return null if it is invalid."""
    without_commas = replace(text, lit(","))
    is_amount = without_commas.rlike(rf"\A *{NUMBER_PATTERNS['bigint']}(?:\.\d*)? *\z")
    return when(is_amount, substring_index(without_commas, ".", 1).cast("bigint"))


def round_half_up(number: Column | str) -> Column:
    """Round to the nearest integer using HALF_UP rounding."""
    return F.round(number).cast("bigint")


def floor_bucket(number: Column, width: int) -> Column:
    """Return the lower bound of the number's bucket: 27 with width 10 gives 20."""
    return (floor(number / width) * width).cast("int")


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check ``numerator / denominator >= threshold`` for two counts, in exact arithmetic so boundary values pass."""
    ratio = Fraction(str(threshold))
    return (
        numerator.cast("decimal(38, 0)") * ratio.denominator
        >= denominator.cast("decimal(38, 0)") * ratio.numerator
    )


def suffix_label(number: Column, suffix: str) -> Column:
    """Append a suffix to form a label such as ``68%`` or ``20s``. Null input returns null."""
    return concat(number.cast("string"), lit(suffix))


def format_dollars(amount: Column | str) -> Column:
    """Format an amount as whole dollars with thousands separators, such as ``$1,234,567``."""
    return concat(lit("$"), format_number(round_half_up(amount), 0))
