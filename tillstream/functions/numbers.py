"""Strict numeric parsing that rejects values Spark's casts accept, such as ``' 3'``, ``'1d'`` and ``'nan'``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    when,
)

from tillstream.functions.arrays import bind

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"

# Covers the range of a double while preventing a short input from expanding into a huge string.
MAX_EXPONENT = 400


def parse_strict_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as BIGINT; return null if invalid or outside the signed 32-bit range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int").cast("bigint"))


def parse_padded_int(text: Column) -> Column:
    """Parse an integer like :func:`parse_strict_int`, allowing surrounding whitespace."""
    return parse_strict_int(btrim(text, lit(" \t\r\n")))


def parse_finite_double(text: Column) -> Column:
    """Parse a double with an optional sign, decimal point and exponent; return null if invalid or not finite."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def plain_decimal(text: Column) -> Column:
    """Format a decimal string without an exponent, plus sign or leading zeros; return null if invalid.

    The decimal point is shifted with string operations, so no precision is lost however long the number is.
    """
    integer_part, fraction = (
        regexp_extract(text, DECIMAL_PATTERN, group) for group in (1, 2)
    )
    exponent = regexp_replace(
        regexp_extract(text, DECIMAL_PATTERN, 3), r"\A\z", "0"
    ).try_cast("int")

    def shift_decimal_point(shift: Column) -> Column:
        zero = lit("0")
        digits = concat(
            zero,
            repeat(zero, -shift),
            integer_part,
            fraction,
            repeat(zero, shift - length(fraction)),
        )
        point_pos = length(integer_part) + greatest(shift, lit(0)) + 2
        unsigned = regexp_replace(
            overlay(digits, lit("."), point_pos, 0), r"\A0+(?=[0-9])|\.\z", ""
        )
        sign = when(text.startswith("-"), "-").otherwise("")
        return when(shift.between(-MAX_EXPONENT, MAX_EXPONENT), concat(sign, unsigned))

    return when(text.rlike(DECIMAL_PATTERN), bind(exponent, shift_decimal_point))
