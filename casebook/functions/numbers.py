"""Numeric parsing of dirty strings that never raises, regardless of the session's ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts 'NaN', '1d' and hexadecimal floats, and is slow on malformed input, so
# only strings that match this pattern are cast.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DIGITS_PATTERN = r"\A[0-9]{1,18}\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def _as_double(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text).cast("double")


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, point, exponent and padding; else null."""
    return finite_or_null(_as_double(text))


def truncated(number: Column) -> Column:
    """Truncate a double to a BIGINT; null if it is NaN or overflows 64 bits."""
    # The cast clamps 2**63 to the maximum BIGINT. Adding and subtracting 1 turns that into null.
    return F.try_add(number.try_cast("bigint"), F.lit(1)) - 1


def lenient_decimal(text: Column, fill: float = 0.0) -> Column:
    """Like :func:`parse_decimal`, but return ``fill`` for unparseable values."""
    return F.coalesce(parse_decimal(text), F.lit(fill))


def lenient_integer(text: Column, fill: int = 0) -> Column:
    """Parse a decimal and truncate toward zero; ``fill`` if unparseable or it overflows 64 bits."""
    return F.coalesce(truncated(_as_double(text)), F.lit(fill))


def parse_digits(text: Column) -> Column:
    """Strictly parse a key or flag of 1 to 18 ASCII digits; null for anything else."""
    return F.when(text.rlike(_DIGITS_PATTERN), text).cast("bigint")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)
