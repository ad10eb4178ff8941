"""Numeric parsing, and rounding for prices and percentages."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number such as ``" -12.5"`` or ``"1e3"``. Any other input returns null.

    The regex rejects values that a plain cast would accept, such as ``"3d"``, ``"NaN"`` and ``"inf"``. It is
    also much cheaper than ``try_cast``, which throws and catches an exception for every malformed value.
    """
    return _overflow_to_null(F.when(text.rlike(DECIMAL_PATTERN), text).cast("double"))


def parse_amount(text: Column) -> Column:
    """Read a whole amount from free text by keeping its digits: ``"€ 525.000 k.k."`` gives 525000."""
    return _overflow_to_null(
        F.nullif(F.regexp_replace(text, "[^0-9]+", ""), F.lit("")).cast("double")
    )


def round_to_cents(amount: Column) -> Column:
    """Round half to even to two decimal places, using floating-point arithmetic."""
    return F.rint(amount * 100) / 100


def convert_currency(amount: Column, rate: float) -> Column:
    """Convert an amount at a fixed exchange rate, rounded to cents."""
    return round_to_cents(amount * rate)


def unit_price(price: Column, area: Column) -> Column:
    """Return the price per square meter rounded to cents, or null if the area is zero."""
    return round_to_cents(F.try_divide(price, area))


def round_mean(mean: Column) -> Column:
    """Round a mean half up to two decimal places.

    The mean of cent amounts often ends in exactly half a cent. Rounding off the floating-point summation
    error first ensures that these ties round up regardless of row order.
    """
    return F.round(F.round(mean, 7), 2)


def exact_percent(part: Column, whole: Column) -> Column:
    """Return count ``part`` as a percentage of ``whole``, as a two-place decimal rounded half to even; 0/0 is 0."""
    divisor = F.greatest(whole, F.lit(1))
    scaled_part = part.cast("decimal(19,0)") * 10_000
    remainder = scaled_part % divisor
    # Rounding only depends on how the remainder compares to half the divisor, which avoids inexact division.
    fraction = ((2 + F.signum(2 * remainder - divisor)) / 4).cast("decimal(2,2)")
    return F.bround(((scaled_part - remainder) / divisor + fraction) / 100, 2)


def _overflow_to_null(parsed: Column) -> Column:
    """Replace infinite values with null. Unlike :func:`finite`, this assumes no NaN and avoids parsing twice."""
    return F.nullif(F.nullif(parsed, F.lit(math.inf)), F.lit(-math.inf))
