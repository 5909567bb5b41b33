"""Numeric expressions: half-even rounding, exact cent sums and currency text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact type for money: two decimals, wide enough that sums of any realistic fact never overflow.
MONEY = T.DecimalType(38, 2)


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` places, ties to even, scaling in binary floating point.

    ``x * 10**digits`` is rounded to the nearest integer (ties to even) and divided back,
    so 0.125 gives 0.12, 0.545 gives 0.55 and 1.015 gives 1.01.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def exact_cents(c: Column) -> Column:
    """A double already rounded to cents, as an exact decimal; sums of it do not drift."""
    return c.cast(MONEY)


def currency_text(c: Column) -> Column:
    """'$' then the amount with comma thousands separators and two decimals ('$-1,234.50')."""
    return F.concat(F.lit("$"), F.format_number(c, 2))
