"""Rounding and means that give the same digits on every engine.

Two rounding rules matter for shelf prices:

* ``round_exact`` rounds the exact binary value of a double, ties to even.
  That is how pack totals and prices per litre are rounded when a card is
  enriched.  Spark's ``round``/``bround`` round the shortest decimal text of
  the double instead and disagree on values such as 2.675 (really
  2.67499999...).  ``format_number`` formats the exact value with HALF_EVEN,
  so its text, without grouping commas, is the exact rounding.
* ``round_ratio_half_away`` rounds an exact rational ``num / den`` half away
  from zero, using integer arithmetic only.  The spread figures are
  rational numbers of integer cents, so this is exact where a double mean
  followed by ``round`` is not.

Prices and prices per litre carry two decimals, so a mean is computed from
integer cents (``cents``), which keeps sums independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def round_exact(col: Column, places: int) -> Column:
    """Round the exact value of a double to ``places`` decimals, ties to even."""
    return F.regexp_replace(F.format_number(col, places), ",", "").try_cast("double")


def cents(col: Column) -> Column:
    """A two-decimal amount as a whole number of hundredths (bigint)."""
    return F.round(col * 100).cast("bigint")


# Places to which ``exact_units`` takes an amount.
UNIT_PLACES = 12


def exact_units(col: Column) -> Column:
    """An amount as a whole number of 10**-12, from its shortest decimal text; sums of it are exact."""
    return (col.cast(f"decimal(22,{UNIT_PLACES})") * F.lit(10 ** UNIT_PLACES).cast("decimal(13,0)")).cast(WIDE)


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor of ``num / den`` for integer-valued decimals and ``den > 0``."""
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    return ((n - F.pmod(n, d)) / d).cast(WIDE)


def round_ratio_half_away(num: Column, den: Column) -> Column:
    """Nearest integer to ``num / den`` (exact integers, ``den > 0``), halves away from zero.

    NULL when ``den`` is NULL or not positive.
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    mag = floor_div(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -mag).otherwise(mag))


def mean_from_cents(cents_sum: Column, count: Column) -> Column:
    """Mean amount (double) from a sum of cents and a count; NULL for no values."""
    return F.when(count > 0, cents_sum.cast("double") / count.cast("double") / 100.0)
