"""Decimal-safe arithmetic helpers.

Rounding is always half away from zero (`F.round`, never `F.bround`), and a
zero or null denominator yields null instead of an error or infinity.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col_(num), col_(den))


def units(c: Column | str) -> Column:
    """A decimal of up to four places as a whole number of ten-thousandths."""
    return (col_(c).cast("decimal(22,4)") * 10000).cast("decimal(26,0)")


def whole(c: Column | str) -> Column:
    """A count as a decimal, so that products with `units` stay exact."""
    return col_(c).cast("decimal(12,0)")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den of whole decimals, rounded half away from zero without a rounded quotient in between."""
    size = F.abs(den)
    steps = F.call_function("div", F.abs(num) * (2 * 10 ** places) + size, F.nullif(size * 2, F.lit(0).cast("decimal(38,0)")))
    signed = F.when((num < 0) != (den < 0), -steps).otherwise(steps)
    return (signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(22,{places})")


def round_double(c: Column, places: int) -> Column:
    """A computed double rounded half away from zero, once its own error of some 1e-16 is rounded off."""
    return F.round(F.round(c, 12), places)


def fits(c: Column | str, dtype: T.DecimalType) -> Column:
    """True when a non-null number fits `dtype` after rounding to its scale.

    A double is rounded half away from zero on its shortest decimal form by
    the cast itself, so overflow is exactly "non-null in, null out".  The
    exact cast runs only for values within 1% of the limit; anything
    smaller surely fits, which skips the costly decimal conversion for
    nearly every row.
    """
    c = col_(c)
    safe = 0.99 * 10.0 ** (dtype.precision - dtype.scale)
    return F.when(c.isNull() | (F.abs(c) < safe), F.lit(True)).otherwise(c.try_cast(dtype).isNotNull())
