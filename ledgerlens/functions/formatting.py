"""Display strings for KPI cards.

Values are first rounded half away from zero to two places; only then are
they formatted, since `format_number` alone would round half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_


def _two_places(value: Column) -> Column:
    return F.format_number(F.round(value, 2), 2)


def currency(value: Column | str, symbol: str = "$") -> Column:
    """'$1,234.50' or '-$906.63'."""
    v = F.round(col_(value), 2)
    sign = F.when(v < 0, "-").otherwise("")
    return F.when(v.isNotNull(), F.concat(sign, F.lit(symbol), F.format_number(F.abs(v), 2)))


def percent(fraction: Column | str) -> Column:
    """A fraction as a percentage: 0.375 -> '37.50%'."""
    v = F.round(col_(fraction), 4) * 100
    return F.when(v.isNotNull(), F.concat(_two_places(v), F.lit("%")))


def r_multiple(value: Column | str) -> Column:
    v = col_(value)
    return F.when(v.isNotNull(), F.concat(_two_places(v), F.lit("R")))


def plain(value: Column | str) -> Column:
    v = col_(value)
    return F.when(v.isNotNull(), _two_places(v))
