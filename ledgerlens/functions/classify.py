"""Trade classification rules: holding-time type and P&L outcome."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_
from .timeparse import MICROS_PER_HOUR

SCALP_MAX_HOURS = 1
INTRADAY_MAX_HOURS = 24
WIN_THRESHOLD = Decimal("0.005")  # a Win earns at least this fraction of the balance


def trade_type(duration_micros: Column | str, scalp_max_hours: float = SCALP_MAX_HOURS,
               intraday_max_hours: float = INTRADAY_MAX_HOURS, null_type: str | None = "Swing") -> Column:
    """'Scalp' up to the first bound (negative included), 'Intra-Day' up to the second, else 'Swing'.

    Bounds are inclusive and apply to the unrounded duration.  A null
    duration gives `null_type`.
    """
    d = col_(duration_micros)
    scalp = int(scalp_max_hours * MICROS_PER_HOUR)
    intraday = int(intraday_max_hours * MICROS_PER_HOUR)
    out = F.when(d <= scalp, "Scalp").when(d <= intraday, "Intra-Day")
    return out.when(d.isNotNull(), "Swing").otherwise(F.lit(null_type))


def trade_type_hours(hours: Column | str, scalp_max_hours: float = SCALP_MAX_HOURS,
                     intraday_max_hours: float = INTRADAY_MAX_HOURS) -> Column:
    """The same bounds on a duration in (double) hours; null stays null."""
    h = col_(hours)
    return (F.when(h <= scalp_max_hours, "Scalp").when(h <= intraday_max_hours, "Intra-Day")
            .when(h.isNotNull(), "Swing"))


def trade_outcome(net_pnl: Column | str, balance: Column | str, threshold=WIN_THRESHOLD) -> Column:
    """'Win' when P&L >= balance * threshold, else 'Breakeven' when P&L > 0, else 'Loss'.

    A comparison with a null is false, so null or zero P&L is a 'Loss'.
    """
    pnl, bal = col_(net_pnl), col_(balance)
    lit = F.lit(threshold)
    win = F.coalesce(pnl >= bal * lit, F.lit(False))
    positive = F.coalesce(pnl > 0, F.lit(False))
    return F.when(win, "Win").when(positive, "Breakeven").otherwise("Loss")
