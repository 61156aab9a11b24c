"""Positions that an account holds open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timeparse import MICROS_PER_DAY
from .ordering import running_totals

#: At one instant positions close first, then others open, then those that are open at this instant alone close.
_CLOSES, _OPENS, _ENDS_AT_ONCE, _STEPS = 0, 1, 2, 3


def open_exposure(silver: DataFrame) -> DataFrame:
    """The most positions, and the most dollar volume, that each account held open at once, per day with new trades.

    A trade is open from its opening up to, not including, its closing; without a later closing it is open at
    the instant of its opening alone.  Only instants at which the account opens a trade can be a peak.

    Openings and closings are one running sum in the order of account and time.  Every position closes, so the sum
    is back at zero where the next account begins: it needs no window per account, and an account with very
    many trades is split over tasks like any other rows.
    """
    opened, closed = F.unix_micros("opening_time") * _STEPS, F.unix_micros("closing_time") * _STEPS
    volume = F.coalesce("closing_volume_usd", F.lit(0)).cast(schemas.MONEY)
    event = lambda at, n, usd: F.struct(at.alias("at"), F.lit(n).alias("n"), usd.alias("usd"))
    end = F.when(closed > opened, closed + _CLOSES).otherwise(opened + _ENDS_AT_ONCE)
    changes = (silver.select("account_id", F.explode(F.array(event(opened + _OPENS, 1, volume), event(end, -1, -volume))).alias("e"))
               .groupBy("account_id", "e.at").agg(F.sum("e.n").alias("n"), F.sum("e.usd").alias("usd")))
    held = running_totals(changes, ["account_id", "at"], {"open_trades": F.col("n"), "open_usd": F.col("usd")})
    per_day = _STEPS * MICROS_PER_DAY
    day = F.date_from_unix_date(F.expr(f"(at - pmod(at, {per_day})) div {per_day}").cast("int"))
    return (held.where(F.pmod("at", F.lit(_STEPS)) == _OPENS).groupBy("account_id", day.alias("trade_date"))
            .agg(F.max("open_trades").cast("bigint").alias("peak_open_trades"),
                 F.max("open_usd").cast(schemas.MONEY).alias("peak_volume_usd")))
