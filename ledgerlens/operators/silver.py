"""Silver: one cleaned, parsed and classified trade per good ledger row.

Each step is a narrow projection, so the whole refinement is one
whole-stage-codegen pass over the ledger with no shuffle.  Times are parsed
once in their own projection and every derived column reads the parsed
values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.calendar import date_parts
from ..functions.classify import trade_outcome, trade_type
from ..functions.timeparse import MICROS_PER_HOUR, elapsed_micros, utc_date
from .ingest import with_row_check


def parse_trade_times(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose time texts can be read, with opening_time and closing_time in UTC.

    Rows with a bad text are left out (they are quarantined); each text is
    split once and the check reuses the parsed values.
    """
    checked = with_row_check(ledger, numeric=False, keep_times=True)
    return checked.where(F.col("reason").isNull()).drop("reason")


def trade_date_parts(trades: DataFrame) -> DataFrame:
    """Add trade_date (UTC date of the opening time) and its calendar attributes."""
    dated = trades.withColumn("trade_date", utc_date("opening_time"))
    return dated.withColumns(date_parts("trade_date"))


def classify_trades(trades: DataFrame) -> DataFrame:
    """Add the rounded duration in hours, the holding-time type and the outcome."""
    micros = elapsed_micros("opening_time", "closing_time")
    with_micros = trades.withColumn("_micros", micros)
    hours = F.round(F.col("_micros").cast("decimal(20,0)") / F.lit(MICROS_PER_HOUR), 4)
    return with_micros.withColumns({
        "trade_duration_hours": hours.cast(schemas.HOURS),
        "trade_type": trade_type("_micros"),
        "trade_outcome": trade_outcome("net_pnl", "balance"),
    }).drop("_micros")


def price_movement() -> dict[str, Column]:
    """The signed and the absolute move from the entry to the closing price."""
    delta = (F.col("closing_price") - F.col("entry_price")).cast(schemas.PRICE_DIFF)
    return {"price_delta": delta, "price_move": F.abs(delta)}


def silver_trades(ledger: DataFrame) -> DataFrame:
    """Refine every good ledger row into one silver trade (34 columns plus account_id)."""
    parsed = parse_trade_times(ledger).withColumns({
        "direction": F.trim(F.col("opening_direction")),
        "closing_direction": F.trim(F.col("closing_direction")),
    })
    refined = classify_trades(trade_date_parts(parsed)).withColumns(price_movement())
    return refined.select(*schemas.SILVER_COLUMNS)
