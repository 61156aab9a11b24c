"""Recovery of trades whose time texts a spreadsheet turned year-first.

Such a text names the same instant in another order, so it is turned back into the broker's own form.  After that
every rule of the load and of the silver table applies as it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ingest import PARSED_TIMES, number_appended, plan_load, with_row_check

YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9:]+(?:\.[0-9]+)?)$"


def day_first(text: str) -> Column:
    """A year-first time text in the broker's day-first form; any other text as it is."""
    return F.regexp_replace(text, YEAR_FIRST, "$3/$2/$1 $4")


def with_day_first_times(rows: DataFrame) -> DataFrame:
    """Rows with both time texts in the broker's form where they were year-first."""
    return rows.withColumns({text: day_first(text) for text in PARSED_TIMES.values()})


def recoverable(rows: DataFrame, numeric: bool) -> DataFrame:
    """The rows that only a year-first time text keeps from being trades, with their texts turned back."""
    bad = with_row_check(rows, numeric).where(F.col("reason").isin(*PARSED_TIMES)).drop("reason")
    return with_row_check(with_day_first_times(bad), numeric).where(F.col("reason").isNull()).drop("reason")


def recovered_exports(files: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Recoverable landed rows that a second load after `ledger` appends, numbered from its largest id on.

    They are few and read several times, so they are written once.  Of the ledger, only their orders are grouped.
    """
    found = materialize(recoverable(rows, numeric=True), "recoverable")
    known = ledger.join(found.select("order_id").distinct(), "order_id", "left_semi")
    return number_appended(plan_load(files, found, known), found, ledger)
