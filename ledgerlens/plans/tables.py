"""The input tables of a landing root and the ledger derived from them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from ..operators import gold, ingest, selection, silver
from ..session import materialize
from ..sources import exports


@dataclass
class Landing:
    """Landed export files and rows, the stored ledger and saved report selections of one root folder."""

    spark: SparkSession
    root: str
    loaded_at: Column | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def files(self) -> DataFrame:
        return self._memo("files", lambda: exports.read_export_files(self.spark, self.root))

    @property
    def rows(self) -> DataFrame:
        return self._memo("rows", lambda: exports.read_export_rows(self.spark, self.root))

    @property
    def stored(self) -> DataFrame:
        """The ledger as stored before this load."""
        return self._memo("stored", lambda: exports.read_legacy_ledger(self.spark, self.root))

    @property
    def selections(self) -> DataFrame:
        return self._memo("selections", lambda: exports.read_selections(self.spark, self.root))

    def plan(self) -> DataFrame:
        return self._memo("plan", lambda: ingest.plan_load(self.files, self.rows, self.stored))

    def numbered(self) -> DataFrame:
        """Appended rows with their new ids, still carrying the sheet locators."""
        return self._memo("numbered", lambda: ingest.number_appended(self.plan(), self.rows, self.stored))

    def appended(self) -> DataFrame:
        return self._memo("appended", lambda: ingest.as_ledger_rows(self.numbered(), self.loaded_at))

    def ledger(self) -> DataFrame:
        """The whole ledger after loading every landed file."""
        return self._memo("ledger", lambda: self.stored.unionByName(self.appended()))

    def silver(self) -> DataFrame:
        """Every trade with its id."""
        return self._memo("silver", lambda: silver.silver_trades(self.ledger()))

    def trades(self) -> DataFrame:
        """Every trade for summaries: not numbered, its load position stands for the id."""
        return self._memo("trades", lambda: silver.silver_trades(ingest.ledger_by_position(self.plan(), self.stored)))

    def daily(self) -> DataFrame:
        return self._memo("daily", lambda: gold.daily_pnl(self.trades()))

    def equity(self) -> DataFrame:
        return self._memo("equity", lambda: gold.equity_curve(self.daily()))

    def cells(self) -> DataFrame:
        """Trades summed per day and class, written once because the measures read them several times."""
        return self._memo("cells", lambda: materialize(selection.trade_cells(self.trades()), "cells"))

    def measures(self) -> DataFrame:
        """Title and measures of every saved selection."""
        return self._memo("measures", lambda: selection.selection_measures(self.selections, self.cells()))
