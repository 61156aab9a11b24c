"""ledgerlens: a PySpark analytics engine for ledgers of closed trades.

Broker exports land as files; they are loaded incrementally into an
append-only ledger (bronze), refined into classified trades (silver) and
aggregated into daily P&L, equity curves, per-type totals and a metrics row
per account (gold).  On top, report selections (slicer states) get measures,
status bands and display strings.

Every operator is a DataFrame -> DataFrame function that works for many
accounts at once; `plans.jobs` holds the table-level jobs that read the
stored tables from a folder.
"""

__all__ = ["session"]
