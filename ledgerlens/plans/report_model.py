"""The report's star model: a calendar, the enriched trades and the gold tables, stored in the order that the report shows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import gold, report


def _in_order(table: DataFrame, path: str, *order: str) -> DataFrame:
    """Store a table sorted by `order` over all of its files, and read it back."""
    table.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def store_report_trades(silver: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the calendar and all trades with the report's labels into `folder`; returns both by name.

    Trades keep their exact numbers there, so that totals can be built from them.  They are sorted by date in each
    file, which lets a scan for some days skip most row groups without a shuffle of all trades.
    """
    labelled = silver.withColumns(report.enrichment_columns())
    labelled.sortWithinPartitions("trade_date").write.mode("errorifexists").parquet(f"{folder}/trades")
    return {"calendar": _in_order(report.dim_date(silver.sparkSession), f"{folder}/calendar", "Date"),
            "trades": silver.sparkSession.read.schema(labelled.schema).parquet(f"{folder}/trades")}


def store_report_model(silver: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the model of all trades into a new `folder`; returns its tables by name.

    The returned trades have the report's types.  Daily P&L and the equity curve are in date order for each account,
    and trade types in type order.
    """
    stored = store_report_trades(silver, folder)
    trades = stored["trades"]
    daily = _in_order(gold.daily_pnl(trades), f"{folder}/daily_pnl", "account_id", "trade_date")
    return {
        "calendar": stored["calendar"],
        "trades": report.report_types(trades),
        "daily_pnl": daily,
        "equity_curve": _in_order(gold.equity_curve(daily), f"{folder}/equity_curve", "account_id", "trade_date"),
        "trade_type_pnl": _in_order(gold.trade_type_pnl(trades), f"{folder}/trade_type_pnl", "account_id", "trade_type"),
        "performance_metrics": _in_order(gold.performance_metrics(trades), f"{folder}/performance_metrics", "account_id"),
    }
