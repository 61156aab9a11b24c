"""One job per published query: `job(spark, root) -> DataFrame`.

`root` is a folder holding the stored tables as `<name>.parquet`:
export_files, export_rows, legacy_trades (the ledger stored so far),
selections and accounts.  Each job derives what it needs with Spark from
those tables, so its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit, checks, exposure, findings, gold, ingest, kpi, replay, report, risk, selection, silver
from ..session import materialize, scratch_dir
from ..sources import exports
from .report_model import store_report_model, store_report_trades
from .restatement import restate_results
from .tables import Landing


def _landing(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


# --- landed exports and the load -------------------------------------------------

def read_exports_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return exports.read_exports(t.files, t.rows)


def reject_bad_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return exports.reject_bad_files(t.files, t.rows)


def quarantine_bad_rows_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return ingest.quarantine_bad_rows(t.files, t.rows, t.stored)


def new_trades_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return ingest.new_trades(t.files, t.rows, t.stored)


def duplicate_trades_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return ingest.duplicate_trades(t.files, t.rows, t.stored)


def preload_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return ingest.preload_report(t.files, t.rows, t.stored)


def file_load_reports_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return ingest.file_load_reports(t.files, t.rows, t.stored)


def assign_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).numbered().select("source_file", "row_num", "id")


def load_exports_job(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).ledger()


def approx_landed_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return checks.approx_landed_orders(exports.read_exports(t.files, t.rows))


def check_primary_key_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_primary_key(_landing(spark, root).ledger())


def stored_order_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.stored_order_repeats(_landing(spark, root).ledger())


def resend_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return audit.resend_corrections(t.files, t.rows, t.ledger())


# --- silver ---------------------------------------------------------------------

def silver_trades_job(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).silver()


def parse_trade_times_job(spark: SparkSession, root: str) -> DataFrame:
    return silver.parse_trade_times(_landing(spark, root).ledger()).select("id", "opening_time", "closing_time")


def trade_date_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).silver().select(
        "id", "trade_date", "trade_year", "trade_month", "month_name", "day_of_week_num", "day_of_week_name",
        "iso_week", "trade_quarter")


def classify_trades_job(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).silver().select("id", "trade_duration_hours", "trade_type", "trade_outcome")


# --- gold -------------------------------------------------------------------------

def daily_pnl_job(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).daily()


def equity_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).equity()


def equity_curve_last_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return gold.equity_curve(gold.daily_pnl(_landing(spark, root).trades(), eod="last"))


def trade_type_pnl_job(spark: SparkSession, root: str) -> DataFrame:
    return gold.trade_type_pnl(_landing(spark, root).trades())


def trade_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return gold.trade_totals(_landing(spark, root).trades())


def daily_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_stats(_landing(spark, root).daily())


def max_drawdown_job(spark: SparkSession, root: str) -> DataFrame:
    return gold.max_drawdown(_landing(spark, root).equity())


def trading_days_job(spark: SparkSession, root: str) -> DataFrame:
    return gold.trading_days(_landing(spark, root).daily())


def starting_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return gold.starting_balance(_landing(spark, root).silver())


def performance_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return gold.performance_metrics(_landing(spark, root).trades())


def open_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    return exposure.open_exposure(_landing(spark, root).trades())


def reconcile_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return audit.reconcile_accounts(exports.read_table(spark, root, "accounts"), t.trades(), t.files, t.rows, t.stored)


def critical_findings_job(spark: SparkSession, root: str) -> DataFrame:
    return findings.critical_findings(_landing(spark, root).trades())


def trade_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    return findings.trade_streaks(_landing(spark, root).trades())


def drawdown_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return risk.drawdown_risk(_landing(spark, root).trades())


def restate_results_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return restate_results(t.silver(), t.files, t.rows, scratch_dir(spark, "restated"))


# --- report side ----------------------------------------------------------------

def enriched_trades_job(spark: SparkSession, root: str) -> DataFrame:
    return report.enriched_trades(_landing(spark, root).silver())


def class_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    return report.class_mismatches(_landing(spark, root).silver())


def trades_with_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return report.trades_with_calendar(_landing(spark, root).silver())


def trades_with_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return report.trades_with_daily(t.silver(), gold.daily_pnl(t.silver()))


def trades_with_type_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return report.trades_with_type_totals(t.silver(), gold.trade_type_pnl(t.silver()))


def monthly_pnl_job(spark: SparkSession, root: str) -> DataFrame:
    return report.monthly_pnl(_landing(spark, root).trades())


def monthly_drawdown_job(spark: SparkSession, root: str) -> DataFrame:
    return report.monthly_drawdown(_landing(spark, root).equity())


def pnl_by_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return report.pnl_by_weekday(_landing(spark, root).daily())


def direction_pnl_job(spark: SparkSession, root: str) -> DataFrame:
    return report.direction_pnl(_landing(spark, root).trades())


def symbol_pnl_job(spark: SparkSession, root: str) -> DataFrame:
    return report.symbol_pnl(_landing(spark, root).trades())


def account_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return report.account_summary(_landing(spark, root).trades())


# --- selections and measures -------------------------------------------------------

def _measures(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).measures()


def selected_trades_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    # Written once, as their days are read first and their rows later.
    trades = materialize(t.silver().select("id", *selection.FILTERED), "selectable")
    return selection.selected_trades(t.selections, trades, selection.account_spans(trades))


def global_risk_unit_job(spark: SparkSession, root: str) -> DataFrame:
    return selection.risk_unit_report(selection.global_risk_unit(_landing(spark, root).trades()))


def selected_starting_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select("selection_id", "start_balance")


def measure_net_pnl_job(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select("selection_id", "net_pnl")


def measure_win_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select("selection_id", "win_rate")


def measure_expectancy_r_job(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select("selection_id", "expectancy_r")


def measure_profit_factor_job(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select("selection_id", "profit_factor")


def measure_avg_trade_r_job(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select("selection_id", "avg_trade_r")


def measure_sharpe_job(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select("selection_id", "sharpe")


def measure_calmar_job(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select("selection_id", "calmar")


def measure_recovery_factor_job(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select("selection_id", "recovery_factor")


def report_title_job(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select("selection_id", "title")


def selection_kpis_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return selection.selection_kpis_by_type(t.selections, t.cells())


def band_net_pnl_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi.band_of(_measures(spark, root), "net_pnl")


def band_win_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi.band_of(_measures(spark, root), "win_rate")


def band_avg_trade_r_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi.band_of(_measures(spark, root), "avg_trade_r")


def band_recovery_factor_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi.band_of(_measures(spark, root), "recovery_factor")


def band_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi.band_ratios(_measures(spark, root))


def band_weekday_pnl_job(spark: SparkSession, root: str) -> DataFrame:
    weekday = report.pnl_by_weekday(_landing(spark, root).daily())
    return kpi.band_of(weekday, "weekday_pnl", keys=("account_id", "day_of_week_num"))


def grade_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    figures = gold.account_figures(_landing(spark, root).trades())
    return kpi.grade_metrics(figures.select("account_id", *gold.metric_columns(),
                                            selection.unfiltered_avg_trade_r().alias("avg_trade_r")))


def selection_equity_recomputed_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    return selection.selection_equity(t.selections, t.cells())


def replay_reports_job(spark: SparkSession, root: str) -> DataFrame:
    t = _landing(spark, root)
    cells = selection.trade_cells(t.trades().withColumn("known_at", replay.known_at()), "known_at")
    return replay.replay_reports(t.selections, materialize(cells, "cells"))


def report_model_job(spark: SparkSession, root: str) -> DataFrame:
    model = store_report_model(_landing(spark, root).silver(), scratch_dir(spark, "report-model"))
    return report.days_with_calendar(model["daily_pnl"], model["equity_curve"], model["calendar"])


def report_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the report's calendar and enriched trades, and build the KPI card of every saved selection from them."""
    t = _landing(spark, root)
    trades = store_report_trades(t.silver(), scratch_dir(spark, "report"))["trades"]
    cells = materialize(selection.trade_cells(trades), "cells")
    return kpi.report_card(selection.selection_measures(t.selections, cells))


def format_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi.format_kpis(kpi.report_card(_measures(spark, root)))
