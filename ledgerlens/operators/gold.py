"""Gold: daily P&L, equity curves, per-type totals and the metrics row.

Every operator takes `keys` (default: the account) and computes all
accounts at once.  Only an account is a valid key for balance-based figures,
since a balance belongs to an account.

Plan shape: trades are aggregated once per (account, day) with map-side
partial aggregation; every later step reads that daily table, whose size is
bounded by accounts x calendar days, never by trade count.  The running
windows of the equity curve are partitioned by account over daily rows, so
even an account holding a large share of all trades has at most one row per
calendar day in its window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.calendar import date_parts
from ..functions.numeric import round_double, round_ratio, safe_div, units, whole

KEYS = ("account_id",)
TRADING_DAYS_PER_YEAR = 252
DEC_COUNT = T.DecimalType(20, 0)


def _is(outcome: str) -> Column:
    return F.col("trade_outcome") == outcome


def _pos(c: str = "net_pnl") -> Column:
    return F.when(F.col(c) > 0, F.col(c))


def _neg(c: str = "net_pnl") -> Column:
    return F.when(F.col(c) < 0, F.col(c))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of a decimal sum over a count, keeping enough places to round exactly."""
    return safe_div(total.cast(schemas.MONEY), count.cast(DEC_COUNT))


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    return F.round(safe_div(part.cast(DEC_COUNT), whole.cast(DEC_COUNT)) * 100, places)


def daily_pnl(silver: DataFrame, keys: Sequence[str] = KEYS, eod: str = "max") -> DataFrame:
    """One row per (keys, trade_date) with trades: counts by outcome, P&L sums, end-of-day balance.

    `eod="max"` keeps the day's highest balance; `eod="last"` the balance of
    the day's last-opened trade (ties by the highest id).
    """
    if eod == "max":
        eod_balance = F.max("balance")
    elif eod == "last":
        eod_balance = F.max_by("balance", F.struct("opening_time", "id"))
    else:
        raise ValueError(f"eod must be 'max' or 'last', not {eod!r}")
    days = silver.groupBy(*keys, "trade_date").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.sum("net_pnl").cast(schemas.MONEY).alias("daily_pnl"),
        F.count_if(_is("Win")).alias("wins"),
        F.count_if(_is("Loss")).alias("losses"),
        F.count_if(_is("Breakeven")).alias("breakevens"),
        F.coalesce(F.sum(_pos()), F.lit(0)).cast(schemas.MONEY).alias("gross_profit"),
        F.coalesce(F.sum(_neg()), F.lit(0)).cast(schemas.MONEY).alias("gross_loss"),
        eod_balance.cast(schemas.BALANCE).alias("eod_balance"),
    )
    parts = date_parts("trade_date")
    return days.select(
        *keys, "trade_date", parts["trade_year"].alias("trade_year"), parts["trade_month"].alias("trade_month"),
        parts["month_name"].alias("month_name"), parts["day_of_week_name"].alias("day_of_week_name"),
        parts["day_of_week_num"].alias("day_of_week_num"), parts["iso_week"].alias("iso_week"),
        "total_trades", "daily_pnl", "wins", "losses", "breakevens", "gross_profit", "gross_loss", "eod_balance")


EQUITY_COLUMNS = ["trade_date", "eod_balance", "peak_balance", "drawdown_abs", "drawdown_pct", "cumulative_pnl"]


def with_curve(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Daily rows plus the running curve columns (one window node for both running aggregates)."""
    w = Window.partitionBy(*keys).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    peaked = daily.withColumns({
        "peak_balance": F.max("eod_balance").over(w).cast(schemas.BALANCE),
        "cumulative_pnl": F.sum("daily_pnl").over(w).cast(schemas.MONEY),
    })
    drawdown = (F.col("eod_balance") - F.col("peak_balance")).cast(schemas.BALANCE)
    return peaked.withColumn("drawdown_abs", drawdown).withColumn(
        "drawdown_pct", F.round(safe_div(F.col("drawdown_abs"), F.col("peak_balance")) * 100, 4)
        .cast(schemas.MONEY))


def equity_curve(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """High-water mark, drawdown and cumulative P&L over each account's traded days."""
    return with_curve(daily, keys).select(*keys, *EQUITY_COLUMNS)


def trade_type_pnl(silver: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per (keys, trade_type): totals, win rate, average P&L and profit factor."""
    agg = silver.groupBy(*keys, "trade_type").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.sum("net_pnl").alias("_sum"),
        F.count("net_pnl").alias("_n"),
        F.count_if(_is("Win")).alias("wins"),
        F.count_if(_is("Loss")).alias("losses"),
        F.coalesce(F.sum(_pos()), F.lit(0)).alias("_profit"),
        F.sum(_neg()).alias("_loss"),
    )
    return agg.select(
        *keys, "trade_type", "total_trades", F.col("_sum").cast(schemas.MONEY).alias("total_pnl"), "wins", "losses",
        pct(F.col("wins"), F.col("total_trades")).cast(schemas.PCT2).alias("win_rate_pct"),
        F.round(exact_mean(F.col("_sum"), F.col("_n")), 4).cast(schemas.MONEY).alias("avg_pnl"),
        F.round(safe_div(F.col("_profit").cast(schemas.MONEY), F.abs(F.col("_loss")).cast(schemas.MONEY)), 4)
        .cast(schemas.MONEY).alias("profit_factor"),
    )


def _trade_aggregates() -> list[Column]:
    """One pass over trades: totals, sign sums and the earliest-opened trade."""
    first = F.struct(F.col("opening_time").isNull().alias("k0"), F.col("opening_time").alias("k1"),
                     F.col("id").alias("k2"), F.col("balance").alias("balance"))
    return [
        F.count(F.lit(1)).alias("total_trades"),
        F.sum("net_pnl").alias("_sum"),
        F.count("net_pnl").alias("_n"),
        F.count_if(_is("Win")).alias("wins"),
        F.count_if(_is("Loss")).alias("losses"),
        F.count_if(_is("Breakeven")).alias("breakevens"),
        F.sum(_pos()).alias("_pos_sum"),
        F.count(_pos()).alias("_pos_n"),
        F.sum(_neg()).alias("_neg_sum"),
        F.count(_neg()).alias("_neg_n"),
        F.min(first).alias("_first"),
    ]


def _totals_columns(keys: Sequence[str]) -> list[Column]:
    return [
        *[F.col(k) for k in keys], "total_trades",
        F.col("_sum").cast(schemas.MONEY).alias("net_pnl"), "wins", "losses", "breakevens",
        F.coalesce(F.col("_pos_sum"), F.lit(0)).cast(schemas.MONEY).alias("gross_profit"),
        F.abs(F.coalesce(F.col("_neg_sum"), F.lit(0))).cast(schemas.MONEY).alias("gross_loss"),
        F.round(exact_mean(F.col("_sum"), F.col("_n")), 4).cast(schemas.MONEY).alias("avg_trade_pnl"),
        F.round(exact_mean(F.col("_pos_sum"), F.col("_pos_n")), 4).cast(schemas.MONEY).alias("avg_win"),
        F.round(exact_mean(F.col("_neg_sum"), F.col("_neg_n")), 4).cast(schemas.MONEY).alias("avg_loss"),
    ]


def trade_totals(silver: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per account: counts by outcome, P&L sums and averages by sign (4 places)."""
    return silver.groupBy(*keys).agg(*_trade_aggregates()).select(*_totals_columns(keys))


def starting_balance(silver: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Balance of the earliest-opened trade (null times last, ties by lowest id)."""
    first = F.min(F.struct(F.col("opening_time").isNull(), F.col("opening_time"), F.col("id"), F.col("balance")))
    return silver.groupBy(*keys).agg(first.alias("_f")).select(
        *keys, F.col("_f.id").alias("first_trade_id"), F.col("_f.balance").alias("starting_balance"))


def _day_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trading_days"),
        F.avg("daily_pnl").cast("double").alias("avg_daily_pnl"),
        F.stddev_samp("daily_pnl").alias("stddev_daily_pnl"),
        F.min("drawdown_pct").alias("max_drawdown_pct"),
        F.min("drawdown_abs").alias("max_drawdown_abs"),
    ]


def daily_stats(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per account: traded days, mean and sample standard deviation of daily P&L."""
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.avg("daily_pnl").cast("double").alias("avg_daily_pnl"),
        F.stddev_samp("daily_pnl").alias("stddev_daily_pnl"))


def max_drawdown(equity: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per account: lowest drawdown in percent and in money, each on its own."""
    return equity.groupBy(*keys).agg(
        F.min("drawdown_pct").cast(schemas.MONEY).alias("max_drawdown_pct"),
        F.min("drawdown_abs").cast(schemas.BALANCE).alias("max_drawdown_abs"))


def trading_days(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per account: distinct days with trades, i.e. its daily rows."""
    return daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("trading_days"))


METRIC_COLUMNS = [
    "total_trades", "net_pnl", "wins", "losses", "breakevens", "gross_profit", "gross_loss", "win_rate_pct",
    "profit_factor", "expectancy_r", "avg_trade_pnl", "sharpe_ratio", "calmar_ratio", "recovery_factor",
    "max_drawdown_pct", "max_drawdown_abs",
]


def account_figures(silver: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The sums, counts, first trade and daily statistics behind the metrics, one row per account.

    Trades are read once: their totals are taken per day, the days get their
    curve, and the account's row merges both.  Trades without an account have
    no row.
    """
    days = silver.dropna(subset=list(keys)).groupBy(*keys, "trade_date").agg(
        *_trade_aggregates(), F.sum("net_pnl").cast(schemas.MONEY).alias("daily_pnl"),
        F.max("balance").cast(schemas.BALANCE).alias("eod_balance"))
    merged = [F.sum(c).alias(c) for c in ("total_trades", "_sum", "_n", "wins", "losses", "breakevens",
                                          "_pos_sum", "_pos_n", "_neg_sum", "_neg_n")]
    return with_curve(days, keys).groupBy(*keys).agg(*merged, F.min("_first").alias("_first"), *_day_aggregates())


def metric_columns(annual_days: int = TRADING_DAYS_PER_YEAR) -> list[Column]:
    """The metrics from the columns of `account_figures`."""
    total = F.col("total_trades").cast("double")
    avg_win = safe_div(F.col("_pos_sum").cast(schemas.MONEY), F.col("_pos_n").cast(DEC_COUNT)).cast("double")
    avg_loss = safe_div(F.col("_neg_sum").cast(schemas.MONEY), F.col("_neg_n").cast(DEC_COUNT)).cast("double")
    expectancy = safe_div(F.col("wins") / total * F.coalesce(avg_win, F.lit(0.0)) + F.col("losses") / total * avg_loss,
                          F.abs(avg_loss))
    sharpe = safe_div(F.col("avg_daily_pnl"), F.col("stddev_daily_pnl")) * F.sqrt(F.lit(float(annual_days)))
    net = F.col("_sum").cast(schemas.MONEY)
    start = F.col("_first.balance")
    # net / start * 252 / days / (|drawdown %| / 100) as one fraction.
    calmar = round_ratio(units(net) * (annual_days * 100 * 10000),
                         units(start) * whole("trading_days") * F.abs(units("max_drawdown_pct")), 4)
    gross_profit = F.coalesce(F.col("_pos_sum"), F.lit(0)).cast(schemas.MONEY)
    gross_loss = F.abs(F.coalesce(F.col("_neg_sum"), F.lit(0))).cast(schemas.MONEY)
    return [
        F.col("total_trades"), net.alias("net_pnl"), F.col("wins"), F.col("losses"), F.col("breakevens"),
        gross_profit.alias("gross_profit"), gross_loss.alias("gross_loss"),
        pct(F.col("wins"), F.col("total_trades")).cast(schemas.PCT2).alias("win_rate_pct"),
        F.round(safe_div(gross_profit, gross_loss), 4).cast(schemas.MONEY).alias("profit_factor"),
        round_double(expectancy, 4).alias("expectancy_r"),
        F.round(exact_mean(F.col("_sum"), F.col("_n")), 4).cast(schemas.MONEY).alias("avg_trade_pnl"),
        F.round(sharpe, 4).alias("sharpe_ratio"),
        calmar.cast("double").alias("calmar_ratio"),
        F.round(safe_div(net, F.abs(F.col("max_drawdown_abs"))), 4).cast(schemas.MONEY).alias("recovery_factor"),
        F.col("max_drawdown_pct").cast(schemas.MONEY).alias("max_drawdown_pct"),
        F.col("max_drawdown_abs").cast(schemas.BALANCE).alias("max_drawdown_abs"),
    ]


def performance_metrics(silver: DataFrame, keys: Sequence[str] = KEYS,
                        annual_days: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """The flagship metrics row per account."""
    return account_figures(silver, keys).select(*keys, *metric_columns(annual_days))
