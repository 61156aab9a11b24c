"""Report-side enrichment, the calendar dimension, star joins and summaries.

The enrichment is a row-wise projection over silver (no join), so
recomputed classes and the stored ones can be compared in the same pass.
The calendar is generated from its two bounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import calendar as cal
from ..functions.classify import WIN_THRESHOLD, trade_type_hours
from ..functions.numeric import safe_div
from ..functions.timeparse import MICROS_PER_HOUR, elapsed_micros
from .gold import KEYS, exact_mean, pct

# First day of the report calendar unless another start is given.
CALENDAR_START = dt.date(2026, 1, 1)


def default_calendar_end(today: dt.date | None = None) -> dt.date:
    """The last day of the current year."""
    today = today or dt.date.today()
    return dt.date(today.year, 12, 31)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from start to end inclusive, as column `Date`."""
    days = max((end - start).days + 1, 0)
    n = max(1, min(days // 50_000 + 1, 64))
    return (spark.range(0, days, numPartitions=n)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("Date")))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date | None = None) -> DataFrame:
    """The calendar dimension: one row per day with labels, week number and month sort key."""
    end = end or default_calendar_end()
    d = F.col("Date")
    return date_spine(spark, start, end).select(
        "Date",
        F.year(d).cast("bigint").alias("Year"),
        F.month(d).cast("bigint").alias("Month_Num"),
        F.date_format(d, "MMMM").alias("Month_Name"),
        F.date_format(d, "MMM").alias("Month_Short"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("Quarter"),
        F.date_format(d, "EEEE").alias("Day_Name"),
        cal.monday_one_weekday(d).cast("bigint").alias("Day_Num"),
        cal.report_week(d).alias("Week_Num"),
        cal.month_sort(d).alias("Month_Sort"),
    )


# Report-side types: whole numbers as 64-bit integers, money, prices and hours as doubles.
REPORT_TYPES = {
    "trade_date": "date", "opening_time": "timestamp", "closing_time": "timestamp",
    "trade_year": "bigint", "trade_month": "bigint",
    "net_pnl": "double", "balance": "double", "entry_price": "double", "closing_price": "double",
    "trade_duration_hours": "double",
}


def report_types(silver: DataFrame) -> DataFrame:
    """Silver retyped for the report model (dates, instants, integers and doubles)."""
    return silver.withColumns({c: F.col(c).cast(t) for c, t in REPORT_TYPES.items()})


ENRICHED_COLUMNS = ["DOW_Number", "Week_Label", "Month_Year", "Month_Sort", "Duration_Hours_PQ",
                    "Trade_Type_PQ", "Trade_Outcome_PQ", "Is_Win"]


def enrichment_columns() -> dict[str, Column]:
    """Report-side labels, sort keys and cross-check classes, computed from silver columns."""
    hours = elapsed_micros("opening_time", "closing_time").cast("double") / MICROS_PER_HOUR
    pnl, bal = F.col("net_pnl").cast("double"), F.col("balance").cast("double")
    win = F.coalesce(pnl >= bal * float(WIN_THRESHOLD), F.lit(False))
    outcome = F.when(win, "Win").when(F.coalesce(pnl > 0, F.lit(False)), "Breakeven").otherwise("Loss")
    return {
        "DOW_Number": cal.monday_one_weekday("trade_date").cast("bigint"),
        "Week_Label": cal.week_label("trade_date"),
        "Month_Year": cal.month_year_label("trade_date"),
        "Month_Sort": cal.month_sort("trade_date"),
        "Duration_Hours_PQ": hours,
        "Trade_Type_PQ": trade_type_hours(hours),
        "Trade_Outcome_PQ": outcome,
        "Is_Win": F.when(win, 1).otherwise(0).cast("bigint"),
    }


def enriched_trades(silver: DataFrame) -> DataFrame:
    """The report's labels and cross-check classes of every trade, keyed by id."""
    return silver.withColumns(enrichment_columns()).select("id", *ENRICHED_COLUMNS)


def class_mismatches(silver: DataFrame) -> DataFrame:
    """Trades whose recomputed type or outcome differs from the stored class (two nulls agree)."""
    out = silver.withColumns({k: v for k, v in enrichment_columns().items()
                              if k in ("Trade_Type_PQ", "Trade_Outcome_PQ")})
    differs = (~F.col("trade_type").eqNullSafe(F.col("Trade_Type_PQ"))
               | ~F.col("trade_outcome").eqNullSafe(F.col("Trade_Outcome_PQ")))
    return out.where(differs).select("id", "account_id", "trade_type", "Trade_Type_PQ", "trade_outcome",
                                     "Trade_Outcome_PQ")


def trades_with_calendar(silver: DataFrame, start: dt.date = CALENDAR_START, end: dt.date | None = None) -> DataFrame:
    """Every trade with the calendar attributes of its date; trades outside the calendar keep nulls."""
    cal_df = dim_date(silver.sparkSession, start, end)
    joined = silver.select("id", "account_id", "trade_date").join(
        cal_df, F.col("trade_date") == cal_df["Date"], "left")
    return joined.select("id", "account_id", "trade_date", "Year", "Month_Short", "Quarter", "Day_Name",
                         "Week_Num", "Month_Sort")


CALENDAR_COLUMNS = ["Year", "Month_Num", "Month_Name", "Month_Short", "Quarter", "Day_Name", "Day_Num", "Week_Num", "Month_Sort"]


def days_with_calendar(daily: DataFrame, equity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every traded day with its P&L, its point of the equity curve and its calendar attributes.

    Both tables have one row for each account and day, and the calendar one for each day, so no row is lost or
    repeated; a day outside the calendar keeps nulls.
    """
    curve = equity.select(F.col("account_id").alias("_account"), F.col("trade_date").alias("_day"), "drawdown_pct", "cumulative_pnl")
    same_day = F.col("account_id").eqNullSafe(F.col("_account")) & (F.col("trade_date") == F.col("_day"))
    days = daily.select("account_id", "trade_date", "total_trades", "daily_pnl", "eod_balance")
    return (days.join(curve, same_day).join(calendar, F.col("trade_date") == F.col("Date"), "left")
            .select("account_id", "trade_date", "total_trades", "daily_pnl", "eod_balance", "drawdown_pct", "cumulative_pnl",
                    *CALENDAR_COLUMNS))


def trades_with_daily(silver: DataFrame, daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every trade with its day's totals (many trades to one day).

    A sort-merge join on (account, date); AQE turns it into a broadcast when
    the daily side is measured small and splits a hot account's partitions
    otherwise.
    """
    day = daily.select(*keys, "trade_date", F.col("total_trades").alias("day_total_trades"),
                       F.col("daily_pnl").alias("day_pnl"), F.col("eod_balance").alias("day_eod_balance"))
    return (silver.select("id", *keys, "trade_date", "net_pnl").join(day, [*keys, "trade_date"], "left")
            .select("id", *keys, "trade_date", "net_pnl", "day_total_trades", "day_pnl", "day_eod_balance"))


def trades_with_type_totals(silver: DataFrame, type_pnl: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every trade with its account's totals for its trade type."""
    t = type_pnl.select(*keys, "trade_type", F.col("total_trades").alias("type_total_trades"),
                        F.col("total_pnl").alias("type_total_pnl"), F.col("win_rate_pct").alias("type_win_rate_pct"))
    return (silver.select("id", *keys, "trade_type", "net_pnl").join(t, [*keys, "trade_type"], "left")
            .select("id", *keys, "trade_type", "net_pnl", "type_total_trades", "type_total_pnl",
                    "type_win_rate_pct"))


def _outcome_counts() -> list[Column]:
    return [F.count_if(F.col("trade_outcome") == o).alias(name)
            for o, name in (("Win", "wins"), ("Loss", "losses"), ("Breakeven", "breakevens"))]


def monthly_pnl(silver: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """P&L per account and month, ordered by the numeric month key, never by label."""
    by_month = silver.groupBy(*keys, cal.month_sort("trade_date").alias("Month_Sort")).agg(
        F.min("trade_date").alias("_d"), F.count(F.lit(1)).alias("trades"),
        F.sum("net_pnl").cast(schemas.MONEY).alias("net_pnl"), *_outcome_counts())
    return (by_month.select(*keys, "Month_Sort", cal.month_year_label("_d").alias("Month_Year"), "trades", "net_pnl",
                            "wins", "losses", "breakevens")
            .orderBy(*keys, "Month_Sort"))


def monthly_drawdown(equity: DataFrame) -> DataFrame:
    """Each account's worst drawdown per calendar month, in percent and in money, each on its own.

    Peaks carry over from earlier months, so a month can lie below its peak throughout.
    """
    return equity.groupBy("account_id", cal.month_sort("trade_date").alias("Month_Sort"), cal.month_year_label("trade_date").alias("Month_Year")).agg(
        F.min("drawdown_pct").cast(schemas.MONEY).alias("max_drawdown_pct"), F.min("drawdown_abs").cast(schemas.BALANCE).alias("max_drawdown_abs"))


def pnl_by_weekday(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sum of daily P&L per account and weekday (Sunday 0), for the weekday chart."""
    return daily.groupBy(*keys, "day_of_week_num").agg(
        F.first("day_of_week_name").alias("day_of_week_name"),
        F.coalesce(F.sum("daily_pnl"), F.lit(0)).cast(schemas.MONEY).alias("weekday_pnl"),
        F.count(F.lit(1)).alias("trading_days"))


def direction_pnl(silver: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """P&L and win rate per account and trimmed direction (case and tabs kept, null is a group)."""
    agg = silver.groupBy(*keys, "direction").agg(
        F.count(F.lit(1)).alias("total_trades"), F.sum("net_pnl").cast(schemas.MONEY).alias("total_pnl"),
        F.count_if(F.col("trade_outcome") == "Win").alias("wins"),
        F.count_if(F.col("trade_outcome") == "Loss").alias("losses"))
    return agg.withColumn("win_rate_pct", pct(F.col("wins"), F.col("total_trades")).cast(schemas.PCT2))


def symbol_pnl(silver: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """P&L, win rate and profit factor per account and symbol, to see which instruments pay."""
    agg = silver.groupBy(*keys, "symbol").agg(
        F.count(F.lit(1)).alias("total_trades"), F.sum("net_pnl").cast(schemas.MONEY).alias("total_pnl"),
        F.count_if(F.col("trade_outcome") == "Win").alias("wins"),
        F.count_if(F.col("trade_outcome") == "Loss").alias("losses"),
        F.coalesce(F.sum(F.when(F.col("net_pnl") > 0, F.col("net_pnl"))), F.lit(0)).alias("_profit"),
        F.sum(F.when(F.col("net_pnl") < 0, F.col("net_pnl"))).alias("_loss"))
    return agg.select(
        *keys, "symbol", "total_trades", "total_pnl", "wins", "losses",
        pct(F.col("wins"), F.col("total_trades")).cast(schemas.PCT2).alias("win_rate_pct"),
        F.round(safe_div(F.col("_profit").cast(schemas.MONEY), F.abs(F.col("_loss")).cast(schemas.MONEY)), 4)
        .cast(schemas.MONEY).alias("profit_factor"))


def account_summary(silver: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Written-report summary per account in one pass over its trades.

    First and last trade by closing time (null closes last, then id) come
    from min/max of a struct; type shares from conditional sums; no join.
    """
    order = [F.col("closing_time").isNull().alias("k0"), F.col("closing_time").alias("k1"), F.col("id").alias("k2")]
    trade = F.struct(*order, F.col("balance").alias("balance"), F.col("net_pnl").alias("net_pnl"))
    type_sums = []
    for t, name in (("Scalp", "scalp"), ("Intra-Day", "intraday"), ("Swing", "swing")):
        type_sums += [F.sum(F.when(F.col("trade_type") == t, F.col("net_pnl"))).alias(f"_{name}_pnl"),
                      F.count_if(F.col("trade_type") == t).alias(f"_{name}_n")]
    agg = silver.groupBy(*keys).agg(
        F.min(trade).alias("_first"), F.max(trade).alias("_last"), F.sum("net_pnl").alias("_net"),
        F.sum(F.when(F.col("net_pnl") > 0, F.col("net_pnl"))).alias("_pos"),
        F.count(F.when(F.col("net_pnl") > 0, 1)).alias("_pos_n"),
        F.sum(F.when(F.col("net_pnl") < 0, F.col("net_pnl"))).alias("_neg"),
        F.count(F.when(F.col("net_pnl") < 0, 1)).alias("_neg_n"), *type_sums)
    opening = (F.col("_first.balance") - F.col("_first.net_pnl")).cast(schemas.BALANCE)
    final = F.col("_last.balance").cast(schemas.BALANCE)
    avg_win = F.round(exact_mean(F.col("_pos"), F.col("_pos_n")), 4)
    avg_loss = F.round(exact_mean(F.col("_neg"), F.col("_neg_n")), 4)
    net = F.col("_net").cast(schemas.MONEY)

    def share(name: str) -> Column:
        part = F.when(F.col(f"_{name}_n") == 0, F.lit(0)).otherwise(F.col(f"_{name}_pnl")).cast(schemas.MONEY)
        return F.round(safe_div(part, net) * 100, 1).cast("decimal(22,1)").alias(f"{name}_share_pct")

    return agg.select(
        *keys, opening.alias("opening_balance"), final.alias("final_balance"),
        F.round(safe_div((final - opening).cast(schemas.MONEY), opening) * 100, 2).cast("decimal(22,2)")
        .alias("return_pct"),
        F.round(safe_div(avg_win.cast(schemas.MONEY), F.abs(avg_loss).cast(schemas.MONEY)), 2).cast("decimal(22,2)")
        .alias("win_loss_ratio"),
        share("scalp"), share("intraday"), share("swing"))


