"""Saved report selections (slicer states) and the measures evaluated under them.

A selection keeps one account's trades within optional date bounds whose
type, direction, outcome and symbol are in optional lists.  Its *days* are
the account's daily rows within the date bounds only.

Plan: the date bounds make this a range join of selections against trades.
Rather than joining every selection to every trade of its account (a hot
account with many selections would put all those pairs in one task), each
selection is expanded to the calendar months it spans, and where trades or
days are kept apart also to the trade types and outcomes it keeps, both
closed sets.  Trades are first collapsed into *cells*, one per (account,
day, type, outcome, direction, symbol), carrying sums, counts and the
earliest-opened balance.  The join is then an equi-join on account and
month (and class): a hot account spreads over its keys, and only cells of
months a selection overlaps meet it.  The remaining exact checks are
filters on the joined rows, and a final aggregation per selection gives
every measure in one pass.  For the measures, months that lie wholly within
a selection's bounds meet cells summed by month, so that days are joined
only at the two ends of a selection.  Measures that need the account-wide 1R join a
one-row-per-account table.  The daily curve, the 1R and the selected trades
all come from the cells, so trades are read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.numeric import round_double, round_ratio, safe_div, units, whole
from .gold import KEYS, exact_mean, with_curve

DEFAULT_TITLE_PREFIX = "Trading Performance: "
TITLE_DATE_FORMAT = "dd MMM yyyy"
TITLE_SEPARATOR = " — "
#: Balances in ten-thousandths lie between -BALANCE_RANGE and BALANCE_RANGE.
BALANCE_RANGE = 10 ** schemas.BALANCE.precision
#: The columns of a trade that decide which selections keep it.
FILTERED = ("account_id", "trade_date", "trade_type", "trade_outcome", "direction", "symbol")


def _keeps(values: str) -> Column:
    """True when a filter list is null or empty (no filter)."""
    return F.coalesce(F.size(values) == 0, F.lit(True)) | F.col(values).isNull()


def _member(values: str, field: str) -> Column:
    """Exact membership when the list filters; a null field fails a non-empty list."""
    return _keeps(values) | F.coalesce(F.array_contains(F.col(values), F.col(field)), F.lit(False))


def account_spans(days: DataFrame) -> DataFrame:
    """First and last traded day per account (one row per account), from any rows with a `trade_date`."""
    return days.groupBy("account_id").agg(F.min("trade_date").alias("_first_day"),
                                           F.max("trade_date").alias("_last_day"))


def _bounded(selections: DataFrame, spans: DataFrame) -> DataFrame:
    """Selections with effective day bounds and the months they span (empty when nothing can match)."""
    s = selections.join(spans, "account_id", "left")
    lo = F.greatest(F.coalesce("date_from", "_first_day"), F.col("_first_day"))
    hi = F.least(F.coalesce("date_to", "_last_day"), F.col("_last_day"))
    s = s.withColumns({"_lo": lo, "_hi": hi})
    months = F.when(F.col("_lo") <= F.col("_hi"),
                    F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH")))
    return s.withColumn("_months", F.coalesce(months, F.array().cast("array<date>")))


def _class_list(values: str, closed: tuple[str, ...]) -> Column:
    everything = F.array(*[F.lit(v) for v in closed])
    return F.when(_keeps(values), everything).otherwise(F.array_distinct(F.col(values)))


def selection_keys(selections: DataFrame, spans: DataFrame, by_class: bool = True) -> DataFrame:
    """One row per (selection, month[, type, outcome]) it can match; a handful per selection."""
    s = _bounded(selections, spans).withColumn("_month", F.explode("_months"))
    if by_class:
        s = (s.withColumn("trade_type", F.explode(_class_list("trade_types", schemas.TRADE_TYPES)))
             .withColumn("trade_outcome", F.explode(_class_list("outcomes", schemas.OUTCOMES))))
    return s.drop("_months")


def _opening_key() -> Column:
    """A trade's opening time and balance as one whole number, ordered by time, then by balance with nulls last.

    Spark keeps aggregates that are plain numbers in a hash table.  For a struct it would sort every aggregated row.
    """
    balance = F.coalesce(units("balance"), F.lit(Decimal(2 * BALANCE_RANGE))) + Decimal(BALANCE_RANGE)
    return F.unix_micros("opening_time").cast("decimal(18,0)") * Decimal(10 * BALANCE_RANGE) + balance


def _opening_balance(key: str) -> Column:
    """The balance in an `_opening_key`."""
    balance = F.pmod(F.col(key), F.lit(Decimal(10 * BALANCE_RANGE))) - Decimal(BALANCE_RANGE)
    return F.when(balance <= Decimal(BALANCE_RANGE), balance.cast("decimal(18,0)") * Decimal("0.0001"))


def trade_cells(silver: DataFrame, *also: str) -> DataFrame:
    """Trades collapsed per (account, day, type, outcome, direction, symbol) and the columns `also`, with mergeable aggregates."""
    return silver.groupBy("account_id", "trade_date", "trade_type", "trade_outcome", "direction", "symbol", *also).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("net_pnl").alias("pnl_sum"),
        F.count("net_pnl").alias("pnl_n"),
        F.sum(F.when(F.col("net_pnl") > 0, F.col("net_pnl"))).alias("pos_sum"),
        F.sum(F.when(F.col("net_pnl") < 0, F.col("net_pnl"))).alias("neg_sum"),
        F.count(F.when(F.col("net_pnl") < 0, F.col("net_pnl"))).alias("neg_n"),
        F.max("balance").alias("top_balance"),
        F.min(_opening_key()).alias("first"),
    ).withColumn("_month", F.trunc("trade_date", "month"))


def curve_of_cells(cells: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each account's traded days with their P&L, end balance and running curve."""
    return with_curve(cells.groupBy(*keys, "trade_date").agg(
        F.sum("pnl_sum").cast(schemas.MONEY).alias("daily_pnl"),
        F.max("top_balance").cast(schemas.BALANCE).alias("eod_balance")), keys)


def risk_unit_of_cells(cells: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The sums of `global_risk_unit`, from cells."""
    loss = F.col("trade_outcome") == "Loss"
    return cells.groupBy(*keys).agg(
        F.sum(F.when(loss, F.col("pnl_sum"))).alias("_loss_sum"), F.sum(F.when(loss, F.col("pnl_n"))).alias("_loss_n"),
        F.sum("neg_sum").alias("_neg_sum"), F.sum("neg_n").alias("_neg_n"))


def _in_selection() -> Column:
    return ((F.col("trade_date") >= F.col("_lo")) & (F.col("trade_date") <= F.col("_hi"))
            & _member("directions", "direction") & _member("symbols", "symbol"))


def match_cells(keys: DataFrame, facts: DataFrame) -> DataFrame:
    joined = keys.join(facts, ["account_id", "_month", "trade_type", "trade_outcome"])
    return joined.where(_in_selection())


def month_cells(cells: DataFrame, *also: str) -> DataFrame:
    """Cells summed by month, with their first and last day and all days as bits of one number."""
    return cells.groupBy("account_id", "_month", "trade_type", "trade_outcome", "direction", "symbol", *also).agg(
        *[F.sum(c).alias(c) for c in ("n", "pnl_sum", "pnl_n", "pos_sum", "neg_sum")], F.min("first").alias("first"), *_day_span())


def selected_trades(selections: DataFrame, silver: DataFrame, spans: DataFrame) -> DataFrame:
    """(selection_id, id) for every trade a selection leaves visible."""
    keys = selection_keys(selections, spans).select(
        "selection_id", "account_id", "_month", "trade_type", "trade_outcome", "_lo", "_hi", "directions", "symbols")
    trades = silver.select("id", *FILTERED, F.trunc("trade_date", "month").alias("_month"))
    return match_cells(keys, trades).select("selection_id", "id")


def selected_days(selections: DataFrame, curve: DataFrame, spans: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """(selection, daily row) pairs within each selection's date bounds; trade filters never apply."""
    months = selection_keys(selections, spans, by_class=False).select("selection_id", *keys, "_month", "_lo", "_hi")
    days = curve.withColumn("_month", F.trunc("trade_date", "month"))
    joined = months.join(days, [*keys, "_month"])
    return joined.where((F.col("trade_date") >= F.col("_lo")) & (F.col("trade_date") <= F.col("_hi")))


def global_risk_unit(silver: DataFrame) -> DataFrame:
    """Account-wide 1R, unrounded: by outcome (mean of 'Loss' trades) and by sign (mean negative P&L)."""
    loss = F.col("trade_outcome") == "Loss"
    neg = F.col("net_pnl") < 0
    return silver.groupBy("account_id").agg(
        F.sum(F.when(loss, F.col("net_pnl"))).alias("_loss_sum"),
        F.count(F.when(loss, F.col("net_pnl"))).alias("_loss_n"),
        F.sum(F.when(neg, F.col("net_pnl"))).alias("_neg_sum"),
        F.count(F.when(neg, F.col("net_pnl"))).alias("_neg_n"))


def _mean_in_r(total: str, count: str) -> Column:
    """Mean P&L over the 1R by sign, to 2 places: sum * negatives / (count * |negative sum|)."""
    return round_ratio(units(total) * whole("_neg_n"), whole(count) * F.abs(units("_neg_sum")), 2)


def unfiltered_avg_trade_r() -> Column:
    """Average trade in R of a whole account (2 places, 0 as fallback), from the columns of `gold.account_figures`."""
    return F.coalesce(_mean_in_r("_sum", "_n"), F.lit(0)).cast("decimal(22,2)")


def risk_unit_report(units: DataFrame) -> DataFrame:
    """1R per account as shown: rounded half away from zero to 4 places."""
    return units.select(
        "account_id",
        F.round(F.abs(exact_mean(F.col("_loss_sum"), F.col("_loss_n"))), 4).cast(schemas.MONEY).alias("one_r_outcome"),
        F.round(F.abs(exact_mean(F.col("_neg_sum"), F.col("_neg_n"))), 4).cast(schemas.MONEY).alias("one_r_sign"))


def _day_span(first: str = "trade_date", last: str = "trade_date", days: str = "shiftleft(1, dayofmonth(trade_date) - 1)") -> list[Column]:
    return [F.min(first).alias("first_day"), F.max(last).alias("last_day"), F.bit_or(F.expr(days)).alias("days")]


def cell_aggregates(*span: str) -> list[Column]:
    """The sums of cells within a month; `span` names the columns that hold the days of `month_cells`."""
    win, loss = F.col("trade_outcome") == "Win", F.col("trade_outcome") == "Loss"
    return [
        F.sum("n").alias("trades"),
        F.sum("pnl_sum").alias("pnl_sum"),
        F.sum("pnl_n").alias("pnl_n"),
        F.sum("pos_sum").alias("pos_sum"),
        F.sum("neg_sum").alias("neg_sum"),
        F.sum(F.when(win, F.col("n"))).alias("wins"),
        F.sum(F.when(loss, F.col("n"))).alias("losses"),
        F.sum(F.when(win, F.col("pnl_sum"))).alias("win_sum"),
        F.sum(F.when(win, F.col("pnl_n"))).alias("win_n"),
        F.sum(F.when(loss, F.col("pnl_sum"))).alias("loss_sum"),
        F.sum(F.when(loss, F.col("pnl_n"))).alias("loss_n"),
        F.min("first").alias("first"),
        *_day_span(*span),
    ]


def sum_matched(matched: DataFrame, whole: DataFrame | None = None) -> DataFrame:
    """The `cell_aggregates` of each selection, `days` being the number of different days.

    `matched` are cells of days, and `whole` those of further months.

    Cells are summed for each month first, where one number holds the days as bits.  So no row for each selection and
    day is shuffled, however many days a selection spans.
    """
    earliest, latest = ("first", "first_day"), ("last_day",)
    months = matched.groupBy("selection_id", "_month").agg(*cell_aggregates())
    if whole is not None:
        months = months.unionByName(whole.groupBy("selection_id", "_month").agg(*cell_aggregates("first_day", "last_day", "days")))
    merged = [(F.min if name in earliest else F.max if name in latest else F.sum)(F.bit_count(name) if name == "days" else name).alias(name)
              for name in months.columns if name not in ("selection_id", "_month")]
    return months.groupBy("selection_id").agg(*merged)


def sum_selected(selections: DataFrame, cells: DataFrame, spans: DataFrame, as_saved: bool = False) -> DataFrame:
    """`sum_matched` of the cells that each selection keeps.

    With `as_saved`, only cells `known_at` the selection's `as_of` count.
    """
    known = ("known_at",) if as_saved else ()
    # Both joins read the same columns in the same layout, so cells are shuffled once.
    given = " and ".join(f"{c} is not null" for c in ("account_id", "_month", "trade_date", *known))
    cells = cells.where(given).repartition("account_id", "_month")
    within = (((F.col("_lo") == F.col("_first_day")) | (F.col("_lo") <= F.col("_month")))
              & ((F.col("_hi") == F.col("_last_day")) | (F.col("_hi") >= F.last_day("_month"))))
    months = selection_keys(selections, spans, by_class=False).select(
        "selection_id", "account_id", "_month", "_lo", "_hi", "trade_types", "outcomes", "directions", "symbols", within.alias("_within"),
        *(["as_of"] if as_saved else []))
    keeps = (_member("trade_types", "trade_type") & _member("outcomes", "trade_outcome") & _member("directions", "direction")
             & _member("symbols", "symbol") & (F.expr("known_at <= as_of") if as_saved else F.lit(True)))
    meet = lambda part, facts: part.join(facts, ["account_id", "_month"]).where(keeps)
    ends = meet(months.where("not _within"), cells).where(F.col("trade_date").between(F.col("_lo"), F.col("_hi")))
    return sum_matched(ends, meet(months.where("_within"), month_cells(cells, *known)))


def day_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sel_days"),
        F.avg("daily_pnl").cast("double").alias("day_mean"),
        F.stddev_samp("daily_pnl").alias("day_sd"),
        F.count("daily_pnl").alias("day_n"),
        F.min("drawdown_pct").alias("worst_dd_pct"),
        F.min("drawdown_abs").alias("worst_dd_abs"),
    ]


def selection_inputs(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """Everything the measures need, one row per selection (selections without matches included)."""
    curve = curve_of_cells(cells)
    spans = account_spans(curve)
    per_sel = sum_selected(selections, cells, spans)
    per_day = selected_days(selections, curve, spans).groupBy("selection_id").agg(*day_aggregates())
    units = risk_unit_of_cells(cells)
    base = selections.select("selection_id", "account_id")
    return (base.join(per_sel, "selection_id", "left").join(per_day, "selection_id", "left")
            .join(units, "account_id", "left"))


def measure_columns() -> dict[str, Column]:
    """The selection measures from `selection_inputs` columns."""
    n = F.coalesce(F.col("trades"), F.lit(0))
    net = F.coalesce(F.col("pnl_sum"), F.lit(0)).cast(schemas.MONEY)
    win_rate = F.coalesce(safe_div(F.col("wins").cast("double"), n.cast("double")), F.lit(0.0))
    loss_rate = F.coalesce(safe_div(F.col("losses").cast("double"), n.cast("double")), F.lit(0.0))
    one_r_outcome = F.abs(exact_mean(F.col("_loss_sum"), F.col("_loss_n"))).cast("double")
    avg_win = F.coalesce(exact_mean(F.col("win_sum"), F.col("win_n")).cast("double"), F.lit(0.0))
    avg_loss = F.coalesce(exact_mean(F.col("loss_sum"), F.col("loss_n")).cast("double"), F.lit(0.0))
    expectancy = (win_rate * F.coalesce(safe_div(avg_win, one_r_outcome), F.lit(0.0))
                  + loss_rate * F.coalesce(safe_div(avg_loss, one_r_outcome), F.lit(0.0)))
    profit_factor = safe_div(F.coalesce(F.col("pos_sum"), F.lit(0)).cast(schemas.MONEY),
                             F.abs(F.col("neg_sum")).cast(schemas.MONEY))
    avg_r = _mean_in_r("pnl_sum", "pnl_n")
    sharpe = F.when(F.col("day_n") >= 2, safe_div(F.col("day_mean"), F.col("day_sd")) * F.sqrt(F.lit(252.0)))
    start = _opening_balance("first")
    days = F.coalesce(F.col("days"), F.lit(0))
    # net / start * 252 / days / (|worst dd %| / 100), as one exact quotient.
    # Without trades the return is 0, whatever the start balance.
    calmar = F.when(days == 0, F.when(F.col("worst_dd_pct") != 0, F.lit(0))).otherwise(
        round_ratio(units(net) * (25200 * 10000), units(start) * whole(days) * F.abs(units("worst_dd_pct")), 2))
    recovery = safe_div(net, F.abs(F.col("worst_dd_abs")))
    return {
        "net_pnl": net,
        "win_rate": win_rate,
        "expectancy_r": round_double(expectancy, 2).cast("decimal(22,2)"),
        "profit_factor": F.round(profit_factor, 2).cast("decimal(22,2)"),
        "avg_trade_r": F.coalesce(avg_r, F.lit(0)).cast("decimal(22,2)"),
        "sharpe": F.round(sharpe, 2),
        "calmar": calmar.cast("decimal(22,2)"),
        "recovery_factor": F.round(recovery, 2).cast("decimal(22,2)"),
        "start_balance": start.cast(schemas.BALANCE),
    }


def title_column(prefix: str = DEFAULT_TITLE_PREFIX) -> Column:
    first = F.coalesce(F.date_format("first_day", TITLE_DATE_FORMAT), F.lit(""))
    last = F.coalesce(F.date_format("last_day", TITLE_DATE_FORMAT), F.lit(""))
    return F.concat(F.lit(prefix), first, F.lit(TITLE_SEPARATOR), last)


def selection_measures(selections: DataFrame, cells: DataFrame, title_prefix: str = DEFAULT_TITLE_PREFIX) -> DataFrame:
    """One row per selection with its title and every measure; reads the cells several times."""
    inputs = selection_inputs(selections, cells)
    return inputs.select("selection_id", "account_id", title_column(title_prefix).alias("title"),
                         *[c.alias(k) for k, c in measure_columns().items()])


def selection_equity(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """The equity curve of each selection's own trades, as if they were the account's whole ledger.

    Peaks start at the selection's first day, so balances of earlier or unselected trades never set one.
    The curve runs over days, which are few however many trades a selection has.
    """
    keys = selection_keys(selections, account_spans(cells)).select(
        "selection_id", "account_id", "_month", "trade_type", "trade_outcome", "_lo", "_hi", "directions", "symbols")
    days = match_cells(keys, cells).groupBy("selection_id", "trade_date").agg(
        F.sum("n").cast("bigint").alias("trades"), F.sum("pnl_sum").cast(schemas.MONEY).alias("daily_pnl"),
        F.max("top_balance").cast(schemas.BALANCE).alias("eod_balance"))
    return with_curve(days, ("selection_id",)).select(
        "selection_id", "trade_date", "trades", "daily_pnl", "eod_balance", "peak_balance", "drawdown_abs", "drawdown_pct",
        "cumulative_pnl")


def selection_kpis_by_type(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """Core measures per (selection, trade type) with at least one selected trade of that type."""
    spans = account_spans(cells)
    keys = selection_keys(selections, spans).select(
        "selection_id", "account_id", "_month", "trade_type", "trade_outcome", "_lo", "_hi", "directions", "symbols")
    matched = match_cells(keys, cells)
    per = matched.groupBy("selection_id", "account_id", "trade_type").agg(
        F.sum("n").alias("trades"), F.sum("pnl_sum").alias("pnl_sum"), F.sum("pnl_n").alias("pnl_n"),
        F.sum("pos_sum").alias("pos_sum"), F.sum("neg_sum").alias("neg_sum"),
        F.sum(F.when(F.col("trade_outcome") == "Win", F.col("n"))).alias("wins"))
    units = risk_unit_of_cells(cells).select("account_id", "_neg_sum", "_neg_n")
    j = per.join(units, "account_id", "left")
    avg_r = _mean_in_r("pnl_sum", "pnl_n")
    return j.select(
        "selection_id", "trade_type", F.col("trades").cast("bigint").alias("trades"),
        F.col("pnl_sum").cast(schemas.MONEY).alias("net_pnl"),
        F.coalesce(safe_div(F.col("wins").cast("double"), F.col("trades").cast("double")), F.lit(0.0))
        .alias("win_rate"),
        F.round(safe_div(F.coalesce(F.col("pos_sum"), F.lit(0)).cast(schemas.MONEY),
                         F.abs(F.col("neg_sum")).cast(schemas.MONEY)), 2).cast("decimal(22,2)").alias("profit_factor"),
        F.coalesce(avg_r, F.lit(0)).cast("decimal(22,2)").alias("avg_trade_r"))
