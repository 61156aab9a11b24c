"""Reference SQL (DuckDB dialect) for selections, measures, bands and the report card.

Selections are joined to their account's trades directly with every filter
in the join condition, the plain statement of what a selection keeps.
"""

from __future__ import annotations

from .reference_sql import (EQUITY_SELECT, PERFORMANCE_METRICS_CTES, PERFORMANCE_METRICS_SELECT, _with, round_div_dec,
                            round_div_int, scaled)


def _in_list(lst: str, field: str) -> str:
    return f"(s.{lst} IS NULL OR len(s.{lst}) = 0 OR coalesce(list_contains(s.{lst}, t.{field}), false))"


_DATES = ("(s.date_from IS NULL OR t.trade_date >= s.date_from) AND "
          "(s.date_to IS NULL OR t.trade_date <= s.date_to)")

SELECTION_CTES = f"""
, picked AS (
  SELECT s.selection_id, t.* FROM selections s JOIN silver t ON t.account_id = s.account_id
  WHERE {_DATES} AND {_in_list('trade_types', 'trade_type')} AND {_in_list('directions', 'direction')}
    AND {_in_list('outcomes', 'trade_outcome')} AND {_in_list('symbols', 'symbol')}),
sel_days AS (
  SELECT s.selection_id, t.* FROM selections s JOIN ({EQUITY_SELECT.replace('cumulative_pnl', 'cumulative_pnl, daily_pnl')}) t
    ON t.account_id = s.account_id
  WHERE {_DATES}),
units AS (
  SELECT account_id,
         abs(CAST(sum(net_pnl) FILTER (WHERE trade_outcome = 'Loss') AS DOUBLE)
             / nullif(count(net_pnl) FILTER (WHERE trade_outcome = 'Loss'), 0)) AS one_r_outcome,
         sum(net_pnl) FILTER (WHERE net_pnl < 0) AS neg_sum, count(*) FILTER (WHERE net_pnl < 0) AS neg_n
  FROM silver GROUP BY account_id),
per_sel AS (
  SELECT selection_id, count(*) AS n, sum(net_pnl) AS pnl_sum, count(net_pnl) AS pnl_n,
         sum(net_pnl) FILTER (WHERE net_pnl > 0) AS pos_sum, sum(net_pnl) FILTER (WHERE net_pnl < 0) AS neg_sum,
         count(*) FILTER (WHERE trade_outcome = 'Win') AS wins, count(*) FILTER (WHERE trade_outcome = 'Loss') AS losses,
         CAST(sum(net_pnl) FILTER (WHERE trade_outcome = 'Win') AS DOUBLE)
           / nullif(count(net_pnl) FILTER (WHERE trade_outcome = 'Win'), 0) AS avg_win,
         CAST(sum(net_pnl) FILTER (WHERE trade_outcome = 'Loss') AS DOUBLE)
           / nullif(count(net_pnl) FILTER (WHERE trade_outcome = 'Loss'), 0) AS avg_loss,
         arg_min_null(balance, (opening_time, balance IS NULL, balance)) AS start_balance,
         min(trade_date) AS first_day, max(trade_date) AS last_day, count(DISTINCT trade_date) AS days
  FROM picked GROUP BY selection_id),
per_day AS (
  SELECT selection_id, avg(daily_pnl) AS day_mean, stddev_samp(daily_pnl) AS day_sd, count(daily_pnl) AS day_n,
         min(drawdown_pct) AS worst_dd_pct, min(drawdown_abs) AS worst_dd_abs
  FROM sel_days GROUP BY selection_id),
measures AS (
  SELECT s.selection_id,
         'Trading Performance: ' || coalesce(strftime(p.first_day, '%d %b %Y'), '') || ' — '
           || coalesce(strftime(p.last_day, '%d %b %Y'), '') AS title,
         CAST(coalesce(p.pnl_sum, 0) AS DECIMAL(22,4)) AS net_pnl,
         coalesce(CAST(p.wins AS DOUBLE) / nullif(p.n, 0), 0.0) AS win_rate,
         CAST(round(round(coalesce(CAST(p.wins AS DOUBLE) / nullif(p.n, 0), 0.0)
                    * coalesce(coalesce(p.avg_win, 0.0) / nullif(u.one_r_outcome, 0), 0.0)
                  + coalesce(CAST(p.losses AS DOUBLE) / nullif(p.n, 0), 0.0)
                    * coalesce(coalesce(p.avg_loss, 0.0) / nullif(u.one_r_outcome, 0), 0.0), 12), 2) AS DECIMAL(22,2))
           AS expectancy_r,
         CAST({round_div_dec('coalesce(p.pos_sum, 0)', 'abs(p.neg_sum)', 2)} AS DECIMAL(22,2)) AS profit_factor,
         CAST(coalesce({round_div_int(f"{scaled('p.pnl_sum')} * u.neg_n", f"p.pnl_n * abs({scaled('u.neg_sum')})", 2)},
                       0) AS DECIMAL(22,2)) AS avg_trade_r,
         CASE WHEN d.day_n >= 2 THEN round(d.day_mean / nullif(d.day_sd, 0) * sqrt(252), 2) END AS sharpe,
         CAST(CASE WHEN coalesce(p.days, 0) = 0 THEN
                     CASE WHEN d.worst_dd_pct <> 0 THEN 0 END
                   ELSE {round_div_int(f"{scaled('coalesce(p.pnl_sum, 0)')} * 25200 * 10000",
                                       f"{scaled('p.start_balance')} * p.days * abs({scaled('d.worst_dd_pct')})", 2)}
              END AS DECIMAL(22,2)) AS calmar,
         CAST({round_div_dec('coalesce(p.pnl_sum, 0)', 'abs(d.worst_dd_abs)', 2)} AS DECIMAL(22,2)) AS recovery_factor,
         p.start_balance
  FROM selections s LEFT JOIN per_sel p ON s.selection_id = p.selection_id
  LEFT JOIN per_day d ON s.selection_id = d.selection_id
  LEFT JOIN units u ON s.account_id = u.account_id)
"""


def _sel(body: str) -> str:
    return _with(SELECTION_CTES + body)


SELECTED_TRADES_SQL = _sel("SELECT selection_id, id FROM picked")
SELECTED_STARTING_BALANCE_SQL = _sel("SELECT selection_id, start_balance FROM measures")
MEASURE_NET_PNL_SQL = _sel("SELECT selection_id, net_pnl FROM measures")
MEASURE_WIN_RATE_SQL = _sel("SELECT selection_id, win_rate FROM measures")
MEASURE_EXPECTANCY_R_SQL = _sel("SELECT selection_id, expectancy_r FROM measures")
MEASURE_PROFIT_FACTOR_SQL = _sel("SELECT selection_id, profit_factor FROM measures")
MEASURE_AVG_TRADE_R_SQL = _sel("SELECT selection_id, avg_trade_r FROM measures")
MEASURE_SHARPE_SQL = _sel("SELECT selection_id, sharpe FROM measures")
MEASURE_CALMAR_SQL = _sel("SELECT selection_id, calmar FROM measures")
MEASURE_RECOVERY_FACTOR_SQL = _sel("SELECT selection_id, recovery_factor FROM measures")
REPORT_TITLE_SQL = _sel("SELECT selection_id, title FROM measures")

SELECTION_KPIS_BY_TYPE_SQL = _sel(f"""
SELECT p.selection_id, p.trade_type, count(*) AS trades, CAST(sum(p.net_pnl) AS DECIMAL(22,4)) AS net_pnl,
       CAST(count(*) FILTER (WHERE p.trade_outcome = 'Win') AS DOUBLE) / count(*) AS win_rate,
       CAST({round_div_dec('coalesce(sum(p.net_pnl) FILTER (WHERE p.net_pnl > 0), 0)',
                           'abs(sum(p.net_pnl) FILTER (WHERE p.net_pnl < 0))', 2)} AS DECIMAL(22,2)) AS profit_factor,
       CAST(coalesce({round_div_int(f"{scaled('sum(p.net_pnl)')} * any_value(u.neg_n)",
                                    f"count(p.net_pnl) * abs({scaled('any_value(u.neg_sum)')})", 2)}, 0)
            AS DECIMAL(22,2)) AS avg_trade_r
FROM picked p LEFT JOIN units u ON p.account_id = u.account_id
GROUP BY p.selection_id, p.trade_type""")

COLORS = "CASE {b} WHEN 'green' THEN '#2D6A4F' WHEN 'amber' THEN '#C9A84C' WHEN 'red' THEN '#8B1A1A' END"
# Band rules in SQL: (measure, green rule, amber rule or None).
RULES = {
    "net_pnl": ("{v} >= 0", None),
    "win_rate": ("{v} >= 0.55", "{v} >= 0.45"),
    "avg_trade_r": ("{v} >= 0.3", "{v} >= 0"),
    "recovery_factor": ("{v} >= 3", "{v} >= 1"),
    "weekday_pnl": ("{v} > 0", "{v} = 0"),
    "expectancy_r": ("{v} > 0", None),
    "profit_factor": ("{v} >= 1.5", "{v} >= 1"),
    "sharpe": ("{v} >= 2", "{v} >= 1"),
    "calmar": ("{v} >= 3", "{v} >= 1"),
}


def band_sql(rule: str, v: str) -> str:
    green, amber = RULES[rule]
    amber_sql = f"WHEN {amber.format(v=v)} THEN 'amber' " if amber else ""
    return f"(CASE WHEN {v} IS NULL THEN NULL WHEN {green.format(v=v)} THEN 'green' {amber_sql}ELSE 'red' END)"


def _band_query(measure: str) -> str:
    b = band_sql(measure, measure)
    return _sel(f"SELECT selection_id, {measure} AS value, {b} AS band, {COLORS.format(b=b)} AS color FROM measures")


BAND_NET_PNL_SQL = _band_query("net_pnl")
BAND_WIN_RATE_SQL = _band_query("win_rate")
BAND_AVG_TRADE_R_SQL = _band_query("avg_trade_r")
BAND_RECOVERY_FACTOR_SQL = _band_query("recovery_factor")

BAND_RATIOS_SQL = _sel("\nUNION ALL\n".join(
    f"SELECT selection_id, '{m}' AS metric, CAST({m} AS DOUBLE) AS value, "
    f"{band_sql(m, f'CAST({m} AS DOUBLE)')} AS band, {COLORS.format(b=band_sql(m, f'CAST({m} AS DOUBLE)'))} AS color "
    f"FROM measures" for m in ("expectancy_r", "profit_factor", "sharpe", "calmar")))

_WEEKDAY_BAND = band_sql("weekday_pnl", "weekday_pnl")
BAND_WEEKDAY_PNL_SQL = _with(f"""
SELECT account_id, day_of_week_num, weekday_pnl AS value, {_WEEKDAY_BAND} AS band,
       {COLORS.format(b=_WEEKDAY_BAND)} AS color
FROM (SELECT account_id, day_of_week_num, CAST(coalesce(sum(daily_pnl), 0) AS DECIMAL(22,4)) AS weekday_pnl
      FROM daily GROUP BY account_id, day_of_week_num)""")

_CARD = f"""
SELECT selection_id, title, net_pnl, win_rate, expectancy_r, profit_factor, avg_trade_r, sharpe, calmar,
       recovery_factor,
       {band_sql('net_pnl', 'net_pnl')} AS net_pnl_band, {band_sql('win_rate', 'win_rate')} AS win_rate_band,
       {band_sql('avg_trade_r', 'avg_trade_r')} AS avg_trade_r_band,
       {band_sql('recovery_factor', 'recovery_factor')} AS recovery_band,
       {band_sql('expectancy_r', 'expectancy_r')} AS expectancy_band,
       {band_sql('profit_factor', 'profit_factor')} AS profit_factor_band,
       {band_sql('sharpe', 'sharpe')} AS sharpe_band, {band_sql('calmar', 'calmar')} AS calmar_band
FROM measures"""
REPORT_REFRESH_SQL = _sel(_CARD)


def _fmt(v: str) -> str:
    return f"format('{{:,.2f}}', CAST(round(CAST({v} AS DOUBLE), 2) AS DOUBLE))"


FORMAT_KPIS_SQL = _sel(f"""
SELECT selection_id,
       CASE WHEN net_pnl IS NULL THEN NULL WHEN round(net_pnl, 2) < 0 THEN '-$' || {_fmt('abs(net_pnl)')}
            ELSE '$' || {_fmt('net_pnl')} END AS net_pnl_text,
       {_fmt('round(win_rate, 4) * 100')} || '%' AS win_rate_text,
       {_fmt('expectancy_r')} || 'R' AS expectancy_text,
       {_fmt('avg_trade_r')} || 'R' AS avg_trade_r_text,
       {_fmt('profit_factor')} AS profit_factor_text, {_fmt('sharpe')} AS sharpe_text,
       {_fmt('calmar')} AS calmar_text, {_fmt('recovery_factor')} AS recovery_text
FROM measures""")

_GRADES = {  # metric: (good, excellent)
    "win_rate_pct": (45, 55), "expectancy_r": (0, 0.25), "profit_factor": (1, 1.5), "avg_trade_r": (0, 0.3),
    "sharpe_ratio": (1, 2), "calmar_ratio": (1, 3), "recovery_factor": (1, 3),
}


def _grade(metric: str) -> str:
    v = f"CAST({metric} AS DOUBLE)"
    if metric == "net_pnl":
        rule = f"CASE WHEN {v} > 0 THEN 'Good' ELSE 'Below' END"
    elif metric == "max_drawdown_pct":
        rule = f"CASE WHEN abs({v}) < 10 THEN 'Excellent' WHEN abs({v}) < 20 THEN 'Good' ELSE 'Below' END"
    else:
        g, e = _GRADES[metric]
        rule = f"CASE WHEN {v} > {e} THEN 'Excellent' WHEN {v} > {g} THEN 'Good' ELSE 'Below' END"
    return f"SELECT account_id, '{metric}' AS metric, {v} AS value, CASE WHEN {v} IS NULL THEN NULL ELSE {rule} END AS grade FROM graded"


_GRADED = ["net_pnl", "win_rate_pct", "expectancy_r", "profit_factor", "avg_trade_r", "sharpe_ratio",
           "calmar_ratio", "recovery_factor", "max_drawdown_pct"]

GRADE_METRICS_SQL = _with(PERFORMANCE_METRICS_CTES + f"""
, perf AS ({PERFORMANCE_METRICS_SELECT}),
account_r AS (
  SELECT account_id,
         CAST(coalesce({round_div_int(f"{scaled('sum(net_pnl)')} * count(*) FILTER (WHERE net_pnl < 0)",
                                      f"count(net_pnl) * abs({scaled('sum(net_pnl) FILTER (WHERE net_pnl < 0)')})",
                                      2)}, 0) AS DECIMAL(22,2)) AS avg_trade_r
  FROM silver GROUP BY account_id),
graded AS (SELECT p.*, r.avg_trade_r FROM perf p LEFT JOIN account_r r ON p.account_id = r.account_id)
""" + "\nUNION ALL\n".join(_grade(m) for m in _GRADED))
