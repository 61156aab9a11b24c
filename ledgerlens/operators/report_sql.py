"""Reference SQL (DuckDB dialect) for the report-side queries; see `reference_sql`."""

from __future__ import annotations

from .reference_sql import TRADE_TYPE_PNL_SELECT, _with, round_div_dec, round_div_int

_WEEK = "((dayofyear({d}) + dayofweek(date_trunc('year', {d})) - 1) // 7 + 1)"
_HOURS = "((epoch_us(closing_time) - epoch_us(opening_time)) / 3600000000.0)"
_ENRICHED = f"""
SELECT s.*, CAST(isodow(trade_date) AS BIGINT) AS DOW_Number,
       'W' || lpad(CAST({_WEEK.format(d='trade_date')} AS VARCHAR), 2, '0') AS Week_Label,
       strftime(trade_date, '%b %Y') AS Month_Year,
       CAST(year(trade_date) * 100 + month(trade_date) AS BIGINT) AS Month_Sort,
       {_HOURS} AS Duration_Hours_PQ,
       CASE WHEN {_HOURS} IS NULL THEN NULL WHEN {_HOURS} <= 1 THEN 'Scalp' WHEN {_HOURS} <= 24 THEN 'Intra-Day'
            ELSE 'Swing' END AS Trade_Type_PQ,
       CASE WHEN CAST(net_pnl AS DOUBLE) >= CAST(balance AS DOUBLE) * CAST(0.005 AS DOUBLE) THEN 'Win'
            WHEN CAST(net_pnl AS DOUBLE) > 0 THEN 'Breakeven' ELSE 'Loss' END AS Trade_Outcome_PQ
FROM silver s"""

ENRICHED_TRADES_SQL = _with(f"""
SELECT id, DOW_Number, Week_Label, Month_Year, Month_Sort, Duration_Hours_PQ, Trade_Type_PQ, Trade_Outcome_PQ,
       CAST(CASE WHEN Trade_Outcome_PQ = 'Win' THEN 1 ELSE 0 END AS BIGINT) AS Is_Win
FROM ({_ENRICHED})""")

CLASS_MISMATCHES_SQL = _with(f"""
SELECT id, account_id, trade_type, Trade_Type_PQ, trade_outcome, Trade_Outcome_PQ
FROM ({_ENRICHED})
WHERE trade_type IS DISTINCT FROM Trade_Type_PQ OR trade_outcome IS DISTINCT FROM Trade_Outcome_PQ""")

_CALENDAR = f"""
SELECT CAST(d AS DATE) AS "Date", CAST(year(d) AS BIGINT) AS "Year", strftime(d, '%b') AS Month_Short,
       'Q' || CAST(quarter(d) AS VARCHAR) AS Quarter, dayname(d) AS Day_Name,
       CAST({_WEEK.format(d='d')} AS BIGINT) AS Week_Num,
       CAST(year(d) * 100 + month(d) AS BIGINT) AS Month_Sort
FROM generate_series(TIMESTAMP '2026-01-01', CAST(make_date(year(current_date), 12, 31) AS TIMESTAMP),
                     INTERVAL 1 DAY) AS g(d)"""

TRADES_WITH_CALENDAR_SQL = _with(f"""
SELECT s.id, s.account_id, s.trade_date, c."Year", c.Month_Short, c.Quarter, c.Day_Name, c.Week_Num, c.Month_Sort
FROM silver s LEFT JOIN ({_CALENDAR}) c ON s.trade_date = c."Date" """)

TRADES_WITH_DAILY_SQL = _with("""
SELECT s.id, s.account_id, s.trade_date, s.net_pnl, d.total_trades AS day_total_trades, d.daily_pnl AS day_pnl,
       d.eod_balance AS day_eod_balance
FROM silver s LEFT JOIN daily d ON s.account_id = d.account_id AND s.trade_date = d.trade_date""")

TRADES_WITH_TYPE_TOTALS_SQL = _with(f"""
, type_pnl AS ({TRADE_TYPE_PNL_SELECT})
SELECT s.id, s.account_id, s.trade_type, s.net_pnl, t.total_trades AS type_total_trades,
       t.total_pnl AS type_total_pnl, t.win_rate_pct AS type_win_rate_pct
FROM silver s LEFT JOIN type_pnl t ON s.account_id = t.account_id AND s.trade_type = t.trade_type""")

MONTHLY_PNL_SQL = _with("""
SELECT account_id, CAST(year(trade_date) * 100 + month(trade_date) AS BIGINT) AS Month_Sort,
       strftime(min(trade_date), '%b %Y') AS Month_Year, count(*) AS trades,
       CAST(sum(net_pnl) AS DECIMAL(22,4)) AS net_pnl,
       count(*) FILTER (WHERE trade_outcome = 'Win') AS wins,
       count(*) FILTER (WHERE trade_outcome = 'Loss') AS losses,
       count(*) FILTER (WHERE trade_outcome = 'Breakeven') AS breakevens
FROM silver GROUP BY 1, 2""")

PNL_BY_WEEKDAY_SQL = _with("""
SELECT account_id, day_of_week_num, any_value(day_of_week_name) AS day_of_week_name,
       CAST(coalesce(sum(daily_pnl), 0) AS DECIMAL(22,4)) AS weekday_pnl, count(*) AS trading_days
FROM daily GROUP BY account_id, day_of_week_num""")

DIRECTION_PNL_SQL = _with(f"""
SELECT account_id, direction, count(*) AS total_trades, CAST(sum(net_pnl) AS DECIMAL(22,4)) AS total_pnl,
       count(*) FILTER (WHERE trade_outcome = 'Win') AS wins,
       count(*) FILTER (WHERE trade_outcome = 'Loss') AS losses,
       CAST({round_div_int("count(*) FILTER (WHERE trade_outcome = 'Win') * 100", 'count(*)', 2)} AS DECIMAL(5,2))
         AS win_rate_pct
FROM silver GROUP BY account_id, direction""")

SYMBOL_PNL_SQL = _with(f"""
SELECT account_id, symbol, count(*) AS total_trades, CAST(sum(net_pnl) AS DECIMAL(22,4)) AS total_pnl,
       count(*) FILTER (WHERE trade_outcome = 'Win') AS wins,
       count(*) FILTER (WHERE trade_outcome = 'Loss') AS losses,
       CAST({round_div_int("count(*) FILTER (WHERE trade_outcome = 'Win') * 100", 'count(*)', 2)} AS DECIMAL(5,2))
         AS win_rate_pct,
       CAST({round_div_dec('coalesce(sum(net_pnl) FILTER (WHERE net_pnl > 0), 0)',
                           'abs(sum(net_pnl) FILTER (WHERE net_pnl < 0))', 4)} AS DECIMAL(22,4)) AS profit_factor
FROM silver GROUP BY account_id, symbol""")

_SUMMARY = """
SELECT account_id,
       CAST(arg_min_null(balance, (closing_time IS NULL, closing_time, id))
            - arg_min_null(net_pnl, (closing_time IS NULL, closing_time, id)) AS DECIMAL(14,4)) AS opening_balance,
       arg_max_null(balance, (closing_time IS NULL, closing_time, id)) AS final_balance,
       sum(net_pnl) AS net,
       sum(net_pnl) FILTER (WHERE net_pnl > 0) AS pos_sum, count(*) FILTER (WHERE net_pnl > 0) AS pos_n,
       sum(net_pnl) FILTER (WHERE net_pnl < 0) AS neg_sum, count(*) FILTER (WHERE net_pnl < 0) AS neg_n,
       CASE WHEN count(*) FILTER (WHERE trade_type = 'Scalp') = 0 THEN 0
            ELSE sum(net_pnl) FILTER (WHERE trade_type = 'Scalp') END AS scalp,
       CASE WHEN count(*) FILTER (WHERE trade_type = 'Intra-Day') = 0 THEN 0
            ELSE sum(net_pnl) FILTER (WHERE trade_type = 'Intra-Day') END AS intraday,
       CASE WHEN count(*) FILTER (WHERE trade_type = 'Swing') = 0 THEN 0
            ELSE sum(net_pnl) FILTER (WHERE trade_type = 'Swing') END AS swing
FROM silver GROUP BY account_id"""

ACCOUNT_SUMMARY_SQL = _with(f"""
, summary AS ({_SUMMARY}),
averaged AS (
  SELECT *, {round_div_dec('pos_sum', 'pos_n', 4, 4, 0)} AS avg_win,
         {round_div_dec('neg_sum', 'neg_n', 4, 4, 0)} AS avg_loss FROM summary)
SELECT account_id, opening_balance, final_balance,
       CAST({round_div_dec('(final_balance - opening_balance) * 100', 'opening_balance', 2)} AS DECIMAL(22,2))
         AS return_pct,
       CAST({round_div_dec('avg_win', 'abs(avg_loss)', 2)} AS DECIMAL(22,2)) AS win_loss_ratio,
       CAST({round_div_dec('scalp * 100', 'net', 1)} AS DECIMAL(22,1)) AS scalp_share_pct,
       CAST({round_div_dec('intraday * 100', 'net', 1)} AS DECIMAL(22,1)) AS intraday_share_pct,
       CAST({round_div_dec('swing * 100', 'net', 1)} AS DECIMAL(22,1)) AS swing_share_pct
FROM averaged""")

GLOBAL_RISK_UNIT_SQL = _with(f"""
SELECT account_id,
       CAST(abs({round_div_dec("sum(net_pnl) FILTER (WHERE trade_outcome = 'Loss')",
                               "count(net_pnl) FILTER (WHERE trade_outcome = 'Loss')", 4, 4, 0)}) AS DECIMAL(22,4))
         AS one_r_outcome,
       CAST(abs({round_div_dec('sum(net_pnl) FILTER (WHERE net_pnl < 0)',
                               'count(*) FILTER (WHERE net_pnl < 0)', 4, 4, 0)}) AS DECIMAL(22,4)) AS one_r_sign
FROM silver GROUP BY account_id""")

