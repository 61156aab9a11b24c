"""Reference SQL (DuckDB dialect) for audits, exposure, selection curves and the report's days."""

from __future__ import annotations

from ..schemas import NUMERIC_COLUMNS
from .reference_sql import PERFORMANCE_METRICS_SQL, _casts, _with, round_div_dec
from .selection_sql import SELECTION_CTES

OPEN_EXPOSURE_SQL = _with("""
, spans AS (
  SELECT account_id, trade_date, opening_time, coalesce(closing_volume_usd, 0) AS usd,
         CASE WHEN closing_time > opening_time THEN closing_time END AS until
  FROM silver),
instants AS (SELECT DISTINCT account_id, trade_date, opening_time AS at FROM spans),
held AS (
  SELECT i.account_id, i.trade_date, i.at, count(*) AS n, sum(s.usd) AS usd
  FROM instants i JOIN spans s ON i.account_id = s.account_id
   AND (s.opening_time = i.at OR (s.opening_time < i.at AND s.until > i.at))
  GROUP BY ALL)
SELECT account_id, trade_date, max(n) AS peak_open_trades, CAST(max(usd) AS DECIMAL(22,4)) AS peak_volume_usd
FROM held GROUP BY account_id, trade_date""")

_NAMES = [name for name, _ in NUMERIC_COLUMNS]
_CHANGED = ", ".join(f"CASE WHEN s.{n} IS DISTINCT FROM c.{n} THEN '{n}' END" for n in _NAMES)

RESEND_CORRECTIONS_SQL = _with(f"""
, firsts AS (
  SELECT * FROM ledger WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY id) = 1),
copies AS (
  SELECT order_id, source_file, row_num, {_casts()} FROM incoming WHERE order_id IS NOT NULL AND reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC, row_num DESC) = 1)
SELECT * FROM (
  SELECT s.order_id, s.id, s.account_id, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed,
         s.net_pnl AS stored_net_pnl, c.net_pnl AS latest_net_pnl, c.source_file, c.row_num
  FROM firsts s JOIN copies c ON s.order_id = c.order_id)
WHERE len(changed) > 0""")

RECONCILE_ACCOUNTS_SQL = _with("""
, marked AS (
  SELECT *, order_id IS NOT NULL AND row_number() OVER (PARTITION BY order_id ORDER BY id) > 1 AS repeated FROM silver),
booked AS (
  SELECT account_id, count(*) AS trades, coalesce(sum(net_pnl), 0) AS net_pnl,
         coalesce(sum(net_pnl) FILTER (WHERE repeated), 0) AS repeated_pnl
  FROM marked GROUP BY account_id),
reported AS (
  SELECT account_id, balance FROM silver WHERE closing_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY closing_time DESC, id DESC) = 1),
bad AS (
  SELECT account_id, count(*) AS n FROM (
    SELECT account_id FROM incoming WHERE reason IS NOT NULL
    UNION ALL SELECT account_id FROM legacy_trades WHERE id NOT IN (SELECT id FROM parsed))
  GROUP BY account_id),
summed AS (
  SELECT coalesce(a.account_id, b.account_id) AS account_id, a.starting_deposit, coalesce(b.trades, 0) AS trades,
         CAST(coalesce(b.net_pnl, 0) AS DECIMAL(22,4)) AS net_pnl, CAST(coalesce(b.repeated_pnl, 0) AS DECIMAL(22,4)) AS repeated_pnl
  FROM accounts a FULL JOIN booked b ON a.account_id = b.account_id)
SELECT s.*, coalesce(q.n, 0) AS quarantined_rows, s.starting_deposit + s.net_pnl - s.repeated_pnl AS expected_balance,
       r.balance AS reported_balance, r.balance - (s.starting_deposit + s.net_pnl - s.repeated_pnl) AS gap
FROM summed s LEFT JOIN bad q ON s.account_id = q.account_id LEFT JOIN reported r ON s.account_id = r.account_id""")

SELECTION_EQUITY_RECOMPUTED_SQL = _with(SELECTION_CTES + f"""
, own_days AS (
  SELECT p.selection_id, s.trade_date, count(*) AS trades, CAST(sum(s.net_pnl) AS DECIMAL(22,4)) AS daily_pnl, max(s.balance) AS eod_balance
  FROM picked p JOIN silver s ON p.id = s.id GROUP BY p.selection_id, s.trade_date),
own_curve AS (
  SELECT *, max(eod_balance) OVER w AS peak_balance, CAST(sum(daily_pnl) OVER w AS DECIMAL(22,4)) AS cumulative_pnl
  FROM own_days WINDOW w AS (PARTITION BY selection_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT selection_id, trade_date, trades, daily_pnl, eod_balance, peak_balance, eod_balance - peak_balance AS drawdown_abs,
       CAST({round_div_dec('eod_balance - peak_balance', 'peak_balance', 6)} * 100 AS DECIMAL(22,4)) AS drawdown_pct, cumulative_pnl
FROM own_curve""")

REPORT_MODEL_SQL = _with("""
SELECT d.account_id, d.trade_date, d.total_trades, d.daily_pnl, d.eod_balance, CAST(e.drawdown_pct_raw * 100 AS DECIMAL(22,4)) AS drawdown_pct,
       e.cumulative_pnl, year(c.day) AS "Year", month(c.day) AS Month_Num, monthname(c.day) AS Month_Name, strftime(c.day, '%b') AS Month_Short,
       'Q' || quarter(c.day) AS "Quarter", dayname(c.day) AS Day_Name, isodow(c.day) AS Day_Num,
       (dayofyear(c.day) + dayofweek(date_trunc('year', c.day)) - 1) // 7 + 1 AS Week_Num, year(c.day) * 100 + month(c.day) AS Month_Sort
FROM daily d JOIN equity e ON d.account_id = e.account_id AND d.trade_date = e.trade_date
LEFT JOIN (SELECT CAST(unnest(generate_series(DATE '2026-01-01', make_date(year(current_date), 12, 31), INTERVAL 1 DAY)) AS DATE) AS day) c
  ON d.trade_date = c.day""")

STREAM_REPORT_SQL = f"""
SELECT m.account_id, coalesce(a.appended_rows, 0) AS appended_rows, a.last_file, m.total_trades, m.net_pnl, m.win_rate_pct,
       m.profit_factor, m.max_drawdown_pct, m.max_drawdown_abs
FROM ({PERFORMANCE_METRICS_SQL}) m LEFT JOIN ({_with('''
SELECT account_id, count(*) AS appended_rows, arg_max(source_file, (landed_at, source_file)) AS last_file
FROM numbered GROUP BY account_id''')}) a ON m.account_id = a.account_id"""

INIT_LAYERS_SQL = """
SELECT * FROM (VALUES ('bronze', 'trades', 25, (SELECT count(*) FROM legacy_trades)), ('silver', 'trades', 35, 0), ('gold', 'daily_pnl', 16, 0),
  ('gold', 'equity_curve', 7, 0), ('gold', 'trade_type_pnl', 9, 0), ('gold', 'performance_metrics', 17, 0)) t(layer, table_name, column_count, rows)"""
