"""Reference SQL (DuckDB dialect) for findings, streaks, monthly drawdowns, restated results and replayed reports."""

from __future__ import annotations

from itertools import combinations

from ..schemas import NUMERIC_COLUMNS
from .reference_sql import EQUITY_SELECT, LEDGER_CTES, _casts, _with, round_div_dec, round_div_int
from .selection_sql import SELECTION_CTES

MONTHLY_DRAWDOWN_SQL = _with(f"""
SELECT account_id, year(trade_date) * 100 + month(trade_date) AS Month_Sort, strftime(min(trade_date), '%b %Y') AS Month_Year,
       min(drawdown_pct) AS max_drawdown_pct, min(drawdown_abs) AS max_drawdown_abs
FROM ({EQUITY_SELECT}) GROUP BY 1, 2""")

_DIMENSIONS = ("trade_type", "direction", "symbol", "day_of_week_num", "opening_hour")
_SEGMENTS = [(d, d, "NULL") for d in _DIMENSIONS] + [(f"{a}+{b}", a, b) for a, b in combinations(_DIMENSIONS, 2)]
_SEGMENT_SUMS = " UNION ALL ".join(f"""
  SELECT account_id, '{name}' AS dimensions, CAST({a} AS VARCHAR) AS value_1, CAST({b} AS VARCHAR) AS value_2, count(*) AS trades,
         sum(net_pnl) AS net_pnl, count(*) FILTER (WHERE trade_outcome = 'Win') AS wins
  FROM hours GROUP BY 1, 3, 4""" for name, a, b in _SEGMENTS)

CRITICAL_FINDINGS_SQL = _with(f"""
, hours AS (SELECT *, hour(opening_time) AS opening_hour FROM silver),
segments AS ({_SEGMENT_SUMS}),
whole AS (SELECT account_id, sum(net_pnl) AS account_pnl FROM silver GROUP BY account_id)
SELECT s.account_id, dimensions, value_1, value_2, trades, CAST(net_pnl AS DECIMAL(22,4)) AS net_pnl,
       CAST({round_div_int('wins * 100', 'trades', 2)} AS DECIMAL(5,2)) AS win_rate_pct,
       CASE WHEN account_pnl < 0 THEN CAST({round_div_dec('net_pnl * 100', 'account_pnl', 1)} AS DECIMAL(22,1)) END AS loss_share_pct
FROM segments s JOIN whole w ON s.account_id = w.account_id WHERE net_pnl < 0
QUALIFY row_number() OVER (PARTITION BY s.account_id, dimensions ORDER BY net_pnl, value_1 NULLS LAST, value_2 NULLS LAST) = 1""")

TRADE_STREAKS_SQL = _with("""
, placed AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY closing_time, id) AS place,
         row_number() OVER (PARTITION BY account_id, trade_outcome ORDER BY closing_time, id) AS place_in_outcome
  FROM silver WHERE closing_time IS NOT NULL),
streaks AS (
  SELECT account_id, trade_outcome, count(*) AS n, CAST(sum(net_pnl) AS DECIMAL(22,4)) AS pnl, min(closing_time) AS first_at,
         max(closing_time) AS last_at, max(place) AS last_place
  FROM placed GROUP BY account_id, trade_outcome, place - place_in_outcome),
longest AS (
  SELECT * FROM streaks WHERE trade_outcome = 'Loss' QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY n DESC, last_place) = 1),
current AS (SELECT * FROM streaks QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY last_place DESC) = 1)
SELECT c.account_id, coalesce(w.n, 0) AS longest_win, coalesce(l.n, 0) AS longest_loss, l.pnl AS loss_pnl, l.first_at AS loss_from,
       l.last_at AS loss_to, c.trade_outcome AS current_outcome, c.n AS current_length
FROM current c LEFT JOIN longest l ON c.account_id = l.account_id
LEFT JOIN (SELECT account_id, max(n) AS n FROM streaks WHERE trade_outcome = 'Win' GROUP BY account_id) w ON c.account_id = w.account_id""")

# Daily P&L and the equity curve, stated over whatever `silver` holds.
_CURVE_CTES = LEDGER_CTES[LEDGER_CTES.index("daily AS ("):]
_NUMBERS = [n for n, _ in NUMERIC_COLUMNS if n != "requested_quantity"]
_LATEST = ", ".join(f"CASE WHEN c.order_id IS NULL THEN s.{n} ELSE c.{n} END AS {n}" for n in _NUMBERS)
_DIFFERS = " OR ".join(f"s.{n} IS DISTINCT FROM c.{n}" for n in _NUMBERS)


def _results(trades: str) -> str:
    return f"""(
  WITH silver AS (SELECT * FROM {trades}), {_CURVE_CTES}
  SELECT t.*, d.max_drawdown_pct FROM (
    SELECT account_id, count(*) AS trades, CAST(sum(net_pnl) AS DECIMAL(22,4)) AS net_pnl,
           CAST({round_div_int("count(*) FILTER (WHERE trade_outcome = 'Win') * 100", 'count(*)', 2)} AS DECIMAL(5,2)) AS win_rate_pct
    FROM silver GROUP BY account_id) t
  JOIN (SELECT account_id, min(drawdown_pct) AS max_drawdown_pct FROM ({EQUITY_SELECT}) GROUP BY account_id) d ON t.account_id = d.account_id)"""


RESTATE_RESULTS_SQL = _with(f"""
, copies AS (
  SELECT order_id, {_casts()} FROM incoming WHERE order_id IS NOT NULL AND reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC, row_num DESC) = 1),
firsts AS (
  SELECT * FROM silver QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY id) = 1),
renumbered AS (
  SELECT s.account_id, s.id, s.opening_time, s.trade_date, s.trade_year, s.trade_month, s.month_name, s.day_of_week_name, s.day_of_week_num,
         s.iso_week, c.order_id IS NOT NULL AND ({_DIFFERS}) AS corrected, {_LATEST}
  FROM firsts s LEFT JOIN copies c ON s.order_id = c.order_id),
restated AS (
  SELECT *, CASE WHEN net_pnl >= balance * 0.005 THEN 'Win' WHEN net_pnl > 0 THEN 'Breakeven' ELSE 'Loss' END AS trade_outcome
  FROM renumbered),
stored_trades AS (SELECT * FROM silver)
SELECT b.account_id, b.trades AS total_trades, coalesce(a.trades, 0) AS restated_trades, b.trades - coalesce(a.trades, 0) AS repeats_removed,
       coalesce(n.corrected, 0) AS corrected_trades, b.net_pnl, a.net_pnl AS restated_net_pnl, b.win_rate_pct,
       a.win_rate_pct AS restated_win_rate_pct, b.max_drawdown_pct, a.max_drawdown_pct AS restated_max_drawdown_pct
FROM {_results('stored_trades')} b LEFT JOIN {_results('restated')} a ON a.account_id = b.account_id
LEFT JOIN (SELECT account_id, count(*) FILTER (WHERE corrected) AS corrected FROM restated GROUP BY account_id) n ON n.account_id = b.account_id""")

_MEASURES = ("net_pnl", "win_rate", "expectancy_r", "profit_factor", "avg_trade_r", "sharpe", "calmar", "recovery_factor")


def _measures(trades: str) -> str:
    """Measures where every selection owns a copy of its account's trades, under its own number."""
    ctes = SELECTION_CTES.replace("FROM selections s", "FROM owners s")
    return f"""(
  WITH silver AS (SELECT * FROM {trades}), owners AS (SELECT * REPLACE (selection_id AS account_id) FROM selections), {_CURVE_CTES} {ctes}
  SELECT m.*, coalesce(p.n, 0) AS trades FROM measures m LEFT JOIN per_sel p ON m.selection_id = p.selection_id)"""


REPLAY_REPORTS_SQL = _with(f"""
, dated AS (
  SELECT t.*, coalesce(n.landed_at, t.loaded_at) AS known_at FROM silver t LEFT JOIN numbered n ON t.id = n.id),
owned AS (
  SELECT t.* REPLACE (s.selection_id AS account_id), t.known_at <= s.created_at AS known
  FROM selections s JOIN dated t ON t.account_id = s.account_id),
known_trades AS (SELECT * FROM owned WHERE known)
SELECT o.selection_id, o.trades AS trades_then, n.trades AS trades_now,
       {', '.join(f'o.{m} AS {m}_then, n.{m} AS {m}_now' for m in _MEASURES)}
FROM {_measures('known_trades')} o JOIN {_measures('owned')} n ON o.selection_id = n.selection_id""")
