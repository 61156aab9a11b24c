"""Reference SQL (DuckDB dialect) stating what the ledger and gold queries return.

Each constant is a complete query over tables registered as views under
their stored names (export_files, export_rows, legacy_trades, selections).
They are written independently of the Spark operators, as plain SQL with
window functions, and serve as the tests' second opinion.  Exact ratios are
rounded half away from zero with integer arithmetic, since DuckDB divides
decimals in floating point.
"""

from __future__ import annotations

TIME_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,3})?"


def _part(c: str, i: int) -> str:
    return f"TRY_CAST(string_split_regex({c}, '[/ :.]')[{i}] AS BIGINT)"


def good_time(c: str) -> str:
    """SQL predicate: the text is a good day-first time naming a real instant."""
    d, m, y, h, mi, s = (_part(c, i) for i in range(1, 7))
    return (f"(CASE WHEN {c} IS NULL OR NOT regexp_full_match({c}, '{TIME_PATTERN}') THEN false "
            f"WHEN {m} NOT BETWEEN 1 AND 12 OR {y} < 1 THEN false "
            f"ELSE {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) "
            f"AND {h} < 24 AND {mi} < 60 AND {s} < 60 END)")


def time_micros(c: str) -> str:
    """SQL: epoch microseconds of a good time text (UTC)."""
    d, m, y, h, mi, s = (_part(c, i) for i in range(1, 7))
    frac = f"coalesce(TRY_CAST(rpad(string_split_regex({c}, '[/ :.]')[7], 3, '0') AS BIGINT), 0)"
    return (f"((make_date({y}, {m}, {d}) - DATE '1970-01-01') * CAST(86400000000 AS BIGINT) "
            f"+ (({h} * 60 + {mi}) * 60 + {s}) * CAST(1000000 AS BIGINT) + {frac} * 1000)")


def scaled(x: str, scale: int = 4) -> str:
    """An exact decimal of the given scale as an integer count of its last place."""
    return f"CAST(({x}) * {10 ** scale} AS HUGEINT)"


def round_div_int(num: str, den: str, places: int) -> str:
    """SQL: integer num/den rounded half away from zero to `places`, as an exact decimal; null for 0 or null den."""
    q = (f"sign({num}) * sign({den}) * "
         f"((abs({num}) * {10 ** places} * 2 + abs({den})) // (2 * abs({den})))")
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE CAST({q} AS DECIMAL(38,0)) * CAST(1 / {10 ** places} AS DECIMAL(38,{places})) END)"
            if places else
            f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE CAST({q} AS DECIMAL(38,0)) END)")


def round_div_dec(num: str, den: str, places: int, num_scale: int = 4, den_scale: int = 4) -> str:
    """SQL: exact decimal num/den rounded half away from zero to `places`."""
    # Bring both to integers of a common scale.
    n = scaled(num, num_scale) + (f" * {10 ** (den_scale - num_scale)}" if den_scale > num_scale else "")
    d = scaled(den, den_scale) + (f" * {10 ** (num_scale - den_scale)}" if num_scale > den_scale else "")
    return round_div_int(f"({n})", f"({d})", places)


def _casts() -> str:
    from ..schemas import NUMERIC_COLUMNS
    return ", ".join(f"CAST({n} AS DECIMAL({t.precision},{t.scale})) AS {n}" for n, t in NUMERIC_COLUMNS)


def _fits() -> str:
    from ..schemas import NUMERIC_COLUMNS
    return " AND ".join(f"({n} IS NULL OR TRY_CAST({n} AS DECIMAL({t.precision},{t.scale})) IS NOT NULL)"
                        for n, t in NUMERIC_COLUMNS)


BROKER = ("order_id, symbol, opening_direction, closing_direction, opening_time_raw, closing_time_raw, "
          "entry_price, closing_price, closing_quantity, closing_volume, closing_volume_usd, swap, commission, "
          "gross_pnl, net_pnl, balance, pips, requested_quantity, channel, label, comment")
TEXTS = "order_id, symbol, opening_direction, closing_direction, opening_time_raw, closing_time_raw"

_CHECK = (f"CASE WHEN NOT {good_time('opening_time_raw')} THEN 'opening_time' "
          f"WHEN closing_time_raw IS NOT NULL AND NOT {good_time('closing_time_raw')} THEN 'closing_time' "
          f"WHEN NOT ({_fits()}) THEN 'overflow' END")
_LEDGER_CHECK = (f"CASE WHEN NOT {good_time('opening_time_raw')} THEN 'opening_time' "
                 f"WHEN closing_time_raw IS NOT NULL AND NOT {good_time('closing_time_raw')} THEN 'closing_time' END")

# The load, then silver, daily and the curve, as common table expressions.
LEDGER_CTES = f"""
accepted AS (
  SELECT source_file, landed_at FROM export_files WHERE sheet_name = 'Records' AND column_count = 21),
incoming AS (
  SELECT r.*, a.landed_at, dense_rank() OVER (ORDER BY a.landed_at, a.source_file) AS file_rank,
         {_CHECK} AS reason
  FROM export_rows r JOIN accepted a ON r.source_file = a.source_file),
stored_orders AS (
  SELECT order_id, count(*) AS stored_copies FROM legacy_trades WHERE order_id IS NOT NULL GROUP BY order_id),
first_good AS (
  SELECT order_id, min(file_rank) AS first_rank FROM incoming
  WHERE reason IS NULL AND order_id IS NOT NULL GROUP BY order_id),
planned AS (
  SELECT i.*, (i.order_id IS NULL OR (s.order_id IS NULL AND (g.first_rank IS NULL OR g.first_rank >= i.file_rank)))
         AS is_new
  FROM incoming i LEFT JOIN stored_orders s ON i.order_id = s.order_id
  LEFT JOIN first_good g ON i.order_id = g.order_id),
numbered AS (
  SELECT p.*, (SELECT coalesce(max(id), 0) FROM legacy_trades)
              + row_number() OVER (ORDER BY landed_at, source_file, row_num) AS id
  FROM planned p WHERE is_new AND reason IS NULL),
ledger AS (
  SELECT id, {BROKER}, loaded_at, source_file, account_id FROM legacy_trades
  UNION ALL
  SELECT id, {TEXTS}, {_casts().split(', CAST(requested_quantity')[0]},
         CAST(requested_quantity AS DECIMAL(10,4)) AS requested_quantity, channel, label, comment,
         CAST(NULL AS TIMESTAMPTZ) AS loaded_at, source_file, account_id
  FROM numbered),
parsed AS (
  SELECT l.*, {time_micros('opening_time_raw')} AS open_us,
         CASE WHEN closing_time_raw IS NOT NULL THEN {time_micros('closing_time_raw')} END AS close_us
  FROM ledger l
  WHERE {good_time('opening_time_raw')} AND (closing_time_raw IS NULL OR {good_time('closing_time_raw')})),
silver AS (
  SELECT id, order_id, symbol, trim(opening_direction, ' ') AS direction,
         trim(closing_direction, ' ') AS closing_direction,
         make_timestamp(open_us) AS opening_time, make_timestamp(close_us) AS closing_time,
         entry_price, closing_price, closing_quantity, closing_volume, closing_volume_usd, swap, commission,
         gross_pnl, net_pnl, balance, pips, channel,
         CAST(make_timestamp(open_us) AS DATE) AS trade_date,
         CAST(year(make_timestamp(open_us)) AS INTEGER) AS trade_year,
         CAST(month(make_timestamp(open_us)) AS INTEGER) AS trade_month,
         rpad(monthname(make_timestamp(open_us)), 9, ' ') AS month_name,
         CAST(dayofweek(make_timestamp(open_us)) AS INTEGER) AS day_of_week_num,
         rpad(dayname(make_timestamp(open_us)), 9, ' ') AS day_of_week_name,
         CAST(week(make_timestamp(open_us)) AS INTEGER) AS iso_week,
         CAST(quarter(make_timestamp(open_us)) AS INTEGER) AS trade_quarter,
         CAST({round_div_int('(close_us - open_us)', '3600000000', 4)} AS DECIMAL(14,4)) AS trade_duration_hours,
         CASE WHEN close_us IS NULL THEN 'Swing' WHEN close_us - open_us <= 3600000000 THEN 'Scalp'
              WHEN close_us - open_us <= 86400000000 THEN 'Intra-Day' ELSE 'Swing' END AS trade_type,
         CASE WHEN net_pnl >= balance * 0.005 THEN 'Win' WHEN net_pnl > 0 THEN 'Breakeven' ELSE 'Loss' END
           AS trade_outcome,
         CAST(abs(closing_price - entry_price) AS DECIMAL(13,5)) AS price_move,
         CAST(closing_price - entry_price AS DECIMAL(13,5)) AS price_delta,
         loaded_at, source_file, account_id
  FROM parsed),
daily AS (
  SELECT account_id, trade_date, any_value(trade_year) AS trade_year, any_value(trade_month) AS trade_month,
         any_value(month_name) AS month_name, any_value(day_of_week_name) AS day_of_week_name,
         any_value(day_of_week_num) AS day_of_week_num, any_value(iso_week) AS iso_week,
         count(*) AS total_trades, CAST(sum(net_pnl) AS DECIMAL(22,4)) AS daily_pnl,
         count(*) FILTER (WHERE trade_outcome = 'Win') AS wins,
         count(*) FILTER (WHERE trade_outcome = 'Loss') AS losses,
         count(*) FILTER (WHERE trade_outcome = 'Breakeven') AS breakevens,
         CAST(coalesce(sum(net_pnl) FILTER (WHERE net_pnl > 0), 0) AS DECIMAL(22,4)) AS gross_profit,
         CAST(coalesce(sum(net_pnl) FILTER (WHERE net_pnl < 0), 0) AS DECIMAL(22,4)) AS gross_loss,
         max(balance) AS eod_balance,
         arg_max_null(balance, (opening_time, id)) AS last_balance
  FROM silver GROUP BY account_id, trade_date),
curve AS (
  SELECT d.*, max(eod_balance) OVER w AS peak_balance, CAST(sum(daily_pnl) OVER w AS DECIMAL(22,4)) AS cumulative_pnl
  FROM daily d
  WINDOW w AS (PARTITION BY account_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
equity AS (
  SELECT account_id, trade_date, eod_balance, peak_balance,
         CAST(eod_balance - peak_balance AS DECIMAL(14,4)) AS drawdown_abs,
         CAST({round_div_dec('eod_balance - peak_balance', 'peak_balance', 6)} AS DECIMAL(22,6))
           AS drawdown_pct_raw,
         cumulative_pnl, daily_pnl
  FROM curve)
"""


def _with(body: str) -> str:
    return f"WITH {LEDGER_CTES.strip()}\n{body}"


# Drawdown % is rounded to 4 places of a percentage: scale the 6-place fraction by 100.
EQUITY_SELECT = """
SELECT account_id, trade_date, eod_balance, peak_balance, drawdown_abs,
       CAST(drawdown_pct_raw * 100 AS DECIMAL(22,4)) AS drawdown_pct, cumulative_pnl
FROM equity"""

READ_EXPORTS_SQL = f"""
SELECT r.* FROM export_rows r
WHERE r.source_file IN (SELECT source_file FROM export_files WHERE sheet_name = 'Records' AND column_count = 21)"""

REJECT_BAD_FILES_SQL = """
SELECT f.source_file, f.account_id,
       CASE WHEN f.sheet_name IS DISTINCT FROM 'Records' THEN 'sheet' ELSE 'columns' END AS reason,
       f.column_count, (SELECT count(*) FROM export_rows r WHERE r.source_file = f.source_file) AS rows
FROM export_files f
WHERE f.sheet_name IS DISTINCT FROM 'Records' OR f.column_count IS DISTINCT FROM 21"""

QUARANTINE_BAD_ROWS_SQL = _with(f"""
SELECT 'export' AS origin, source_file, row_num, CAST(NULL AS BIGINT) AS id, order_id, reason
FROM incoming WHERE reason IS NOT NULL
UNION ALL
SELECT 'ledger', source_file, CAST(NULL AS INTEGER), id, order_id, {_LEDGER_CHECK}
FROM legacy_trades WHERE {_LEDGER_CHECK} IS NOT NULL""")

NEW_TRADES_SQL = _with("""
SELECT source_file, row_num, order_id, account_id FROM incoming i
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM stored_orders)""")

DUPLICATE_TRADES_SQL = _with("""
SELECT i.source_file, i.row_num, i.order_id, i.account_id, s.stored_copies
FROM incoming i JOIN stored_orders s ON i.order_id = s.order_id""")

PRELOAD_REPORT_SQL = _with("""
SELECT total_in_file, total_in_database, total_new, total_duplicates,
       CASE WHEN total_new = 0 THEN 'no_new' WHEN total_duplicates = 0 THEN 'all_new' ELSE 'mixed' END AS status
FROM (SELECT count(*) AS total_in_file,
             (SELECT count(*) FROM legacy_trades) AS total_in_database,
             count(*) FILTER (WHERE s.order_id IS NULL) AS total_new,
             count(*) FILTER (WHERE s.order_id IS NOT NULL) AS total_duplicates
      FROM incoming i LEFT JOIN stored_orders s ON i.order_id = s.order_id)""")

FILE_LOAD_REPORTS_SQL = _with("""
, per_file AS (
  SELECT a.landed_at, a.source_file,
         count(p.row_num) AS total_in_file,
         count(p.row_num) FILTER (WHERE p.is_new) AS total_new,
         count(p.row_num) FILTER (WHERE NOT p.is_new) AS total_duplicates,
         count(p.row_num) FILTER (WHERE p.is_new AND p.reason IS NULL) AS appended
  FROM accepted a LEFT JOIN planned p ON a.source_file = p.source_file
  GROUP BY a.landed_at, a.source_file)
SELECT row_number() OVER (ORDER BY landed_at, source_file) AS load_seq, source_file, total_in_file,
       (SELECT count(*) FROM legacy_trades)
         + coalesce(sum(appended) OVER (ORDER BY landed_at, source_file
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS total_in_database,
       total_new, total_duplicates, appended,
       CASE WHEN total_new = 0 THEN 'no_new' WHEN total_duplicates = 0 THEN 'all_new' ELSE 'mixed' END AS status
FROM per_file""")

ASSIGN_IDS_SQL = _with("SELECT source_file, row_num, id FROM numbered")

PARSE_TRADE_TIMES_SQL = _with("SELECT id, opening_time, closing_time FROM silver")

TRADE_DATE_PARTS_SQL = _with("""
SELECT id, trade_date, trade_year, trade_month, month_name, day_of_week_num, day_of_week_name, iso_week,
       trade_quarter FROM silver""")

CLASSIFY_TRADES_SQL = _with("SELECT id, trade_duration_hours, trade_type, trade_outcome FROM silver")

DAILY_PNL_SQL = _with("""
SELECT account_id, trade_date, trade_year, trade_month, month_name, day_of_week_name, day_of_week_num, iso_week,
       total_trades, daily_pnl, wins, losses, breakevens, gross_profit, gross_loss, eod_balance FROM daily""")

EQUITY_CURVE_SQL = _with(EQUITY_SELECT)

EQUITY_CURVE_LAST_BALANCE_SQL = _with(f"""
, last_curve AS (
  SELECT account_id, trade_date, last_balance AS eod_balance, daily_pnl,
         max(last_balance) OVER w AS peak_balance, CAST(sum(daily_pnl) OVER w AS DECIMAL(22,4)) AS cumulative_pnl
  FROM daily
  WINDOW w AS (PARTITION BY account_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT account_id, trade_date, eod_balance, peak_balance,
       CAST(eod_balance - peak_balance AS DECIMAL(14,4)) AS drawdown_abs,
       CAST(CAST({round_div_dec('eod_balance - peak_balance', 'peak_balance', 6)} AS DECIMAL(22,6)) * 100
            AS DECIMAL(22,4)) AS drawdown_pct,
       cumulative_pnl
FROM last_curve""")

TRADE_TYPE_PNL_SELECT = f"""
SELECT account_id, trade_type, count(*) AS total_trades, CAST(sum(net_pnl) AS DECIMAL(22,4)) AS total_pnl,
       count(*) FILTER (WHERE trade_outcome = 'Win') AS wins,
       count(*) FILTER (WHERE trade_outcome = 'Loss') AS losses,
       CAST({round_div_int("count(*) FILTER (WHERE trade_outcome = 'Win') * 100", 'count(*)', 2)}
            AS DECIMAL(5,2)) AS win_rate_pct,
       CAST({round_div_dec('sum(net_pnl)', 'count(net_pnl)', 4, 4, 0)} AS DECIMAL(22,4)) AS avg_pnl,
       CAST({round_div_dec('coalesce(sum(net_pnl) FILTER (WHERE net_pnl > 0), 0)',
                           'abs(sum(net_pnl) FILTER (WHERE net_pnl < 0))', 4)} AS DECIMAL(22,4)) AS profit_factor
FROM silver GROUP BY account_id, trade_type"""
TRADE_TYPE_PNL_SQL = _with(TRADE_TYPE_PNL_SELECT)

_TOTALS = f"""
SELECT account_id, count(*) AS total_trades, CAST(sum(net_pnl) AS DECIMAL(22,4)) AS net_pnl,
       count(*) FILTER (WHERE trade_outcome = 'Win') AS wins,
       count(*) FILTER (WHERE trade_outcome = 'Loss') AS losses,
       count(*) FILTER (WHERE trade_outcome = 'Breakeven') AS breakevens,
       CAST(coalesce(sum(net_pnl) FILTER (WHERE net_pnl > 0), 0) AS DECIMAL(22,4)) AS gross_profit,
       CAST(abs(coalesce(sum(net_pnl) FILTER (WHERE net_pnl < 0), 0)) AS DECIMAL(22,4)) AS gross_loss,
       CAST({round_div_dec('sum(net_pnl)', 'count(net_pnl)', 4, 4, 0)} AS DECIMAL(22,4)) AS avg_trade_pnl,
       CAST({round_div_dec('sum(net_pnl) FILTER (WHERE net_pnl > 0)', 'count(*) FILTER (WHERE net_pnl > 0)', 4, 4, 0)}
            AS DECIMAL(22,4)) AS avg_win,
       CAST({round_div_dec('sum(net_pnl) FILTER (WHERE net_pnl < 0)', 'count(*) FILTER (WHERE net_pnl < 0)', 4, 4, 0)}
            AS DECIMAL(22,4)) AS avg_loss,
       CAST(sum(net_pnl) FILTER (WHERE net_pnl > 0) AS DOUBLE)
         / count(*) FILTER (WHERE net_pnl > 0) AS avg_win_raw,
       CAST(sum(net_pnl) FILTER (WHERE net_pnl < 0) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE net_pnl < 0), 0) AS avg_loss_raw,
       arg_min_null(balance, (opening_time IS NULL, opening_time, id)) AS starting_balance,
       arg_min(id, (opening_time IS NULL, opening_time, id)) AS first_trade_id
FROM silver GROUP BY account_id"""

TRADE_TOTALS_SQL = _with(f"""
SELECT account_id, total_trades, net_pnl, wins, losses, breakevens, gross_profit, gross_loss, avg_trade_pnl,
       avg_win, avg_loss FROM ({_TOTALS})""")

DAILY_STATS_SQL = _with("""
SELECT account_id, count(*) AS trading_days, avg(daily_pnl) AS avg_daily_pnl,
       stddev_samp(daily_pnl) AS stddev_daily_pnl FROM daily GROUP BY account_id""")

MAX_DRAWDOWN_SQL = _with(f"""
SELECT account_id, min(drawdown_pct) AS max_drawdown_pct, min(drawdown_abs) AS max_drawdown_abs
FROM ({EQUITY_SELECT}) GROUP BY account_id""")

TRADING_DAYS_SQL = _with("SELECT account_id, count(DISTINCT trade_date) AS trading_days FROM silver GROUP BY account_id")

STARTING_BALANCE_SQL = _with(f"SELECT account_id, first_trade_id, starting_balance FROM ({_TOTALS})")

PERFORMANCE_METRICS_CTES = f"""
, totals AS ({_TOTALS}),
days AS (
  SELECT e.account_id, count(*) AS trading_days, avg(daily_pnl) AS avg_daily_pnl,
         stddev_samp(daily_pnl) AS stddev_daily_pnl,
         min(CAST(drawdown_pct_raw * 100 AS DECIMAL(22,4))) AS max_drawdown_pct,
         min(drawdown_abs) AS max_drawdown_abs
  FROM equity e GROUP BY e.account_id)
"""
PERFORMANCE_METRICS_SELECT = f"""
SELECT t.account_id, total_trades, net_pnl, wins, losses, breakevens, gross_profit, gross_loss,
       CAST({round_div_int('wins * 100', 'total_trades', 2)} AS DECIMAL(5,2)) AS win_rate_pct,
       CAST({round_div_dec('gross_profit', 'gross_loss', 4)} AS DECIMAL(22,4)) AS profit_factor,
       round(round((CAST(wins AS DOUBLE) / total_trades * coalesce(avg_win_raw, 0.0)
              + CAST(losses AS DOUBLE) / total_trades * avg_loss_raw) / nullif(abs(avg_loss_raw), 0), 12), 4)
         AS expectancy_r,
       avg_trade_pnl,
       round(avg_daily_pnl / nullif(stddev_daily_pnl, 0) * sqrt(252), 4) AS sharpe_ratio,
       CAST({round_div_int(f"{scaled('net_pnl')} * 252000000",
                           f"{scaled('starting_balance')} * trading_days * abs({scaled('max_drawdown_pct')})", 4)} AS DOUBLE) AS calmar_ratio,
       CAST({round_div_dec('net_pnl', 'abs(max_drawdown_abs)', 4)} AS DECIMAL(22,4)) AS recovery_factor,
       max_drawdown_pct, max_drawdown_abs
FROM totals t JOIN days d ON t.account_id = d.account_id"""
PERFORMANCE_METRICS_SQL = _with(PERFORMANCE_METRICS_CTES + PERFORMANCE_METRICS_SELECT)

CHECK_PRIMARY_KEY_SQL = _with("SELECT id, count(*) AS copies FROM ledger GROUP BY id HAVING id IS NULL OR count(*) > 1")

STORED_ORDER_REPEATS_SQL = _with("""
SELECT order_id, arg_min(account_id, id) AS account_id, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM ledger WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2""")

SILVER_SQL = _with("SELECT * FROM silver")
LEDGER_SQL = _with("SELECT * FROM ledger")

ETL_RUN_SQL = _with(f"""
SELECT (SELECT count(*) FROM ledger) AS bronze_rows,
       (SELECT count(*) FROM numbered) AS appended_rows,
       (SELECT count(*) FROM incoming WHERE reason IS NOT NULL)
         + (SELECT count(*) FROM legacy_trades WHERE {_LEDGER_CHECK} IS NOT NULL) AS quarantined_rows,
       (SELECT count(*) FROM export_files
        WHERE sheet_name IS DISTINCT FROM 'Records' OR column_count IS DISTINCT FROM 21) AS rejected_files,
       (SELECT count(*) FROM silver) AS silver_rows,
       (SELECT count(*) FROM daily) AS daily_rows""")

REFRESH_LAYERS_SQL = PERFORMANCE_METRICS_SQL

WRITE_CLUSTERED_SQL = _with("SELECT trade_year, trade_month, count(*) AS rows FROM silver GROUP BY 1, 2")

JDBC_ROUNDTRIP_SQL = _with("""
SELECT account_id, count(*) AS rows, CAST(coalesce(sum(net_pnl), 0) AS DECIMAL(22,4)) AS net_pnl, max(id) AS max_id
FROM ledger GROUP BY account_id""")

# The first build uses the stored ledger alone: the same chain with no landed rows.
_STORED_ONLY_CTES = LEDGER_CTES.replace("FROM export_rows r JOIN accepted a",
                                        "FROM (SELECT * FROM export_rows WHERE false) r JOIN accepted a")
assert _STORED_ONLY_CTES != LEDGER_CTES

BOOTSTRAP_FROM_LEDGER_SQL = f"""WITH {_STORED_ONLY_CTES.strip()}
SELECT l.account_id, l.ledger_rows, coalesce(s.silver_rows, 0) AS silver_rows,
       coalesce(d.daily_rows, 0) AS daily_rows, s.net_pnl
FROM (SELECT account_id, count(*) AS ledger_rows FROM legacy_trades GROUP BY account_id) l
LEFT JOIN (SELECT account_id, count(*) AS silver_rows, CAST(sum(net_pnl) AS DECIMAL(22,4)) AS net_pnl
           FROM silver GROUP BY account_id) s ON l.account_id = s.account_id
LEFT JOIN (SELECT account_id, count(*) AS daily_rows FROM daily GROUP BY account_id) d
  ON l.account_id = d.account_id"""
