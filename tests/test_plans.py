"""Plan shape: built-in expressions only, few and narrow scans, and no trade-level data funnelled into one partition."""

import os

import pytest

from ledgerlens import session
from ledgerlens.operators import findings, ingest, recovery, selection
from ledgerlens.plans import jobs
from ledgerlens.plans.tables import Landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["silver_trades", "daily_pnl", "performance_metrics", "report_refresh",
                                  "selected_trades", "trades_with_daily", "account_summary"])
def test_no_python_and_no_single_partition(spark, data_dir, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            # Allowed: a global aggregate after map-side partial aggregation, or one row per range partition.
            assert "HashAggregate(keys=[]" in child or "_ll_part" in child, child


SUMMARIES = ["daily_pnl", "equity_curve", "trade_type_pnl", "trade_totals", "performance_metrics", "monthly_pnl",
             "direction_pnl", "symbol_pnl", "account_summary", "grade_metrics", "global_risk_unit"]


@pytest.mark.parametrize("name", SUMMARIES)
def test_summaries_write_nothing_and_read_few_columns(spark, data_dir, monkeypatch, name):
    def no_write(*_):
        raise AssertionError("a summary wrote a table")
    monkeypatch.setattr(session, "scratch_dir", no_write)
    df = getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001"))
    # Export rows are read for the first home of each order and for the rows themselves.
    scans = [c for c in _column_sets(df) if "row_num" in c or "closing_volume_usd" in c]
    assert len(scans) == 2
    assert all("comment" not in c and "label" not in c for c in _column_sets(df))


def _column_sets(df) -> list[set[str]]:
    """The columns that each file scan of the physical plan reads."""
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.inputPlan().collectLeaves() if hasattr(plan, "inputPlan") else plan.collectLeaves()
    return [set(leaves.apply(i).schema().fieldNames()) for i in range(leaves.size())]


@pytest.mark.parametrize("name, rows_read", [("load_exports", 1), ("silver_trades", 1), ("trades_with_daily", 2), ("selected_trades", 0)])
def test_loads_are_planned_once(spark, data_dir, monkeypatch, name, rows_read):
    """The plan of a load, with its two scans of the export rows, is written before they are read for the result.

    Selectable trades are written too, so their result reads no export rows.
    """
    planned = []
    monkeypatch.setattr(ingest, "materialize", lambda df, part: planned.append(_column_sets(df)) or session.materialize(df, part))
    final = _column_sets(getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001")))
    # Landed rows are told from the stored ledger, which has times too, by a column that only they are read for.
    assert [len([c for c in scans if "closing_volume" in c]) for scans in planned] == [2]
    assert len([c for c in final if "row_num" in c and len(c) > 2]) == rows_read


def test_recovery_checks_landed_rows_once(spark, data_dir):
    t = Landing(spark, os.path.join(data_dir, "sf0.001"))
    assert not [f for f in recovery.recovered_exports(t.files, t.rows, t.stored).inputFiles() if "export_rows" in f]


def test_streaks_sort_trades_once(spark):
    """Of the sorts by day, one orders the trades; another would hold them a second time."""
    trades = spark.sql("select id, id % 2 account_id, timestamp_seconds(id) closing_time, if(id < 5, 'Win', 'Loss') trade_outcome, 1.0 net_pnl from range(9)")
    streaks = findings.trade_streaks(trades)
    streaks.collect()
    final = _plan(streaks).split("== Initial Plan ==")[0]
    assert len([line for line in final.splitlines() if " Sort [account_id" in line and ", day" in line]) == 2


def test_measures_read_trades_once(spark, data_dir):
    t = Landing(spark, os.path.join(data_dir, "sf0.001"))
    cells = selection.trade_cells(t.trades())
    assert len([c for c in _column_sets(cells) if "closing_volume_usd" in c]) == 2
    assert not any("closing_volume_usd" in c for c in _column_sets(t.measures()))


def test_rejected_files_count_rows_by_one_column(spark, data_dir):
    scans = _column_sets(jobs.reject_bad_files_job(spark, os.path.join(data_dir, "sf0.001")))
    assert {"source_file"} in scans and not any("order_id" in c for c in scans)


def test_selections_shuffle_no_row_for_each_day(spark):
    days = spark.sql("""select 1L selection_id, d trade_date, trunc(d, 'month') _month, 'Win' trade_outcome, 1L n, 1.0 pnl_sum, 1L pnl_n,
        1.0 pos_sum, 0.0 neg_sum, d first from (select explode(sequence(date'2026-01-01', date'2026-03-31')) d)""")
    summed = selection.sum_matched(days.union(days))
    assert [(r.trades, r.days) for r in summed.collect()] == [(180, 90)]
    assert not [line for line in _plan(summed).splitlines() if "hashpartitioning" in line and "trade_date" in line]


@pytest.mark.parametrize("name", ["measure_calmar", "replay_reports"])
def test_measures_sort_no_cells_and_shuffle_them_once(spark, data_dir, name):
    """Aggregating a struct would sort every pair of a selection and a cell."""
    df = getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001"))
    assert "SortAggregate" not in _plan(df)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert len([line for line in final.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]) == 1


def test_whole_months_and_cut_months_sum_alike(spark):
    """Made-up trades of two months; one selection cuts both months, the other covers them."""
    trades = spark.sql("""select 1L account_id, d trade_date, 'Scalp' trade_type, 'Win' trade_outcome, 'Buy' direction, 'X' symbol, timestamp(d) opening_time,
        cast(2 as decimal(12,4)) net_pnl, cast(if(day(d) = 1, null, day(d)) as decimal(14,4)) balance
        from (select explode(sequence(date'2026-01-01', date'2026-02-28')) d)""")
    saved = spark.sql("""select *, cast(null as array<string>) trade_types, cast(null as array<string>) directions, cast(null as array<string>) outcomes,
        cast(null as array<string>) symbols from values (1L, 1L, date'2026-01-02', date'2026-02-27'), (2L, 1L, null, date'2026-02-28')
        as s(selection_id, account_id, date_from, date_to)""")
    cells = selection.trade_cells(trades)
    got = selection.sum_selected(saved, cells, selection.account_spans(cells)).orderBy("selection_id").collect()
    assert [(r.trades, r.days, r.pnl_sum, str(r.first_day), str(r.last_day)) for r in got] == [
        (57, 57, 114, "2026-01-02", "2026-02-27"), (59, 59, 118, "2026-01-01", "2026-02-28")]
    starts = selection.selection_measures(saved, cells).orderBy("selection_id").collect()
    assert [r.start_balance for r in starts] == [2, None]
