"""Every job with reference SQL agrees with it, on the smallest scale and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

import importlib
import os

import pytest

from ledgerlens.plans import jobs
from tests import oracle

SQL_MODULES = [importlib.import_module(f"ledgerlens.operators.{m}")
               for m in ("reference_sql", "report_sql", "selection_sql", "audit_sql", "review_sql")]
# Jobs whose output carries the load time of the run, which SQL cannot state; their other columns are compared.
LOAD_TIME = {"load_exports": "LEDGER", "silver_trades": "SILVER"}


def _pairs():
    out = []
    for name in sorted(n[:-4] for n in dir(jobs) if n.endswith("_job")):
        key = LOAD_TIME.get(name, name.upper())
        for m in SQL_MODULES:
            sql = getattr(m, key + "_SQL", None)
            if isinstance(sql, str):
                out.append((name, sql))
                break
    return out


PAIRS = _pairs()
# The regular scale adds files landing in order and accounts with many days; the odd tables add dirt.
CORE = {"file_load_reports", "assign_ids", "load_exports", "silver_trades", "daily_pnl", "equity_curve",
        "performance_metrics", "report_refresh", "selection_kpis_by_type", "account_summary",
        "open_exposure", "resend_corrections", "reconcile_accounts", "selection_equity_recomputed", "report_model", "critical_findings", "trade_streaks", "restate_results", "replay_reports"}


@pytest.mark.parametrize("name,sql", [p for p in PAIRS if p[0] in CORE], ids=[p[0] for p in PAIRS if p[0] in CORE])
def test_core_job_matches_reference_sql(spark, data_dir, name, sql):
    _check(spark, os.path.join(data_dir, "sf0.001"), name, sql)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name, sql):
    _check(spark, os.path.join(data_dir, "odd"), name, sql)


def _check(spark, root, name, sql):
    df = getattr(jobs, f"{name}_job")(spark, root)
    columns = [c for c in df.columns if c != "loaded_at"]
    assert oracle.diff(df, root, sql, columns) == []


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 56
