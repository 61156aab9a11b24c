"""Account-wise rebuilds, recovered trades and the tables of a new store."""

import os
import tempfile
from pathlib import Path

import pytest

from ledgerlens import schemas
from ledgerlens.plans import pipeline
from ledgerlens.sources.layers import DERIVED_TABLES, LayerStore
from ledgerlens.streaming.ingest import ingest_stream
from tests.ledgers import export_file, export_row, ledger_row


def new_store(spark):
    return LayerStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def published(store):
    return {name: sorted(map(str, store.read_layer(name).select(*sorted(store.read_layer(name).columns)).collect())) for name in DERIVED_TABLES}


def test_stream_rebuilds_touched_accounts_only(spark):
    base, store, registered = Path(tempfile.mkdtemp(prefix="stream-", dir="/tmp")), new_store(spark), []
    pipeline.bootstrap(store, spark.createDataFrame(
        [ledger_row(i, "12/03/2026 10:00:00", "12/03/2026 11:00:00", "5.00", "100.00", account_id=i) for i in (1, 2, 3)], schemas.LEDGER_SCHEMA))
    first = pipeline.refresh_layers(store)

    def land(name, hour, account, *orders, **cells):
        registered.append(export_file(name, hour, account_id=account))
        rows = [export_row(name, 2 + i, order, account_id=account, **cells) for i, order in enumerate(orders)]
        spark.createDataFrame(rows, schemas.EXPORT_ROW_SCHEMA).coalesce(1).write.parquet(str(base / "landing" / name))

    files = lambda: spark.createDataFrame(registered, schemas.EXPORT_FILE_SCHEMA)

    def run():
        ingest_stream(spark, str(base / "landing" / "*"), files, store, str(base / "checkpoint"), refresh=True)
        return {r.account_id: r.run for r in store.account_runs(store.latest_run()).collect()}

    land("a", 5, 2, "A", "B", net=-9.0, balance=91.0)
    second = run()
    assert second == {1: first, 2: store.latest_run(), 3: first}
    # A late file: its trades are older than all others, and one order is known.
    land("b", 1, 3, "OID3", "C", open_raw="01/01/2025 10:00:00", close_raw="01/01/2025 10:30:00", balance=900.0)
    land("c", 6, 4, "D")

    # A batch that fails after its rows are stored leaves the published tables as they were, and is done again.
    tables, before, write_tables = published(store), store.latest_run(), pipeline.write_tables
    with pytest.MonkeyPatch.context() as patch:
        def stop(*_):
            raise OSError("lost")
        patch.setattr(pipeline, "write_tables", stop)
        with pytest.raises(Exception, match="lost"):
            run()
    assert pipeline.write_tables is write_tables and store.latest_run() == before and published(store) == tables
    third = run()
    assert third == {1: first, 2: second[2], 3: store.latest_run(), 4: store.latest_run()}
    assert store.bronze().count() == 7

    report = {r.account_id: (r.appended_rows, r.last_file, r.total_trades) for r in pipeline.stream_report(store, files()).collect()}
    assert report == {1: (0, None, 1), 2: (2, "a", 3), 3: (1, "b", 2), 4: (1, "c", 1)}
    incremental = published(store)
    pipeline.refresh_layers(store)
    assert published(store) == incremental


def test_many_runs_end_in_a_whole_rebuild(spark, monkeypatch):
    monkeypatch.setattr(pipeline, "MAX_RUNS", 2)
    monkeypatch.setattr(pipeline, "FEW_ACCOUNTS", 0)
    store = new_store(spark)
    pipeline.bootstrap(store, spark.createDataFrame(
        [ledger_row(i, "12/03/2026 10:00:00", None, "5.00", "100.00", account_id=i) for i in (1, 2)], schemas.LEDGER_SCHEMA))
    pipeline.refresh_layers(store)
    one = spark.createDataFrame([(1,)], "account_id long")
    assert pipeline.refresh_accounts(store, one.limit(0)) == store.latest_run()
    tables = published(store)
    assert store.account_runs(pipeline.refresh_accounts(store, one)) is not None
    assert published(store) == tables
    assert store.account_runs(pipeline.refresh_accounts(store, one)) is None
    assert published(store) == tables


def test_recovered_trades_reach_all_tables(spark):
    store, year_first = new_store(spark), "2026-3-12 9:00:00.5"
    ledger = [ledger_row(10, "12/03/2026 10:00:00", None, "1.00", "100.00", "A"), ledger_row(11, year_first, "12/03/2026 11:00:00", "2.00", "102.00", "B"),
              ledger_row(12, "2026-02-30 09:00:00", None, "4.00", "1.00", "C")]
    files = spark.createDataFrame([export_file("late", 9), export_file("early", 3), export_file("bad", 4, sheet="Sheet1")], schemas.EXPORT_FILE_SCHEMA)
    rows = spark.createDataFrame([
        export_row("late", 2, "E", open_raw=year_first), export_row("early", 3, "E", open_raw=year_first, close_raw="2026-03-12 10:00:00"),
        export_row("early", 2, "F", close_raw="2026-03-13 00:00:00"), export_row("early", 4, "B", open_raw=year_first),
        export_row("early", 5, "G", open_raw=year_first, closing_volume=1e9), export_row("early", 6, None, open_raw=year_first),
        export_row("early", 7, "H", open_raw=year_first, close_raw="never"), export_row("bad", 2, "I", open_raw=year_first),
        export_row("early", 8, "J")], schemas.EXPORT_ROW_SCHEMA)
    pipeline.bootstrap(store, spark.createDataFrame(ledger, schemas.LEDGER_SCHEMA))
    pipeline.load_batch(store, files, rows, "load-0000000000")
    assert {r.order_id: r.id for r in store.bronze().where("id > 12").collect()} == {"J": 13}
    got = sorted((r.id, r.origin, r.source_file, r.row_num, r.order_id, r.opening_time.second) for r in pipeline.recover_trades(store, files, rows).collect())
    assert got == [(11, "ledger", "golden.xlsx", None, "B", 0), (14, "export", "early", 2, "F", 9), (15, "export", "early", 3, "E", 0),
                   (16, "export", "early", 6, None, 0)]
    assert {r.id for r in store.read_layer("silver_trades").collect()} == {10, 11, 13, 14, 15, 16}
    assert store.read_layer("performance_metrics").first().total_trades == 6
    # Later rebuilds keep them.
    pipeline.refresh_accounts(store, spark.createDataFrame([(1,)], "account_id long"))
    assert store.read_layer("silver_trades").count() == 6
