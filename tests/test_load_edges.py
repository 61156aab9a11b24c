"""Load semantics on tiny landings: order of files, repeats, blank ids, rejects and quarantine."""

import pytest

from ledgerlens import schemas
from ledgerlens.operators import checks, ingest
from ledgerlens.sources import exports
from tests.ledgers import export_file, export_row, ledger_row


def _files(spark, rows):
    return spark.createDataFrame(rows, schemas.EXPORT_FILE_SCHEMA)


def _rows(spark, rows):
    return spark.createDataFrame(rows, schemas.EXPORT_ROW_SCHEMA)


def _ledger(spark, order_ids):
    rows = [ledger_row(i + 1, "10/03/2026 10:00:00", "10/03/2026 11:00:00", "1.00", "1000.00", order_id=o)
            for i, o in enumerate(order_ids)]
    return spark.createDataFrame(rows, schemas.LEDGER_SCHEMA)


def test_preload_report_mixed(spark):
    files = _files(spark, [export_file("f1.xlsx", 1)])
    rows = _rows(spark, [export_row("f1.xlsx", 2, "B"), export_row("f1.xlsx", 3, "C"),
                         export_row("f1.xlsx", 4, "C"), export_row("f1.xlsx", 5, None)])
    r = ingest.preload_report(files, rows, _ledger(spark, ["A", "B"])).first()
    assert (r.total_in_file, r.total_in_database, r.total_new, r.total_duplicates, r.status) == (4, 2, 3, 1, "mixed")


def test_files_load_in_turn(spark):
    files = _files(spark, [export_file("later.xlsx", 5), export_file("first.xlsx", 1)])
    rows = _rows(spark, [export_row("first.xlsx", 2, "A"), export_row("first.xlsx", 3, "B"),
                         export_row("later.xlsx", 2, "B"), export_row("later.xlsx", 3, "C")])
    empty = spark.createDataFrame([], schemas.LEDGER_SCHEMA)
    appended = ingest.load_exports(files, rows, empty).collect()
    assert sorted((r.order_id, r.id, r.source_file) for r in appended) == [
        ("A", 1, "first.xlsx"), ("B", 2, "first.xlsx"), ("C", 3, "later.xlsx")]
    reports = {r.source_file: r for r in ingest.file_load_reports(files, rows, empty).collect()}
    assert (reports["first.xlsx"].load_seq, reports["first.xlsx"].appended) == (1, 2)
    later = reports["later.xlsx"]
    assert (later.load_seq, later.total_in_database, later.total_new, later.total_duplicates) == (2, 2, 1, 1)


def test_second_load_adds_only_blank_ids(spark):
    files = _files(spark, [export_file("f1.xlsx", 1)])
    rows = _rows(spark, [export_row("f1.xlsx", 2, "A"), export_row("f1.xlsx", 3, None)])
    first = ingest.load_exports(files, rows, spark.createDataFrame([], schemas.LEDGER_SCHEMA))
    again = ingest.load_exports(files, rows, first)
    assert [(r.order_id, r.id) for r in again.collect()] == [(None, 3)]


def test_rejects_and_quarantine(spark):
    files = _files(spark, [export_file("ok.xlsx", 1), export_file("wide.xlsx", 2, columns=22),
                           export_file("sheet.xlsx", 3, sheet="Sheet1")])
    rows = _rows(spark, [
        export_row("ok.xlsx", 2, "A"),
        export_row("ok.xlsx", 3, "B", closing_volume=1234567.0),      # too large for decimal(10,4)
        export_row("ok.xlsx", 4, "C", open_raw="31/02/2026 10:00:00"),  # impossible date
        export_row("ok.xlsx", 5, "D", close_raw="nan"),
        export_row("wide.xlsx", 2, "E")])
    empty = spark.createDataFrame([], schemas.LEDGER_SCHEMA)
    rejected = {r.source_file: (r.reason, r.rows) for r in exports.reject_bad_files(files, rows).collect()}
    assert rejected == {"wide.xlsx": ("columns", 1), "sheet.xlsx": ("sheet", 0)}
    bad = {r.row_num: r.reason for r in ingest.quarantine_bad_rows(files, rows, empty).collect()}
    assert bad == {3: "overflow", 4: "opening_time", 5: "closing_time"}
    assert [r.order_id for r in ingest.load_exports(files, rows, empty).collect()] == ["A"]


@pytest.mark.parametrize("partitions", ["1", "3", "13"])
def test_load_does_not_depend_on_partitioning(spark, data_dir, partitions):
    from ledgerlens.plans.tables import Landing
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        ids = Landing(spark, f"{data_dir}/odd").numbered().select("source_file", "row_num", "id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len({r.id for r in ids}) == len(ids)
    key = sorted((r.source_file, r.row_num, r.id) for r in ids)
    global _FIRST
    if "_FIRST" not in globals():
        _FIRST = key
    assert key == _FIRST


def test_key_check(spark):
    ledger = _ledger(spark, ["A", "A", "B"])
    dup = ledger.unionByName(ledger.limit(1))
    assert [(r.id, r.copies) for r in checks.check_primary_key(dup).collect()] == [(1, 2)]
    rep = checks.stored_order_repeats(ledger).collect()
    assert [(r.order_id, r.copies, r.first_id, r.last_id) for r in rep] == [("A", 2, 1, 2)]
