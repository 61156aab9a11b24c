"""The stream loads every landed file once, however old it is and whenever it was registered."""

import os
import tempfile
import time
from pathlib import Path

import pytest

from ledgerlens import schemas
from ledgerlens.sources.layers import LayerStore
from ledgerlens.streaming.ingest import ingest_stream
from tests.ledgers import export_file, export_row

DAY = 86_400


def test_old_and_late_registered_files_load_once(spark):
    base = Path(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    store = LayerStore(spark, str(base / "store"))
    store.init_layers()
    registered = []

    def land(name, order_id, days_old=0):
        folder = base / "landing" / name
        rows = spark.createDataFrame([export_row(name, 2, order_id)], schemas.EXPORT_ROW_SCHEMA)
        rows.coalesce(1).write.parquet(str(folder))
        for part in folder.glob("*.parquet"):
            os.utime(part, (time.time() - days_old * DAY,) * 2)

    def run():
        ingest_stream(spark, str(base / "landing" / "*"),
                      lambda: spark.createDataFrame(registered, schemas.EXPORT_FILE_SCHEMA), store, str(base / "checkpoint"))
        return sorted((r.order_id, r.id) for r in store.bronze().collect())

    registered.append(export_file("first.xlsx", 1))
    land("first.xlsx", "A")
    assert run() == [("A", 1)]

    registered.append(export_file("old.xlsx", 2))
    registered.append(export_file("new.xlsx", 3))
    land("old.xlsx", "B", days_old=30)
    land("new.xlsx", "C")
    assert run() == [("A", 1), ("B", 2), ("C", 3)]

    land("unregistered.xlsx", "D")
    with pytest.raises(Exception, match="before the file was registered"):
        run()
    registered.append(export_file("unregistered.xlsx", 4))
    assert run() == [("A", 1), ("B", 2), ("C", 3), ("D", 4)]


def test_many_small_files_share_a_batch(spark):
    base = Path(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    store = LayerStore(spark, str(base / "store"))
    store.init_layers()
    rows = spark.createDataFrame([export_row("many.xlsx", i, f"O{i}") for i in range(70)], schemas.EXPORT_ROW_SCHEMA)
    rows.repartition(70, "row_num").write.option("maxRecordsPerFile", 1).parquet(str(base / "landing"))
    ingest_stream(spark, str(base / "landing"), lambda: spark.createDataFrame([export_file("many.xlsx", 1)], schemas.EXPORT_FILE_SCHEMA),
                  store, str(base / "checkpoint"))
    assert store.bronze().count() == 70
    assert [batch for batch in store.batches() if batch.startswith("stream-")] == ["stream-0000000000"]
