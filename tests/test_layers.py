"""The layer store: runs become visible together, a failed rebuild hides nothing, reruns append nothing new."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import ingest, silver
from ledgerlens.plans import pipeline
from ledgerlens.sources import exports
from ledgerlens.sources.layers import LayerStore, write_clustered
from tests.ledgers import ledger_row


def test_publish_and_rerun(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    store = LayerStore(spark, tempfile.mkdtemp(prefix="layers-", dir="/tmp"))
    first = pipeline.etl_run(spark, root, store).first()
    published = store.latest_run()
    assert published is not None
    metrics_before = sorted(tuple(r) for r in store.read_layer("performance_metrics").collect())

    # A rebuild that stops before its marker is never read.
    broken = store.run_path(store.new_run_id())
    spark.range(1).write.parquet(f"{broken}/silver_trades")
    assert store.latest_run() == published

    second = pipeline.etl_run(spark, root, store).first()
    # Only good rows without an order id, which nothing can match, load again.
    landed = exports.read_exports(exports.read_export_files(spark, root), exports.read_export_rows(spark, root))
    blank = ingest.with_row_check(landed).where("order_id is null and reason is null").count()
    assert second.appended_rows == blank
    assert second.bronze_rows == first.bronze_rows + second.appended_rows
    assert store.latest_run() != published
    if second.appended_rows == 0:
        assert sorted(tuple(r) for r in store.read_layer("performance_metrics").collect()) == metrics_before


def test_clustered_layout(spark, data_dir):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="layers-", dir="/tmp"))
    pipeline.bootstrap(store, exports.read_legacy_ledger(spark, os.path.join(data_dir, "sf0.001")))
    run = pipeline.refresh_layers(store)
    path = f"{store.run_path(run)}/silver_trades"
    years = [d for d in os.listdir(path) if d.startswith("trade_year=")]
    assert years and all(any(m.startswith("trade_month=") for m in os.listdir(os.path.join(path, y))) for y in years)


def test_hot_day_is_split_over_files(spark):
    rows = [ledger_row(i, "10/03/2026 10:00:00", "10/03/2026 11:00:00", "1.00", "1000.00") for i in range(400)]
    rows.append(ledger_row(400, "11/03/2026 10:00:00", "11/03/2026 11:00:00", "1.00", "1000.00"))
    trades = silver.silver_trades(spark.createDataFrame(rows, schemas.LEDGER_SCHEMA))
    path = os.path.join(tempfile.mkdtemp(prefix="layers-", dir="/tmp"), "silver")
    # Spark would merge so few rows into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_clustered(trades, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(path)
    hot = stored.where("trade_date = date'2026-03-10'").select(F.input_file_name()).distinct().count()
    assert hot > 1
    assert sorted(r.id for r in stored.select("id").collect()) == list(range(401))
