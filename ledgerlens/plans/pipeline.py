"""Batch runs over a layer store: bootstrap, load, rebuild and publish.

A run loads every landed file in landing order, stores the appended rows as
one ledger batch, rebuilds silver and the four gold tables from the whole
ledger (even when nothing was appended) and publishes them together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timeparse import with_broker_times
from ..operators import gold, ingest, recovery, silver
from ..session import materialize
from ..sources import exports
from ..sources.layers import (DERIVED_TABLES, FIRST_RUN, MANIFEST, MARKER, STORED_BATCH, LayerStore, of_accounts, touch,
                              write_clustered)

#: How many runs may hold rows of the published tables before the next rebuild covers all accounts.
MAX_RUNS = 16
#: Up to so many accounts are named in the scan's filter, which lets it skip files.
FEW_ACCOUNTS = 1000
#: How the names of batches with recovered trades begin.
RECOVERED = "recovered-"


def refresh_layers(store: LayerStore) -> str:
    """Rebuild and publish all derived tables from the stored ledger; returns the run id.

    Silver is written first and the gold tables read it back, so the
    parsing and classification run once per rebuild.
    """
    run_id = store.new_run_id()
    write_tables(store, stored_ledger(store), run_id)
    touch(store.spark, f"{store.run_path(run_id)}/{MARKER}")
    return run_id


def write_tables(store: LayerStore, ledger: DataFrame, run_id: str) -> None:
    """Write the derived tables of `ledger` into a run, which stays unpublished."""
    trades = silver.silver_trades(ledger)
    base = store.run_path(run_id)
    write_clustered(trades, f"{base}/silver_trades")
    write_gold(store.spark.read.parquet(f"{base}/silver_trades"), base)


def write_gold(stored: DataFrame, base: str) -> None:
    """Write the four gold tables of stored trades into the folder `base`."""
    daily = gold.daily_pnl(stored)
    daily.write.mode("overwrite").parquet(f"{base}/daily_pnl")
    daily = stored.sparkSession.read.parquet(f"{base}/daily_pnl")
    gold.equity_curve(daily).write.mode("overwrite").parquet(f"{base}/equity_curve")
    gold.trade_type_pnl(stored).write.mode("overwrite").parquet(f"{base}/trade_type_pnl")
    gold.performance_metrics(stored).write.mode("overwrite").parquet(f"{base}/performance_metrics")


def refresh_accounts(store: LayerStore, accounts: DataFrame) -> str:
    """Rebuild the derived tables of `accounts` (account_id) alone and publish them with those of all others.

    The new run holds the rebuilt accounts' rows and a list that says which run holds each account, so the
    others are carried over without a copy.  Once `MAX_RUNS` runs hold rows, all accounts are rebuilt into one.
    Returns the run id, that of the previous run if `accounts` is empty.
    """
    previous, accounts = store.latest_run(), accounts.select("account_id").distinct()
    found = [r["account_id"] for r in accounts.limit(FEW_ACCOUNTS + 1).collect()]
    if previous is None:
        return refresh_layers(store)
    if not found:
        return previous
    holders = store.account_runs(previous)
    if holders is None:
        holders = store.read_layer("daily_pnl", ["account_id"], previous).distinct().withColumn("run", F.lit(previous))
    elif holders.select("run").distinct().count() >= MAX_RUNS:
        return refresh_layers(store)
    few = len(found) <= FEW_ACCOUNTS and None not in found
    ledger = stored_ledger(store)
    ledger = ledger.where(F.col("account_id").isin(found)) if few else of_accounts(ledger, accounts)
    run_id = store.new_run_id()
    write_tables(store, ledger, run_id)
    rebuilt = accounts.select("account_id", F.lit(run_id).alias("run"))
    named = accounts.select(F.col("account_id").alias("_account"))
    carried = holders.join(named, F.col("account_id").eqNullSafe(F.col("_account")), "left_anti")
    carried.unionByName(rebuilt).write.parquet(f"{store.run_path(run_id)}/{MANIFEST}")
    touch(store.spark, f"{store.run_path(run_id)}/{MARKER}")
    return run_id


def init_layers(store: LayerStore) -> None:
    """Create the empty bronze, silver and gold tables of a new store, typed as they will be; leaves existing ones alone."""
    store.init_layers()
    if store.latest_run() is None:
        trades = silver.silver_trades(store.spark.createDataFrame([], schemas.LEDGER_SCHEMA))
        daily = gold.daily_pnl(trades)
        tables = dict(zip(DERIVED_TABLES, (trades, daily, gold.equity_curve(daily), gold.trade_type_pnl(trades), gold.performance_metrics(trades))))
        for name, table in tables.items():
            store.spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(f"{store.run_path(FIRST_RUN)}/{name}")
        touch(store.spark, f"{store.run_path(FIRST_RUN)}/{MARKER}")


def layer_tables(store: LayerStore) -> DataFrame:
    """The stored tables as they can be read: layer, table, number of columns and of rows."""
    tables = [("bronze", "trades", store.bronze())]
    tables += [("silver" if name == "silver_trades" else "gold", name.removeprefix("silver_"), store.read_layer(name)) for name in DERIVED_TABLES]
    return reduce(DataFrame.union, [table.agg(F.count("*").alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(len(table.columns)).cast("bigint").alias("column_count"), "rows")
        for layer, name, table in tables])


def bootstrap(store: LayerStore, stored_ledger: DataFrame) -> None:
    """Create the layers and seed the ledger with the stored trades, once."""
    init_layers(store)
    if STORED_BATCH not in store.batches() or store.bronze().limit(1).count() == 0:
        store.write_batch(stored_ledger, STORED_BATCH)


def load_batch(store: LayerStore, files: DataFrame, rows: DataFrame, batch: str,
               loaded_at: Column | None = None, small: bool = False) -> dict[str, int]:
    """Load landed rows against the stored ledger as one batch; returns one-row report figures.

    The appended rows are written as the batch partition and counted there, and quarantined rows in the stored plan,
    so the load is neither planned nor checked again for its report.  The plan reads the ledger without this batch's partition, so a
    replayed batch computes the same rows and ids and replaces its partition.
    Nothing is written when no row is appended.  Of the ledger, a `small` load groups only the orders that it brings.
    """
    ledger = store.bronze(without_batch=batch)
    known = ledger.join(rows.select("order_id").distinct(), "order_id", "left_semi") if small else ledger
    planned = ingest.stored_plan(ingest.plan_load(files, rows, known))
    store.write_batch(ingest.as_ledger_rows(ingest.number_stored(planned, rows, ledger), loaded_at), batch)
    quarantined = planned.where("reason is not null").count()
    return {"appended_rows": store.batch_size(batch), "quarantined_export_rows": quarantined}


def etl_run(spark: SparkSession, landing_root: str, store: LayerStore, loaded_at: Column | None = None) -> DataFrame:
    """Load all landed exports, rebuild and publish; returns the one-row run report."""
    files = exports.read_export_files(spark, landing_root)
    rows = exports.read_export_rows(spark, landing_root)
    bootstrap(store, exports.read_legacy_ledger(spark, landing_root))
    # Until its run is published a load keeps its name, so a rerun after a stop replaces what it had stored.
    batch = f"load-{len(store.published_runs()):010d}"
    figures = load_batch(store, files, rows, batch, loaded_at)
    run_id = refresh_layers(store)
    bronze = store.bronze()
    ledger_bad = ingest.with_row_check(bronze, numeric=False).where(F.col("reason").isNotNull()).count()
    rejected = exports.reject_bad_files(files, rows).count()
    silver_rows = store.read_layer("silver_trades", ["id"], run_id).count()
    daily_rows = store.read_layer("daily_pnl", ["account_id"], run_id).count()
    report = [(bronze.count(), figures["appended_rows"], figures["quarantined_export_rows"] + ledger_bad, rejected,
               silver_rows, daily_rows)]
    return spark.createDataFrame(report, "bronze_rows bigint, appended_rows bigint, quarantined_rows bigint, "
                                         "rejected_files bigint, silver_rows bigint, daily_rows bigint")


def stream_report(store: LayerStore, files: DataFrame) -> DataFrame:
    """Per account of the published tables: the rows that loads have added, the last of their files, and the main metrics."""
    landed = files.select("source_file", F.struct("landed_at", "source_file").alias("landing"))
    added = (store.loaded_rows().groupBy("account_id", "source_file").agg(F.count("*").alias("n")).join(landed, "source_file")
             .groupBy("account_id").agg(F.sum("n").alias("appended_rows"), F.max("landing").alias("last")))
    metrics = store.read_layer("performance_metrics", ["account_id", "total_trades", "net_pnl", "win_rate_pct", "profit_factor",
                                                       "max_drawdown_pct", "max_drawdown_abs"])
    return metrics.join(added, "account_id", "left").select(
        "account_id", F.coalesce("appended_rows", F.lit(0)).cast("bigint").alias("appended_rows"), F.col("last.source_file").alias("last_file"),
        *metrics.columns[1:])


def recover_trades(store: LayerStore, files: DataFrame, rows: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Bring back trades that only a year-first time text kept out, and publish tables that hold them.

    Recoverable ledger rows become trades under their own id.  Recoverable export rows are stored by a second load
    with ids of their own.  Returns a row for each recovered trade; all other bad rows stay quarantined.
    """
    # As with a load, a rerun after a stop replaces what was stored.
    batch = f"{RECOVERED}{len(store.published_runs()):010d}"
    ledger = store.bronze(without_batch=batch)
    numbered = materialize(recovery.recovered_exports(files, rows, ledger), "recovered")
    store.write_batch(ingest.as_ledger_rows(numbered, loaded_at), batch)
    refresh_layers(store)
    columns = ["id", "source_file", "row_num", "order_id", "account_id", *ingest.PARSED_TIMES.values(), F.col("net_pnl").cast(schemas.PNL).alias("net_pnl")]
    found = (numbered.select(F.lit("export").alias("origin"), *columns).unionByName(
        recovery.recoverable(ledger, numeric=False).withColumn("row_num", F.lit(None).cast("int")).select(F.lit("ledger").alias("origin"), *columns)))
    return with_broker_times(found, ingest.PARSED_TIMES).select(
        "id", "origin", "source_file", "row_num", "order_id", "account_id", "opening_time", "closing_time", "net_pnl")


def stored_ledger(store: LayerStore) -> DataFrame:
    """The ledger that the derived tables are built from; once trades were recovered, with their time texts turned back."""
    recovered = any(batch.startswith(RECOVERED) for batch in store.batches())
    return recovery.with_day_first_times(store.bronze()) if recovered else store.bronze()


def bootstrap_report(store: LayerStore, run_id: str) -> DataFrame:
    """Per account: ledger rows, silver rows, daily rows and net P&L of a published run."""
    ledger = store.bronze().groupBy("account_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    trades = store.read_layer("silver_trades", ["account_id"], run_id).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("silver_rows"))
    days = store.read_layer("daily_pnl", ["account_id"], run_id).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("daily_rows"))
    net = store.read_layer("performance_metrics", ["account_id", "net_pnl"], run_id)
    return (ledger.join(trades, "account_id", "left").join(days, "account_id", "left").join(net, "account_id", "left")
            .select("account_id", "ledger_rows", F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
                    F.coalesce("daily_rows", F.lit(0)).alias("daily_rows"), "net_pnl"))
