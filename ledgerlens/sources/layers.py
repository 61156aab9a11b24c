"""The stored layers: an append-only ledger (bronze) and published rebuilds (silver, gold).

A rebuild may also cover only the accounts that a batch touched.  Its run then lists,
for every account, the run that holds its rows, and readers take the others from there.

Parquet has no multi-table transaction, so a rebuild writes all five derived
tables into a new run folder and writes a completion marker last.  Readers
take the newest run with a marker, so they see either the previous five
tables or the new five, never a mix, and a rebuild that fails half way
leaves the last published run readable.

The ledger is partitioned by `load_batch`.  Each load writes its own batch
partition with dynamic partition overwrite, so replaying a batch (after a
stop, or a stream restart) replaces its rows instead of appending them twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

DERIVED_TABLES = ("silver_trades", "daily_pnl", "equity_curve", "trade_type_pnl", "performance_metrics")
MARKER = "_PUBLISHED"
#: Names the run that holds each account's rows, in a run that rebuilt only some accounts.
MANIFEST = "accounts"
#: The run of a new store, which holds its empty tables; its name sorts before all others.
FIRST_RUN = "run-00000000T000000000000Z"
STORED_BATCH = "stored"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_fs(spark, path)
    fs.create(p, True).close()


class LayerStore:
    """Bronze, silver and gold tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --- layout -------------------------------------------------------------------
    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze/trades"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/gold_runs"

    def init_layers(self) -> None:
        """Create the bronze table when missing; never touches existing data."""
        if not path_exists(self.spark, self.bronze_path):
            empty = self.spark.createDataFrame([], schemas.LEDGER_SCHEMA).withColumn("load_batch", F.lit(STORED_BATCH))
            empty.write.mode("append").partitionBy("load_batch").parquet(self.bronze_path)

    # --- bronze -------------------------------------------------------------------
    def bronze(self, without_batch: str | None = None) -> DataFrame:
        """The ledger as stored, in the declared layout, optionally without one batch partition."""
        stored = T.StructType([*schemas.LEDGER_SCHEMA.fields, T.StructField("load_batch", T.StringType())])
        df = self.spark.read.schema(stored).parquet(self.bronze_path)
        if without_batch is not None:
            df = df.where(F.col("load_batch") != without_batch)
        return df.select(*schemas.LEDGER_NAMES)

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        """Store one load's rows as its own ledger partition; a replay of the batch replaces it.

        Files are sorted by account, so that a rebuild of a few accounts can skip most of them.
        """
        (rows.select(*schemas.LEDGER_NAMES).withColumn("load_batch", F.lit(batch)).sortWithinPartitions("load_batch", "account_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_batch").parquet(self.bronze_path))

    def batch_size(self, batch: str) -> int:
        """The number of ledger rows that a load stored, 0 for an unknown one."""
        stored = self.spark.read.schema("id bigint, load_batch string").parquet(self.bronze_path)
        return stored.where(F.col("load_batch") == batch).count()

    def loaded_rows(self, batch: str | None = None) -> DataFrame:
        """The account and file of every ledger row that one load stored, or that all loads did after the first build."""
        stored = self.spark.read.schema("account_id bigint, source_file string, load_batch string").parquet(self.bronze_path)
        return stored.where(F.col("load_batch") == batch if batch else F.col("load_batch") != STORED_BATCH).drop("load_batch")

    def batches(self) -> list[str]:
        return [d.split("=", 1)[1] for d in _list_dirs(self.spark, self.bronze_path) if d.startswith("load_batch=")]

    # --- published runs ----------------------------------------------------------------
    def new_run_id(self) -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("run-%Y%m%dT%H%M%S%fZ")

    def run_path(self, run_id: str) -> str:
        return f"{self.runs_path}/{run_id}"

    def published_runs(self) -> list[str]:
        return [r for r in _list_dirs(self.spark, self.runs_path)
                if path_exists(self.spark, f"{self.run_path(r)}/{MARKER}")]

    def latest_run(self) -> str | None:
        runs = self.published_runs()
        return runs[-1] if runs else None

    def read_layer(self, table: str, columns: list[str] | None = None, run_id: str | None = None) -> DataFrame:
        """A derived table of the newest published run (or a given run), whole or projected."""
        run = run_id or self.latest_run()
        if run is None:
            raise FileNotFoundError(f"no published run under {self.runs_path}")
        holders = self.account_runs(run)
        if holders is None:
            df = self.spark.read.parquet(f"{self.run_path(run)}/{table}")
        else:
            # A handful of runs at most, since a rebuild of all accounts follows.
            parts = [of_accounts(self.spark.read.parquet(f"{self.run_path(r['run'])}/{table}"), holders.where(F.col("run") == r["run"]))
                     for r in holders.select("run").distinct().orderBy("run").collect()]
            df = reduce(lambda a, b: a.unionByName(b), parts)
        return df.select(*columns) if columns else df

    def account_runs(self, run_id: str) -> DataFrame | None:
        """Which run holds each account's rows (account_id, run), for a run that rebuilt only some; None for a whole one."""
        path = f"{self.run_path(run_id)}/{MANIFEST}"
        return self.spark.read.schema("account_id bigint, run string").parquet(path) if path_exists(self.spark, path) else None


def of_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The rows of the accounts that `accounts` names; a null account is one too."""
    named = accounts.select(F.col("account_id").alias("_account"))
    return rows.join(named, F.col("account_id").eqNullSafe(F.col("_account")), "left_semi")


CLUSTER_COLUMNS = ("trade_year", "trade_month")


def write_clustered(silver: DataFrame, target: str) -> None:
    """Store trades partitioned by year and month, sorted by date within each partition.

    Rows are shuffled once by (year, month, date, id) ranges so each task writes
    few partition folders, Parquet row-group statistics on trade_date stay
    tight for date lookups, and a day with very many trades is split over tasks.
    """
    (silver.repartitionByRange(*CLUSTER_COLUMNS, "trade_date", "id")
     .sortWithinPartitions(*CLUSTER_COLUMNS, "trade_date", "account_id")
     .write.mode("overwrite").partitionBy(*CLUSTER_COLUMNS).parquet(target))


def clustered_partitions(spark: SparkSession, target: str) -> DataFrame:
    """Rows per stored (trade_year, trade_month) partition of a clustered table."""
    return (spark.read.parquet(target).groupBy(*CLUSTER_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("trade_year").cast("int"), F.col("trade_month").cast("int"), "rows"))


