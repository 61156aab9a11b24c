"""Incremental load of landed exports into the append-only ledger.

Files are loaded as if one at a time in landing order (landed_at, then
source_file).  A row is appended when it passes the row checks and its
order id is null or not yet in the ledger, where the ledger grows by every
earlier file's appended rows.  Repeats inside one file all append.

Instead of looping over files, each order id's *first home* is computed
once: the stored ledger if it holds the order, else the earliest file in
which a good row carries it.  A row is new exactly when its own file is not
later than that first home.  This is one aggregation by order id and one
join back, both partitioned by order id (blank ids are spread by row number,
so they cannot pile up in one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.numeric import fits
from ..functions.timeparse import with_broker_times
from ..session import materialize
from ..sources.exports import accepted_files, landed_rows
from .ordering import running_totals

LOAD_ORDER = ["landed_at", "source_file"]


PARSED_TIMES = {"opening_time": "opening_time_raw", "closing_time": "closing_time_raw"}


def row_check(numeric: bool = True) -> Column:
    """The first failing check of a row with parsed `opening_time`/`closing_time`, or null when it can become a trade."""
    out = (F.when(F.col("opening_time").isNull(), "opening_time")
           .when(F.col("closing_time_raw").isNotNull() & F.col("closing_time").isNull(), "closing_time"))
    if numeric:
        all_fit = F.lit(True)
        for name, dtype in schemas.NUMERIC_COLUMNS:
            all_fit = all_fit & fits(name, dtype)
        out = out.when(~all_fit, "overflow")
    return out


def with_row_check(df: DataFrame, numeric: bool = True, keep_times: bool = False) -> DataFrame:
    """Add `reason`, the first failing row check (null for a good row), parsing each time text once."""
    checked = with_broker_times(df, PARSED_TIMES).withColumn("reason", row_check(numeric))
    return checked if keep_times else checked.drop(*PARSED_TIMES)


def quarantine_bad_rows(files: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed rows of accepted files and stored ledger rows that cannot become trades."""
    export_bad = (with_row_check(landed_rows(files, rows), True)
                  .where(F.col("reason").isNotNull())
                  .select(F.lit("export").alias("origin"), "source_file", "row_num",
                          F.lit(None).cast("bigint").alias("id"), "order_id", "reason"))
    ledger_bad = (with_row_check(ledger, False).where(F.col("reason").isNotNull())
                  .select(F.lit("ledger").alias("origin"), "source_file",
                          F.lit(None).cast("int").alias("row_num"), "id", "order_id", "reason"))
    return export_bad.unionByName(ledger_bad)


def stored_order_counts(ledger: DataFrame) -> DataFrame:
    """One row per stored non-null order id with its number of ledger rows."""
    return (ledger.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("stored_copies")))


def _against_stored(files: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    incoming = landed_rows(files, rows).select("source_file", "row_num", "order_id", "account_id")
    keyed = incoming.where(F.col("order_id").isNotNull()).join(stored_order_counts(ledger), "order_id", "left")
    blank = incoming.where(F.col("order_id").isNull()).withColumn("stored_copies", F.lit(None).cast("bigint"))
    return keyed.unionByName(blank)


def new_trades(files: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Incoming rows whose order is not stored (null ids included); incoming rows never hide each other."""
    return (_against_stored(files, rows, ledger).where(F.col("stored_copies").isNull())
            .select("source_file", "row_num", "order_id", "account_id"))


def duplicate_trades(files: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Incoming rows whose order is already stored, with the number of stored copies."""
    return (_against_stored(files, rows, ledger).where(F.col("stored_copies").isNotNull())
            .select("source_file", "row_num", "order_id", "account_id", "stored_copies"))


def preload_report(files: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """One-row count of incoming, stored, new and duplicate rows, with a load status."""
    split = (_against_stored(files, rows, ledger)
             .agg(F.count(F.lit(1)).alias("total_in_file"),
                  F.count_if(F.col("stored_copies").isNull()).alias("total_new"),
                  F.count_if(F.col("stored_copies").isNotNull()).alias("total_duplicates")))
    stored = ledger.agg(F.count(F.lit(1)).alias("total_in_database"))
    return (split.crossJoin(stored)
            .select("total_in_file", "total_in_database", "total_new", "total_duplicates",
                    load_status("total_new", "total_duplicates").alias("status")))


def load_status(new: str, duplicates: str) -> Column:
    return (F.when(F.col(new) == 0, "no_new").when(F.col(duplicates) == 0, "all_new").otherwise("mixed"))


def plan_load(files: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every landed row of an accepted file, flagged for a load in landing order.

    Adds `reason` (first failing row check or null), `is_new` (order id null
    or not in the ledger as it stands when the row's file is loaded) and
    `appended` (new and passing the checks).
    """
    incoming = with_row_check(landed_rows(files, rows), True)
    order_key = F.struct(F.lit(1).alias("stage"), F.col("landed_at"), F.col("source_file"))
    incoming = incoming.withColumn("_load_key", order_key)
    stored_key = F.struct(F.lit(0).alias("stage"), F.lit(None).cast(T.TimestampType()).alias("landed_at"),
                          F.lit(None).cast(T.StringType()).alias("source_file"))
    # A bad row gives its order no home (a null is ignored by min); expressing this as a value rather
    # than a filter keeps the optimizer from copying the row checks into a pushed-down predicate.
    good_key = F.when(F.col("reason").isNull(), F.col("_load_key"))
    homes = (ledger.where(F.col("order_id").isNotNull()).select("order_id", stored_key.alias("_home"))
             .unionByName(incoming.where(F.col("order_id").isNotNull()).select("order_id", good_key.alias("_home")))
             .groupBy("order_id").agg(F.min("_home").alias("_home")))
    # A blank id joins by its row number to spread the rows; what it meets there has no say.
    keyed = incoming.withColumn("_order", F.coalesce("order_id", F.col("row_num").cast("string")))
    met = keyed.join(homes.withColumnRenamed("order_id", "_order"), "_order", "left")
    is_new = F.col("order_id").isNull() | F.coalesce(F.col("_home") >= F.col("_load_key"), F.lit(True))
    planned = met.withColumn("is_new", is_new).drop("_order", "_home", "_load_key")
    return planned.withColumn("appended", F.col("is_new") & F.col("reason").isNull())


def _to_ledger_types(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.col(name).cast(dtype) for name, dtype in schemas.NUMERIC_COLUMNS})


# Rows per block of a file when numbering appended rows; bounds the group of the numbering window.
ID_BLOCK_ROWS = 65_536


def assign_ids(appended: DataFrame, first_id: Column | int) -> DataFrame:
    """Number appended rows consecutively from `first_id` in load order, then row_num.

    Files are cut into blocks of row numbers; a running total over the
    (small) block table gives each block its first id, and a window inside a
    block numbers its rows.  No group is larger than a block, so one huge
    file cannot land in one task.
    """
    with_block = appended.withColumn("_block", F.floor(F.col("row_num") / ID_BLOCK_ROWS))
    blocks = (with_block.groupBy("landed_at", "source_file", "_block")
              .agg(F.count(F.lit(1)).alias("_rows")))
    offsets = running_totals(blocks, ["landed_at", "source_file", "_block"], {"_before": F.col("_rows")},
                             inclusive=False).select("source_file", "_block", "_before")
    within = Window.partitionBy("source_file", "_block").orderBy("row_num")
    first = first_id if isinstance(first_id, Column) else F.lit(first_id)
    return (with_block.join(offsets, ["source_file", "_block"])
            .withColumn("id", (first + F.col("_before") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_block", "_before"))


def next_id() -> Column:
    """Aggregate giving the first free id of a ledger: its largest id plus 1."""
    return F.coalesce(F.max("id"), F.lit(0)) + 1


def stored_plan(plan: DataFrame) -> DataFrame:
    """The keys of the landed rows that a load `plan` appends, and of those it quarantines, which have a `reason`; written once."""
    return materialize(plan.where("appended or reason is not null").select("landed_at", "source_file", "row_num", "reason"), "planned")


def number_appended(plan: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Those of the landed `rows` that a load `plan` appends, with new ids continuing after the ledger's largest id.

    The plan runs once: file and row number, the key of a landed row, are written for the rows it appends and
    numbered from there.  The rows themselves are read once more, with no more columns than the caller needs.
    """
    return _number_keys(materialize(plan.where("appended").select("landed_at", "source_file", "row_num"), "planned"), rows, ledger)


def number_stored(planned: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """`number_appended` for a `stored_plan`."""
    return _number_keys(planned.where("reason is null").drop("reason"), rows, ledger)


def _number_keys(keys: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    start = ledger.agg(next_id().alias("_first_id"))
    ids = assign_ids(keys.crossJoin(F.broadcast(start)), F.col("_first_id"))
    return rows.join(ids.select("source_file", "row_num", "id"), ["source_file", "row_num"])


def as_ledger_rows(numbered: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Numbered appended rows typed and ordered as stored ledger rows, stamped with the load time."""
    stamped = numbered.withColumn("loaded_at", loaded_at if loaded_at is not None else F.current_timestamp())
    return _to_ledger_types(stamped).select(*schemas.LEDGER_NAMES)


# Sorts after every stored id.
AFTER_STORED_IDS = 2**63 - 1


def ledger_by_position(plan: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger after a load, with each row's load position as `id`.

    Positions sort exactly as the ids would, but need no numbering, which
    makes this the ledger for summaries that use ids only to break ties.
    """
    stored = F.struct(F.col("id").alias("stored_id"), F.lit(None).cast("timestamp").alias("landed_at"),
                      F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("int").alias("row_num"))
    landed = F.struct(F.lit(AFTER_STORED_IDS).cast("bigint").alias("stored_id"), "landed_at", "source_file", "row_num")
    appended = as_ledger_rows(plan.where("appended").withColumn("id", landed))
    return ledger.select(*schemas.LEDGER_NAMES).withColumn("id", stored).unionByName(appended)


def load_exports(files: DataFrame, rows: DataFrame, ledger: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Rows a load appends, typed and keyed as ledger rows (the stored rows are not included)."""
    return as_ledger_rows(number_appended(plan_load(files, rows, ledger), rows, ledger), loaded_at)


def ledger_after_load(files: DataFrame, rows: DataFrame, ledger: DataFrame,
                      loaded_at: Column | None = None) -> DataFrame:
    """The whole ledger after one load: stored rows unchanged plus appended rows."""
    return ledger.select(*schemas.LEDGER_NAMES).unionByName(load_exports(files, rows, ledger, loaded_at))


def file_load_reports(files: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pre-load report of each accepted file as if files were loaded one at a time."""
    planned = plan_load(files, rows, ledger)
    per_file = (planned.groupBy("landed_at", "source_file")
                .agg(F.count(F.lit(1)).alias("total_in_file"),
                     F.count_if("is_new").alias("total_new"),
                     F.count_if(~F.col("is_new")).alias("total_duplicates"),
                     F.count_if("appended").alias("appended")))
    empty_files = (accepted_files(files).select("landed_at", "source_file")
                   .join(per_file.select("source_file"), "source_file", "left_anti"))
    per_file = per_file.unionByName(empty_files.withColumns(
        {c: F.lit(0).cast("bigint") for c in ("total_in_file", "total_new", "total_duplicates", "appended")}))
    stored = ledger.agg(F.count(F.lit(1)).alias("_stored"))
    ordered = running_totals(per_file, LOAD_ORDER, {"load_seq": F.lit(1), "_appended_before": F.col("appended")},
                             inclusive=False)
    return (ordered.crossJoin(F.broadcast(stored))
            .select((F.col("load_seq") + 1).cast("bigint").alias("load_seq"), "source_file", "total_in_file",
                    (F.col("_stored") + F.col("_appended_before")).cast("bigint").alias("total_in_database"),
                    "total_new", "total_duplicates", "appended",
                    load_status("total_new", "total_duplicates").alias("status")))
