"""Stream landed export files into the ledger, and keep the derived tables current.

The landing folder receives one Parquet file per broker export, in landing
order.  A file stream picks them up oldest first; every micro-batch runs the
batch load (`pipeline.load_batch`) against the whole stored ledger, which is
the stream's state and never expires, so there is no watermark and a late
file is never dropped.  A micro-batch is stored as its own ledger partition
named by its batch id, and planned against the ledger without that
partition, so a batch replayed after a restart yields the same rows and ids
and replaces its partition: no file is lost or loaded twice.  Files count
whatever their age, and the file register is read afresh for every batch; a
batch with rows of a file that is not registered yet fails, to be retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..plans import pipeline
from ..sources.layers import LayerStore

#: By default a file stream skips files that are a week older than the newest; copies keep old times.
ANY_AGE = "36500d"


def landed_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed export rows as a stream, oldest files first, with the declared schema.

    Every batch is compared with the whole ledger, so a batch takes all files that have landed: a backlog cut into
    batches would read the ledger once for each.  `files_per_batch` limits a batch all the same.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (spark.readStream.schema(schemas.EXPORT_ROW_SCHEMA)
            .options(maxFileAge=ANY_AGE, **limit).parquet(landing_path))


def batch_name(batch_id: int) -> str:
    return f"stream-{batch_id:010d}"


def ingest_stream(spark: SparkSession, landing_path: str, register: Callable[[], DataFrame], store: LayerStore, checkpoint: str,
                  refresh: bool = False, files_per_batch: int | None = None,
                  loaded_at: Column | None = None, available_now: bool = True):
    """Run the ingestion stream; with `refresh` every batch also rebuilds and publishes the accounts that it touched.

    With `available_now` the stream processes what has landed and stops
    (restartable from `checkpoint`); otherwise the running query is returned.
    `register` reads the register of landed files as it stands.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = register()
        unknown = batch.select("source_file").distinct().join(files, "source_file", "left_anti").agg(F.min("source_file").alias("name")).first()
        if unknown["name"] is not None:
            raise LookupError(f"rows of {unknown['name']} landed before the file was registered")
        pipeline.load_batch(store, files, batch, batch_name(batch_id), loaded_at, small=True)
        if refresh:
            pipeline.refresh_accounts(store, store.loaded_rows(batch_name(batch_id)))

    writer = (landed_stream(spark, landing_path, files_per_batch).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
