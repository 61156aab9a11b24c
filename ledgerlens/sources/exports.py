"""Landed broker exports: the file register and the sheet rows.

A landed file is usable only when its sheet is named exactly 'Records' and
has the 21 broker columns; any other file is rejected whole and contributes
nothing downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

EXPECTED_SHEET = "Records"
EXPECTED_COLUMNS = len(schemas.BROKER_COLUMNS)


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one stored Parquet table `<root>/<name>.parquet`, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_files", schemas.EXPORT_FILE_SCHEMA)


def read_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_rows", schemas.EXPORT_ROW_SCHEMA)


def read_legacy_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_trades", schemas.LEDGER_SCHEMA)


def read_selections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "selections", schemas.SELECTION_SCHEMA)


def is_accepted(files: DataFrame | None = None):
    """Predicate of a mappable file: exact sheet name and column count."""
    return (F.col("sheet_name") == EXPECTED_SHEET) & (F.col("column_count") == EXPECTED_COLUMNS)


def accepted_files(files: DataFrame) -> DataFrame:
    return files.where(F.coalesce(is_accepted(), F.lit(False)))


def reject_bad_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Files that cannot be mapped, with the reason and their landed row count.

    Rows are counted only for the rejected files (a semi join on the small
    rejected list), so the large row table is scanned for one column and
    never shuffled whole.
    """
    bad = files.where(~F.coalesce(is_accepted(), F.lit(False)))
    reason = F.when(F.coalesce(F.col("sheet_name") != EXPECTED_SHEET, F.lit(True)), "sheet").otherwise("columns")
    counts = (rows.select("source_file").join(bad.select("source_file"), "source_file", "left_semi")
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")))
    return (bad.join(counts, "source_file", "left")
            .select("source_file", "account_id", reason.alias("reason"), "column_count",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def read_exports(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Sheet rows of accepted files, unchanged, in the broker layout plus locators."""
    keep = accepted_files(files).select("source_file")
    return rows.join(keep, "source_file", "left_semi").select(*schemas.EXPORT_ROW_SCHEMA.fieldNames())


def landed_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of accepted files with their file's landing time, the load order key."""
    keep = accepted_files(files).select("source_file", "landed_at")
    return rows.join(keep, "source_file")
