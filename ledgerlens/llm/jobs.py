"""Jobs over a folder of `<table>.parquet`: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, centroids, license_scan, metric_join, mixing, near_dedup, periodic_runs, piece_bpe, quality, sharding, url_filter,
               vector_search)

SHARDS = 24
#: Every so many vectors one is a query of the search.
QUERY_EVERY = 100
#: Hosts and paths that a person has decided on.
URL_POLICY = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return (sharding.shard_by_bytes(_table(spark, folder, "documents"), SHARDS)
            .withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixture takes."""
    return (mixing.mix_sources(_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def filter_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_POLICY)


def encode_texts_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them.

    `vocabulary` defaults to the byte-level BPE file in the folder that TOKENIZER_DIR names.
    """
    return token_digests(_table(spark, folder, "documents"), vocabulary or default_vocabulary()).drop("ids")


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode the texts of `docs` and decode them again; returns the ids with counts and SHA-256 digests."""
    return _digests(bpe.encode_texts(docs, vocabulary, and_decode=True))


def _digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def search_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return vector_search.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def link_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return metric_join.link_neighbours(_table(spark, folder, "embeddings"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal and nearly equal texts that every document belongs to."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def encode_pieces_job(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and of the text decoded from them.

    `model` defaults to the SentencePiece file in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_bpe.encode_texts(_table(spark, folder, "documents"), model)
    return _digests(piece_bpe.decode_texts(coded, model, text_col="decoded")).drop("ids")


def periodic_runs_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the one with most periods, and digests of all runs and of the text without repeats.

    Of runs with equally many periods the first counts, then the one with the smaller period.
    """
    more = lambda best, run: best.isNull() | (run.length * best.period > best.length * run.period)
    best = F.aggregate("runs", F.lit(None).cast(f"struct<{periodic_runs.RUN}>"), lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return periodic_runs.find_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def cluster_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its distance, the inertias and a digest of the centroid."""
    found = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
