"""Turn a table of documents into training tokens: drop junk, drop copies, mix the sources, encode.

Each stage takes (spark, docs, folder) and returns a table; all but the last keep the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, mixing, near_dedup, quality
from ledgerlens.session import materialize

ROW = "_row"


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    A null text is judged as an empty one, and repeated rows alike.  Without good labels all documents get one score.
    """
    score = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(score(F.col("text")) >= quality.ACCEPT)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal and nearly equal texts.

    Rows are told apart by a number of their own, so of repeated rows one stays, and texts that share an id are
    judged one by one.  Documents with a null text all stay.
    """
    numbered = materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    copies = near_dedup.near_duplicates(numbered, id_col=ROW).where("not kept").select(ROW)
    return numbered.join(copies, ROW, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the source mixture does.

    Texts without words, null ones too, have no size and are taken once at most.  Repeated rows share what is taken of them.
    """
    return mixing.take_mixture(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and decode them again for a digest that shows nothing was lost; a null text is an empty one."""
    return jobs.token_digests(docs, jobs.default_vocabulary())


STAGES = [("quality", keep_good_texts), ("near_dedup", keep_one_of_copies), ("mix", mix_sources), ("encode", encode_texts)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the table `documents` in `folder`, each on the written result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
