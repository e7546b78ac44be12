"""From raw documents to packed training windows, in stages that each write their result.

Every stage takes all documents that the one before kept and returns them in the same columns;
the last returns the packed pieces with their token ids.  A null text fails the quality rules; an empty table passes
through every stage.  Columns beside those of the documents table are kept as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm import credentials, decontamination, near_duplicates, packing, quality_rules
from landledger.llm.columns import attach, text_key
from landledger.session import staged
from landledger.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject.

    The measures are written once, without texts: read from the texts each time, they would be
    computed again for every fence and verdict.
    """
    keys = ["doc_id", "text_key"]
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text", "lang", "source")
    measured = staged(quality_rules.measure(keyed).select(*keys, "lang", "source", "measured"), "corpus_pipeline")
    good = quality_rules.judge(measured).where("kept").select(*keys).distinct().withColumn("good", F.lit(True))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.struct("*").alias("row"))
    return attach(rows, good, *keys).where("good").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark."""
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return credentials.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of every document in a training window."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents table, each stage written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
