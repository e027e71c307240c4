"""From raw documents to training data: five stages, each over all that the one before it kept.

Every stage takes and returns the columns of ``documents``; the last adds the
token ids.  Between stages the documents are written to the checkpoint folder and
read again, so that a lost executor costs no more than the stage in hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import reliable_checkpoint
from marketlens.llm import bpe, decontamination, ngram_join, quality, secret_scan


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject, judged by the labelled documents of ``labels``."""
    field = quality.train_line_field(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge_documents(docs, field).where("quality_verdict.kept").drop("quality_verdict")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    found = decontamination.with_benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("benchmark_matches") == 0).drop("benchmark_matches")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put asterisks in place of secrets."""
    return secret_scan.mask_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode_documents(docs, bpe.default_ranks_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", hide_secrets),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, folder))
    return docs
