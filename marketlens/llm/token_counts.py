"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet table of text digests and counts, one folder for each
version of a tokenizer.  Texts meet the stored counts by digest; of those that
have none, one copy each is encoded and its count appended.  A text is digested
in the form in which the tokenizer sees it: a space counts as the sign that
stands for it in the vocabulary.

Defined results: NULL text counts as empty and has no tokens; texts are never
cut; special-token strings inside a text are ordinary text.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import reliable_checkpoint
from marketlens.sources.catalog import output_root

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
CACHE_SCHEMA = "text_digest binary, n_tokens long, tokenizer string"
SPACE_SIGN = "\N{LOWER ONE EIGHTH BLOCK}"


@lru_cache(maxsize=2)
def tokenizer(model_path: str) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer of a model file, loaded once in each Python worker."""
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def tokenizer_version(model_path: str) -> str:
    """A digest of the model file, which names the tokenizer's part of the cache."""
    with open(model_path, "rb") as model:
        return hashlib.file_digest(model, "sha256").hexdigest()[:32]


def text_digest(text: Column) -> Column:
    """Digest of a text in the form that the tokenizer sees."""
    return F.unhex(F.sha2(F.replace(F.coalesce(text, F.lit("")), F.lit(" "), F.lit(SPACE_SIGN)), 256))


def encoded_length(text: Column, model_path: str) -> Column:
    """Number of tokens of a text, by running the tokenizer."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = tokenizer(model_path).encode
        return pa.array([len(encode(text.as_py() or "")) for text in texts], pa.int64())

    return count(text)


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``text_digest`` and ``n_tokens`` of all texts that the cache knows for a tokenizer version."""
    # Appending no rows makes the folder if there is none yet.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    # Two jobs may have appended the same text.
    return known.groupBy("text_digest").agg(F.min("n_tokens").alias("n_tokens"))


def with_token_counts(docs: DataFrame, cache: str, model_path: str) -> DataFrame:
    """``docs`` with ``n_tokens`` of ``text``; encodes what the cache lacks and appends it there.

    ``cache`` is a folder that the driver and all executors share.  A column
    called ``n_tokens`` is replaced.
    """
    spark, version = docs.sparkSession, tokenizer_version(model_path)
    digested = docs.drop("n_tokens").withColumn("__digest", text_digest(F.col("text")))
    known = stored_counts(spark, cache, version)
    # Copies are folded before the shuffle, so that a text found very often is moved and encoded once.
    distinct = digested.groupBy("__digest").agg(F.first("text").alias("text")).withColumnRenamed("__digest", "text_digest")
    misses = distinct.join(known, "text_digest", "left_anti")
    counted = misses.select("text_digest", encoded_length(F.col("text"), model_path).alias("n_tokens"), F.lit(version).alias("tokenizer"))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache)
    # Stored, so that the join is free to split the rows of a text that is found very often.
    counts = reliable_checkpoint(stored_counts(spark, cache, version).withColumnRenamed("text_digest", "__digest"))
    return digested.join(counts, "__digest").drop("__digest")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context of 4096; known texts come from the cache under the output folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = with_token_counts(docs, f"{output_root(spark)}/token_counts", os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
