"""Draw the documents that look most like a target corpus, by importance resampling over hashed n-grams.

The features of a text are its words and its pairs of neighbouring words, hashed
into a fixed number of buckets.  A bucket that is more common in the target than
in the documents speaks for a document; the mean over its features is its weight.
Adding noise that is drawn from the document's id (a Gumbel value) and taking the
highest scores gives a sample without replacement with chances in proportion to
the weights.

The hash is CRC-32.  It is linear: but for a constant that depends on the length
alone, the sum of a string is the XOR of one table entry for each of its bytes,
looked up by the byte and its distance from the string's end.  So the sums of all
words of a text come from one look-up over its bytes and one XOR reduction over
the words' spans, and those of all pairs from two more.  The table ends at
``REACH`` bytes; longer spans are summed up in blocks and folded together.

Defined results: NULL texts and texts without words have no features and weight 0;
texts under ``min_words`` words are never drawn; ties go to the smaller id; a NULL
id is drawn like an empty one and comes first among ties.  Repeated rows count as
often as they stand there, and each is drawn for itself.  An empty target or an
empty table of documents is no error.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import reliable_checkpoint
from marketlens.functions.ranking import add_rank

BUCKETS = 10_000
SEED = 7
MIN_WORDS = 20
DRAWN_PERCENT = 25
# Distances from the end of a span that the table covers, and bytes that are looked up at once.
REACH = 256
SLICE_BYTES = 1 << 20
SPACE = ord(" ")

# Small letters, digits and all bytes past ASCII form words; A-Z count as a-z.
_WORD_BYTES = bytes(b if chr(b).isdigit() or chr(b).islower() or b > 127 else SPACE for b in bytes(range(256)).lower())


def _position_table() -> np.ndarray:
    """What byte b adds to the sum at distance d from the end of a string, at 256 * d + b."""
    zero = zlib.crc32(b"\0")
    last = np.array([zlib.crc32(bytes([b])) ^ zero for b in range(256)], np.uint32)
    rows = [last]
    for _ in range(REACH - 1):  # one more zero byte behind it
        rows.append(last[rows[-1] & 0xFF] ^ (rows[-1] >> np.uint32(8)))
    return np.concatenate(rows)


TABLE = _position_table()
# The sum of as many zero bytes: what the length alone adds.
LENGTH_CONSTANTS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _past_block(state: np.ndarray) -> np.ndarray:
    """The register after ``REACH`` more zero bytes; its own four bytes act like the first ones of them."""
    moved = np.zeros_like(state)
    for at in range(4):
        moved ^= TABLE.take((REACH - 1 - at) * 256 + ((state >> np.uint32(8 * at)) & np.uint32(0xFF)).astype(np.int64))
    return moved


def _block_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of the table entries of each block of at most ``REACH`` bytes; blocks lie in order, a byte or none apart."""
    base = starts[0]
    sizes = np.diff(starts, append=ends[-1])
    distance = np.repeat(ends - 1 - base, sizes) - np.arange(ends[-1] - base)
    gaps = distance < 0
    distance[gaps] = 0
    entries = TABLE.take(distance * 256 + data[base : ends[-1]])
    entries[gaps] = 0
    return np.bitwise_xor.reduceat(entries, starts - base)


def span_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``; spans are not empty and lie in order, a byte or none apart."""
    if not len(starts):
        return np.empty(0, np.uint32)
    lengths = ends - starts
    blocks = -(-lengths // REACH)
    # The first block of a span takes what is left over, so that all others are full.
    first = np.cumsum(blocks) - blocks
    owner = np.repeat(np.arange(len(starts)), blocks)
    behind = blocks[owner] - 1 - (np.arange(len(owner)) - first[owner])
    block_ends = ends[owner] - behind * REACH
    block_starts = np.maximum(starts[owner], block_ends - REACH)
    sums = np.empty(len(owner), np.uint32)
    cuts = np.unique(np.searchsorted(block_ends, np.arange(block_ends[0], block_ends[-1] + SLICE_BYTES, SLICE_BYTES)))
    for low, high in zip(cuts, [*cuts[1:], len(owner)], strict=True):
        if low < high:
            sums[low:high] = _block_sums(data, block_starts[low:high], block_ends[low:high])
    found = sums[first] ^ LENGTH_CONSTANTS[lengths - (blocks - 1) * REACH]
    for turn in range(1, int(blocks.max())):
        longer = np.flatnonzero(blocks > turn)
        found[longer] = ~(_past_block(~found[longer]) ^ sums[first[longer] + turn])
    return found


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the buckets of all its words and pairs of words."""
    data = np.frombuffer((text or "").encode().translate(_WORD_BYTES), np.uint8)
    spaces = data == SPACE
    # One space behind each word, and none before the first.
    keep = ~spaces
    keep[1:] |= ~spaces[:-1]
    data = data[keep]
    ends = np.flatnonzero(data == SPACE)
    if len(data) and data[-1] != SPACE:
        ends = np.append(ends, len(data))
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    # Every second pair starts where the one before it ends.
    pairs = [span_sums(data, starts[at:-1:2], ends[at + 1 :: 2]) for at in (0, 1)]
    return len(ends), np.concatenate([span_sums(data, starts, ends), *pairs]) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket is hit by the features of all texts (column ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        hit = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(hit), pa.array(totals[hit])], ["bucket", "n"])

    # One row for each bucket reaches the driver.
    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(buckets, np.int64)
    totals[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to that in the source, rounded down."""
    all_source, all_target, buckets = int(source.sum()), int(target.sum()), len(source)
    ratios = ((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets)) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, out: str = "importance") -> DataFrame:
    """``docs`` with a struct column ``out``: ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words, hit = feature_buckets(text.as_py(), len(gains))
            rows.append((words, len(hit), int(gains[hit].sum()) // len(hit) if len(hit) else 0))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(column) for column in columns], ["n_words", "n_features", "weight"])

    return docs.withColumn(out, weigh("text"))


def draw_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are
    ignored.  ``percent`` of the documents with at least ``min_words`` words are
    drawn and ranked from 1; ``rank`` is NULL for all others.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.ln(-F.ln(draw))).cast("long")
    weighed = with_weights(docs.select("doc_id", "text"), gains).select("doc_id", "importance.*", noise.alias("noise"))
    scored = reliable_checkpoint(weighed.select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score")))
    long_enough = F.col("n_words") >= min_words
    drawn = scored.agg(F.count_if(long_enough)).first()[0] * percent // 100
    # Texts that are too short stand behind all others.
    ranked = add_rank(scored, [(~long_enough).asc(), F.col("score").desc(), F.col("doc_id").asc(), F.col("n_features").asc()])
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """The rows of ``docs`` whose document is drawn, with all their columns."""
    drawn = draw_by_importance(docs, target, percent).where("rank IS NOT NULL").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its likeness to the benchmark's texts, and rank the quarter that is drawn."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_by_importance(docs, target).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
