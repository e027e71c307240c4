"""Checksums of spans against zlib, and drawn documents against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from marketlens.llm.importance import REACH, documents_like_benchmark, feature_buckets, resample, span_sums
from tests.llm.conftest import prose

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[bytes]:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [w.encode() for w in words] + [f"{a} {b}".encode() for a, b in zip(words, words[1:])]


def test_spans_have_the_checksum_of_the_standard_library():
    pick = random.Random(2)
    lengths = [1, 2, 3, 4, 5, REACH - 1, REACH, REACH + 1, 2 * REACH, 5 * REACH + 3, 1 << 21] + [pick.randint(1, 3 * REACH) for _ in range(300)]
    words = [pick.randbytes(n) for n in lengths]
    data = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum([n + 1 for n in lengths]) - 1
    assert span_sums(data, ends - lengths, ends).tolist() == [zlib.crc32(w) for w in words]


def test_features_are_words_and_pairs():
    for text in [None, "", " - ", "One", "One, TWO", "a  b\tc\nd", "É é x1-2", "中文 字", " lead", "trail ", "x" * 9000 + " y", prose(1, 5000)]:
        n_words, buckets = feature_buckets(text)
        assert n_words == (len(features(text)) + 1) // 2
        assert Counter(buckets.tolist()) == Counter(zlib.crc32(f) % 10_000 for f in features(text))


def test_scores_and_ranks_equal_a_plain_computation(spark, write_tables):
    texts = [prose(k % 70, 5 + k) for k in range(120)] + [None, "", "short text", prose(5, 30) + " " + prose(900, 40)]
    target = [prose(900 + k, 40) for k in range(5)] + [None]
    folder = write_tables(documents=list(enumerate(texts)), benchmark=list(enumerate(target)))
    source, wanted = (Counter(zlib.crc32(f) % 10_000 for t in side for f in features(t)) for side in (texts, target))
    s_all, t_all = source.total(), wanted.total()

    def gain(bucket):
        s, t = source[bucket], wanted[bucket]
        return math.floor(1000 * math.log((t + 1) * (s_all + 10_000) / ((s + 1) * (t_all + 10_000))))

    expected = {}
    for doc_id, text in enumerate(texts):
        gains = [gain(zlib.crc32(f) % 10_000) for f in features(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        expected[doc_id] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = [d for d, text in enumerate(texts) if len(WORDS.findall(text or "")) >= 20]
    for rank, doc_id in enumerate(sorted(able, key=lambda d: (-expected[d][2], d))[: 25 * len(able) // 100], 1):
        expected[doc_id][3] = rank
    rows = documents_like_benchmark(spark, folder).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in rows} == expected
    assert len(rows) == len(texts)


def test_drawn_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(k, prose(k, 30), k * 2) for k in range(40)], "doc_id long, text string, rank long")
    kept = resample(docs, docs.where("doc_id < 5")).collect()
    assert len(kept) == 10 and all(row["rank"] == 2 * row.doc_id for row in kept)
