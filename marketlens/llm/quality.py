"""Quality rules: which documents hold enough real content to keep.

A linear-chain conditional random field labels the lines of a text as content
or boilerplate, and the share of words in content lines decides.  The field is
trained on a bounded sample of labelled documents, whose lines take the label
of their document; Viterbi decoding then finds the best labelling of every
line of every text.  Two fixed rules come first: a text of under
``MIN_WORDS`` words, or one that mostly repeats itself, is never kept.

Words are what ASCII white space separates.  Defined results: NULL text has no
words and is not kept; without labelled documents of both kinds every line
counts as content, so that only the fixed rules decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
# The field is fitted on at most this many labelled documents; it then labels all texts.
TRAINING_DOCUMENTS = 2000
MIN_CONTENT_SHARE = 0.5
# Weighed features of a line: constant, symbols, bars, exclamations, capitals, repeated words, repeated line, short line.
N_FEATURES = 8

VERDICT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def line_features(text: str) -> np.ndarray:
    """One row per line that has a word: its number of words, then the features the field weighs."""
    rows, seen = [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        n = len(words)
        rows.append(
            (
                n,
                1.0,
                min(1.0, sum(map(line.count, "#*$%&<>")) / n),
                min(1.0, line.count("|") / n),
                min(1.0, line.count("!") / n),
                float(n > 2 and line.isupper()),
                sum(map(eq, words, words[1:])) / n,
                float(line in seen),
                float(n < 5),
            )
        )
        seen.add(line)
    return np.array(rows, float).reshape(len(rows), 1 + N_FEATURES)


@dataclass(frozen=True)
class LineField:
    """A two-label linear-chain conditional random field; label 1 is content.

    ``weights`` score label 1 against label 0 from a line's features;
    ``moves[a, b]`` scores label ``b`` after label ``a``.
    """

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(cls, texts: Sequence[np.ndarray], labels: Sequence[int], rounds: int = 400, penalty: float = 0.0005) -> LineField:
        """Maximise the penalised likelihood of the labels by gradient ascent."""
        chains = [(x[:, 1:], y) for x, y in zip(texts, labels, strict=True) if len(x)]
        weights, moves = np.zeros(N_FEATURES), np.zeros((2, 2))
        if len({y for _, y in chains}) < 2:
            return cls(weights, moves)
        # Long texts are cut into chains of 16 lines, which all count.
        chains = [(x[at : at + 16], y) for x, y in chains for at in range(0, len(x), 16)]
        longest = max(len(x) for x, _ in chains)
        size = np.array([len(x) for x, _ in chains])
        features = np.zeros((longest, len(chains), N_FEATURES))
        for i, (x, _) in enumerate(chains):
            features[: len(x), i] = x
        there = np.arange(longest)[:, None] < size
        gold = np.array([y for _, y in chains]) * there
        # Each label weighs as much as the other, whichever has more documents.
        share = gold[0].mean()
        weight = np.where(gold[0] == 1, 0.5 / share, 0.5 / (1 - share))
        steps = there[1:] * weight
        seen_moves = np.array([[(steps * (gold[0] == 0)).sum(), 0], [0, (steps * (gold[0] == 1)).sum()]])
        total = (there * weight).sum()
        for _ in range(rounds):
            score = np.stack([np.zeros(there.shape), features @ weights], axis=-1) * there[..., None]
            ahead, back = np.empty_like(score), np.zeros_like(score)
            ahead[0] = score[0]
            for t in range(1, longest):
                moved = np.logaddexp.reduce(ahead[t - 1][:, :, None] + moves, axis=1) + score[t]
                ahead[t] = np.where(there[t][:, None], moved, ahead[t - 1])
            for t in range(longest - 2, -1, -1):
                moved = np.logaddexp.reduce((back[t + 1] + score[t + 1])[:, None, :] + moves, axis=2)
                back[t] = np.where(there[t + 1][:, None], moved, 0)
            whole = np.logaddexp.reduce(ahead[-1], axis=1)
            is_content = np.exp(ahead[..., 1] + back[..., 1] - whole) * there
            pair = ahead[:-1, :, :, None] + moves + (score[1:] + back[1:])[:, :, None, :] - whole[:, None, None]
            expected = (np.exp(np.minimum(pair, 0)) * steps[..., None, None]).sum(axis=(0, 1))
            weights = weights + 2 * (np.einsum("tc,tcf->f", (gold - is_content) * weight, features) / total - penalty * weights)
            moves = moves + 2 * ((seen_moves - expected) / total - penalty * moves)
        return cls(weights, moves)

    def label(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines (Viterbi); ties go to content."""
        (stay0, up), (down, stay1) = self.moves.tolist()
        best0 = best1 = 0.0
        came: list[tuple[int, int]] = []
        for i, score in enumerate((features[:, 1:] @ self.weights).tolist()):
            if i:
                came.append((int(best1 + down >= best0 + stay0), int(best1 + stay1 >= best0 + up)))
                best0, best1 = max(best0 + stay0, best1 + down), max(best0 + up, best1 + stay1)
            best1 += score
        labels = [int(best1 >= best0)]
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1][: len(features)])

    def content_share(self, text: str) -> float:
        """Share of a text's words that stand in content lines; 0 for a text without words."""
        features = line_features(text)
        if not len(features):
            return 0.0
        return float(features[:, 0] @ self.label(features) / features[:, 0].sum())


def train_line_field(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on at most ``documents`` labelled documents, chosen by a hash of their id."""
    sample = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(documents)
    )

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([line_features(text.as_py() or "").ravel() for text in texts], pa.list_(pa.float64()))

    # At most ``documents`` rows are broadcast, and as many come back to be fitted.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", features("text").alias("x"), "quality")
    found = sorted(rows.collect(), key=lambda row: (row.doc_id, row.x))
    return LineField.fit([np.array(row.x).reshape(-1, 1 + N_FEATURES) for row in found], [row.quality for row in found])


def judge_text(text: Column, field: LineField) -> Column:
    """Struct column: statistics of a text and the share of its words in content lines."""

    @F.arrow_udf(VERDICT)
    def judge(texts: pa.Array) -> pa.Array:
        rows = [(*text_statistics(text), field.content_share(text)) for text in (value.as_py() or "" for value in texts)]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = [pa.int64()] * 5 + [pa.float64()]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return judge(text)


def judge_documents(docs: DataFrame, field: LineField, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """``docs`` with a struct column ``quality_verdict``: text statistics, ``content_share``, ``base_failed`` and ``kept``."""
    v = F.col("quality_verdict")
    failed = (v.n_words < MIN_WORDS) | (100 * v.n_repeat_words > MAX_REPEATED_PERCENT * v.n_words)
    judged = docs.withColumn("quality_verdict", judge_text(F.col("text"), field))
    judged = judged.withColumn("quality_verdict", v.withField("base_failed", failed))
    return judged.withColumn("quality_verdict", v.withField("kept", ~v.base_failed & (v.content_share >= min_content_share)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document: its statistics, whether the fixed rules reject it, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    field = train_line_field(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_documents(docs, field).select("doc_id", "quality_verdict.*")
