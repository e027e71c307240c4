"""Benchmark decontamination: find documents that hold a benchmark item, give or take a few edits.

An item may differ from its copy by one edit in every ``CHARS_PER_EDIT``
characters.  It is split into one piece more than that, so that at least one
piece survives in any copy.  An automaton finds all exact piece hits of a text in
one pass, and the text around each hit is compared with the whole item by Myers'
bit-parallel edit distance.

Items and texts are compared in lower case with every run of other signs than
letters and digits as one space.  Every item with a letter or digit is searched for.
One that is too short for an edit must stand in the text exactly and as whole words;
in scripts that put no spaces between words, a word may end after any character.

Defined results: NULL and empty texts match nothing; equal items under different ids
all match; an empty benchmark matches nothing.  The benchmark goes to the executors in
blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

import ahocorasick
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import reliable_checkpoint, remove_copy

CHARS_PER_EDIT = 12
# Characters of benchmark text that are searched for in one pass over the documents.
BLOCK_CHARS = 20_000_000

_OTHER_SIGNS = regex.compile(r"[^\p{L}\p{N}]+")
# The same signs of ASCII; a table is faster than the expression.
_OTHER_ASCII = {at: " " for at in range(128) if not chr(at).isalnum()}
# Space, and letters of scripts that are written without it.
_WORD_END = regex.compile(r"[ \p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")
MATCHES = "array<struct<item_id:bigint,distance:int>>"


def plain(text: str | None) -> str:
    """A text in lower case, its words joined by single spaces."""
    text = (text or "").lower()
    text = text.translate(_OTHER_ASCII) if text.isascii() else _OTHER_SIGNS.sub(" ", text)
    return " ".join(text.split())


def between_words(text: str, at: int) -> bool:
    """Whether a word of a plain text may end, and another begin, before position ``at``."""
    return at in (0, len(text)) or _WORD_END.search(text, at - 1, at + 1) is not None


class EditPattern:
    """A text to look for, prepared for Myers' bit-parallel edit distance."""

    def __init__(self, text: str):
        self.text = text
        self.places: dict[str, int] = defaultdict(int)
        for at, sign in enumerate(text):
            self.places[sign] |= 1 << at

    def distance(self, text: str) -> int:
        """The fewest edits between the pattern and any part of ``text``."""
        every = (1 << len(self.text)) - 1
        last = (every + 1) >> 1
        places = self.places.get
        up, down, score = every, 0, len(self.text)
        best = score
        for sign in text:
            same = places(sign, 0)
            vertical = same | down
            horizontal = (((same & up) + up) ^ up) | same
            rise = (down | ~(horizontal | up)) & every
            fall = up & horizontal
            if rise & last:
                score += 1
            elif fall & last:
                score -= 1
                best = min(best, score)
            rise, fall = rise << 1, fall << 1
            up = (fall | ~(vertical | rise)) & every
            down = rise & vertical & every
        return best


class BenchmarkIndex:
    """Pieces of benchmark items in one automaton, which each Python worker builds once."""

    def __init__(self, items: Sequence[tuple[int, str]]):
        self.items = items

    def __getstate__(self) -> dict:
        return {"items": self.items}

    @cached_property
    def patterns(self) -> list[EditPattern]:
        return [EditPattern(text) for _, text in self.items]

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Automaton over all pieces; the value of each lists the items that have it, and where."""
        found = defaultdict(list)
        for number, (_, text) in enumerate(self.items):
            count = len(text) // CHARS_PER_EDIT + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                found[text[start:end]].append((number, end))
        automaton = ahocorasick.Automaton()
        for piece, where in found.items():
            automaton.add_word(piece, where)
        automaton.make_automaton()
        return automaton

    def matches(self, text: str | None) -> list[tuple[int, int]]:
        """Items that a text holds, with their least distance."""
        text = plain(text)
        if not text or not self.items:
            return []
        starts = defaultdict(set)
        for end, where in self.pieces.iter(text):
            for number, piece_end in where:
                starts[number].add(end + 1 - piece_end)
        found = []
        for number, places in starts.items():
            item_id, item = self.items[number]
            edits = len(item) // CHARS_PER_EDIT
            if not edits:  # the item is its only piece, so it stands at every place found
                if any(between_words(text, start) and between_words(text, start + len(item)) for start in places):
                    found.append((item_id, 0))
                continue
            best = self._least_distance(text, number, sorted(places), edits)
            if best <= edits:
                found.append((item_id, best))
        return sorted(found, key=lambda match: (match[0] is None, match))

    def _least_distance(self, text: str, number: int, starts: list[int], edits: int) -> int:
        item = self.items[number][1]
        if any(text.startswith(item, start) for start in starts if start >= 0):
            return 0
        best, at = len(item), 0
        while at < len(starts):
            # Places close to each other are looked at together.
            first = last = starts[at]
            while at < len(starts) and starts[at] <= last + 2 * edits:
                last = starts[at]
                at += 1
            around = text[max(0, first - edits) : last + len(item) + edits]
            best = min(best, self.patterns[number].distance(around))
        return best


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> list[DataFrame]:
    """The benchmark (``item_id``, ``text``) in parts of about ``block_chars`` characters."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(size / block_chars)
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) for block in range(blocks)]


def _matches(text: Column, index: Broadcast) -> Column:
    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        rows = [[{"item_id": item, "distance": distance} for item, distance in index.value.matches(text.as_py())] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])))

    return search(text)


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matches_col: str = "benchmark_matches", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``docs`` with the benchmark items that each ``text`` holds, as an array of ``item_id`` and ``distance``.

    A benchmark larger than a block is searched for block by block: the documents
    are stored with what was found so far, and only then does the next block go out
    to the executors.
    """
    found = docs.withColumn(matches_col, F.array().cast(MATCHES))
    stored = index = None
    for block in benchmark_blocks(benchmark, block_chars):
        if index:
            following = reliable_checkpoint(found)
            index.destroy()
            if stored:
                remove_copy(stored)
            found = stored = following
        items = {(row.item_id, plain(row.text)) for row in block.collect()}
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([(item_id, text) for item_id, text in items if text]))
        found = found.withColumn(matches_col, F.concat(matches_col, _matches(F.col("text"), index)))
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with their edit distance."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("benchmark_matches").alias("m")).select("doc_id", "m.item_id", "m.distance")
