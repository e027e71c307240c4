"""License scan: label the licenses and rights notices that texts carry.

The wording of common notices (``license_notices``) is indexed by word: for each
word, the notices and positions where it stands.  Word frequencies over all texts
say which words are rare.  Of each text, the rarest license words are looked up,
and a notice is a candidate where enough of them stand as far apart in the text as
in the notice.  A candidate counts once all its key phrases are found, word for
word.  Three phrases that need no notice are looked for everywhere.

Everything runs as SQL expressions.  Words are runs of digits, letters and
non-ASCII signs, with A-Z in lower case.  Defined results: NULL and empty texts
have no words and no labels; each label is given once.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.license_notices import NOTICES

# Between words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that are a notice by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# How many of a text's rarest license words are looked up, and how many must stand in place in a notice.
RARE_WORDS = 48
MIN_IN_PLACE = 2
# Shares of a notice's words in place that the score tells apart.
LEVELS = (2, 4, 8, 16, 32)


def plain_words(text: str) -> list[str]:
    """Words of a notice or phrase, as ``words_of`` finds them in a column."""
    return [word for word in re.split(SEPARATORS, text.lower()) if word]


def words_of(text: Column) -> Column:
    """All words of a text in order."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Positions, from 0, where the words of a phrase stand one after another."""
    first, *others = phrase.split()

    def stands_at(at: Column) -> Column:
        return reduce(lambda so_far, n: so_far & (F.get(words, at + n) == others[n - 1]), range(1, len(others) + 1), F.lit(True))

    starts = F.filter(F.transform(words, lambda word, at: F.when(word == first, at)), lambda at: at.isNotNull())
    all_there = reduce(lambda a, b: a & b, [F.array_contains(words, word) for word in (first, *others)])
    return F.when(all_there, F.filter(starts, stands_at)).otherwise(F.array().cast("array<int>"))


def words_by_rarity(words: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every notice word over all rows of the column ``words``, rarest first; words in none are left out."""
    vocabulary = sorted({word for notice in NOTICES for word in plain_words(notice.wording)})
    # The empty word stands for the row itself.
    held = F.concat(F.array(F.lit("")), F.array_intersect(F.array(*map(F.lit, vocabulary)), "words"))
    # One row for each notice word at most comes back.
    counts = dict(words.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    rarity = {word: math.log(counts[""] / counts[word]) for word in vocabulary if word in counts}
    return dict(sorted(rarity.items(), key=lambda item: (-item[1], item[0])))


def notice_postings() -> Column:
    """Map of each notice word to the notices (``n``) and positions (``at``) where it stands."""
    found = defaultdict(list)
    for number, notice in enumerate(NOTICES):
        for at, word in enumerate(plain_words(notice.wording)):
            found[word].append({"n": number, "at": at})
    return F.from_json(F.lit(json.dumps(found)), "map<string,array<struct<n:int,at:int>>>")


def sorted_starts(words: Column, rare: Column) -> Column:
    """For each rare word of a text and each notice that has it, where in the text the notice would begin; sorted."""

    def hits_of(rare: Column) -> Column:
        found = F.transform(words, lambda word, at: F.when(F.array_contains(rare, word), F.struct(word.alias("word"), at.alias("at"))))
        return F.filter(found, lambda hit: hit.isNotNull())

    # As a variable of a function, the rare words are worked out once and not again for each word.
    hits = F.get(F.transform(F.array(rare), hits_of), 0)
    postings = notice_postings()

    def begins(hit: Column) -> Column:
        return F.transform(postings[hit["word"]], lambda p: F.struct(p["n"].alias("n"), (hit["at"] - p["at"]).alias("start")))

    return F.array_sort(F.flatten(F.transform(hits, begins)))


def in_place(starts: Column, least: int) -> Column:
    """Notices for which at least ``least`` words agree on where they begin."""
    agreed = F.transform(starts, lambda start, at: F.when(F.get(starts, at + least - 1) == start, start["n"]))
    return F.array_distinct(F.array_compact(agreed))


def with_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``license``: ``n_words``, ``phrases`` (places of each phrase), ``labels`` and ``score``.

    ``score`` is 1 for a phrase or a whole notice, less where fewer of a notice's
    words stand in place, and 0 without labels.
    """
    split = docs.withColumn("__words", words_of(F.col("text")))
    rarity = words_by_rarity(split.select(F.col("__words").alias("words")))
    words, levels = F.col("__words"), [F.col(f"__level{least}") for least in LEVELS]
    # Notices with a phrase that no text can hold are not looked for.
    phrases_of = {n: [plain_words(phrase) for phrase in notice.phrases] for n, notice in enumerate(NOTICES)}
    possible = {n: phrases for n, phrases in phrases_of.items() if all(word in rarity for phrase in phrases for word in phrase)}
    none = F.array().cast("array<struct<label:string,share:double>>")

    split = split.withColumn("__starts", F.array().cast("array<struct<n:int,start:int>>"))
    if possible:
        # A text without the rarest word of any key phrase holds no notice.
        anchors = sorted({max(phrases[0], key=rarity.get) for phrases in possible.values()})
        rare = F.slice(F.array_intersect(F.array(*map(F.lit, rarity)), words), 1, RARE_WORDS)
        has_anchor = F.size(F.array_intersect(F.array(*map(F.lit, anchors)), words)) > 0
        split = split.withColumn("__starts", F.when(has_anchor, sorted_starts(words, rare)).otherwise(F.col("__starts")))
    split = split.select("*", *[in_place(F.col("__starts"), least).alias(f"__level{least}") for least in LEVELS])

    found = []
    for n, phrases in possible.items():
        # A level that the notice's own words can reach.
        most = min(len(set(plain_words(NOTICES[n].wording))), RARE_WORDS)
        reached = [F.when(F.array_contains(level, n), F.lit(least)) for least, level in zip(LEVELS, levels, strict=True)]
        share = F.least(F.lit(1.0), F.coalesce(*reached[::-1]) / max(least for least in LEVELS if least <= most))
        stands = reduce(lambda a, b: a & b, [F.size(phrase_places(words, " ".join(phrase))) > 0 for phrase in phrases])
        is_found = F.array_contains(levels[0], n) & stands
        found.append(F.when(is_found, F.struct(F.lit(NOTICES[n].label).alias("label"), share.alias("share"))))
    by_notice = F.when(F.size(levels[0]) > 0, F.array_compact(F.array(*found))).otherwise(none) if found else none

    phrases = F.struct(*[phrase_places(words, phrase).alias(label) for phrase, label in PHRASES.items()])
    split = split.withColumn("__phrases", phrases)
    by_phrase = [F.when(F.size(F.col("__phrases")[label]) > 0, F.struct(F.lit(label).alias("label"), F.lit(1.0).alias("share"))) for label in PHRASES.values()]
    split = split.withColumn("__found", F.concat(by_notice, F.array_compact(F.array(*by_phrase))))
    result = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.col("__phrases").alias("phrases"),
        F.array_sort(F.array_distinct("__found.label")).alias("labels"),
        F.coalesce(F.array_max("__found.share"), F.lit(0.0)).alias("score"),
    )
    return split.withColumn("license", result).drop("__words", "__starts", "__phrases", "__found", *[f"__level{least}" for least in LEVELS])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, with the number and places of the phrases that are a notice by themselves."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_licenses(docs).select("doc_id", "license.*")
    places = F.concat(*[F.col("phrases")[label] for label in PHRASES.values()])
    by_phrase = F.array_compact(F.array(*[F.when(F.size(F.col("phrases")[label]) > 0, label) for label in PHRASES.values()]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(by_phrase), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
