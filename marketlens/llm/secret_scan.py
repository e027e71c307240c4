"""Secret scan: find credentials in texts by their form and by their entropy.

Three kinds have a fixed form: values assigned to names such as ``password``,
cloud access keys, and long hexadecimal strings.  The fourth is any long string
of characters that secrets are made of whose entropy is too high for a word or a
name: a window slides over it, the counts of its characters are updated by the
one that enters and the one that leaves, and the highest Shannon entropy of any
window is held against the limit of its character class.  Letters and digits that
stand together for a whole window are also judged by themselves, and a name before an
equals sign is left out, so that what stands in front of a key does not change the
key's class, nor hide it.  Strings on the allow list (UUIDs,
words and numbers joined by separators, placeholders) are let pass.

Everything runs as SQL expressions.  Defined results: NULL text holds nothing;
positions count code points, the end exclusive; a string that one fixed form covers
from end to end is not reported again for its entropy.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
# Kinds in the order in which they are listed where they start together.
FORMS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}"}
ENTROPY = "entropy"

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# Highest entropy in bits that a window of each character class may have; the first class that fits counts.
# Fewer characters to choose from repeat more often, so that random keys of a small class have less entropy.
LIMITS = {
    r"^(?i)[0-9a-f-]+$": 2.8,
    r"^([A-Z2-7]+|[a-z2-7]+)=*$": 3.2,
    r"^([A-Z0-9]+|[a-z0-9]+)$": 3.3,
    r"^[A-Za-z0-9+]+=*$": 3.5,
}
# For strings with separators, which names and paths have too.
OTHER_LIMIT = 3.8
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[+/_=-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([+/_=-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[+/_=-]*$",
    r"(?i)example|sample|placeholder|dummy|xxxx|abcdef|123456",
)
# Character codes that candidates may have: from + to z.
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1


def _found(text: Column, pattern: str) -> tuple[Column, Column]:
    """The matches of a pattern, and the parts of the text around them."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)


def _spans(text: Column, kind: str, order: int, pattern: str, wanted) -> Column:
    """Spans of those matches of a pattern that are ``wanted``."""
    matches, around = _found(text, pattern)
    none = F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string>>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.length(match["string"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(wanted(match["string"]), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(matches.alias("string"), around.alias("before"))
    pairs = F.filter(pairs, lambda pair: pair["string"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda state: state["spans"])).otherwise(none)


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits, of any window of ``WINDOW`` characters of a string.

    A window's entropy is log2(w) - sum(n log2 n) / w; the sum and the counts n
    change only by the character that enters and the one that leaves.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: F.ascii(c) - FIRST_CODE)
    steps = F.transform(codes, lambda code, at: F.struct(code.alias("enters"), F.when(at >= WINDOW, F.get(codes, at - WINDOW)).otherwise(-1).alias("leaves")))

    def slide(state: Column, step: Column) -> Column:
        counts, enters, leaves = state["counts"], step["enters"], step["leaves"]
        gone = F.when(leaves >= 0, F.get(counts, leaves)).otherwise(0)
        there = F.get(counts, enters) - (enters == leaves).cast("int")
        total = (
            state["total"]
            - F.when(leaves >= 0, F.get(weights, gone) - F.get(weights, gone - 1)).otherwise(0.0)
            + (F.get(weights, there + 1) - F.get(weights, there))
        )
        updated = F.transform(counts, lambda n, code: n + (code == enters).cast("int") - (code == leaves).cast("int"))
        seen = state["seen"] + 1
        # The entropy grows as the total falls, so the least total of a whole window is kept.
        least = F.when(seen >= WINDOW, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(updated.alias("counts"), total.alias("total"), seen.alias("seen"), least.alias("least"))

    start = F.struct(
        F.array_repeat(F.lit(0), CODES).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("seen"), F.lit(WINDOW * math.log2(WINDOW)).alias("least")
    )
    return F.aggregate(steps, start, slide, lambda state: math.log2(WINDOW) - state["least"] / WINDOW)


def _is_random(string: Column) -> Column:
    """Whether a string (or what it assigns to a name), or letters and digits within it, look random and are not allowed.

    Each part is held against the list by itself, so that a name or a path before a
    key does not excuse the key.
    """

    def looks_random(part: Column) -> Column:
        limit = reduce(lambda other, item: F.when(part.rlike(item[0]), item[1]).otherwise(other), reversed(LIMITS.items()), F.lit(OTHER_LIMIT))
        allowed = reduce(lambda a, b: a | b, [part.rlike(pattern) for pattern in ALLOWED])
        return part.rlike("[0-9]") & part.rlike("[A-Za-z]") & ~allowed & (highest_entropy(part) > limit)

    value = F.regexp_replace(string, "^.*=(?=[^=])", "")
    runs = F.regexp_extract_all(string, F.lit(f"[A-Za-z0-9]{{{WINDOW},}}"), F.lit(0))
    return F.exists(F.array_distinct(F.concat(F.array(value), runs)), looks_random)


def secret_spans(text: Column) -> Column:
    """All secrets of a text in order: ``array<struct<start, kind_order, end, kind>>``."""
    text = F.coalesce(text, F.lit(""))
    long_enough = {"assign": lambda match: F.length(F.regexp_extract(match, ASSIGNED, 1)) >= MIN_ASSIGNED_CHARS}
    fixed = F.concat(*[_spans(text, kind, i, p, long_enough.get(kind, lambda match: F.lit(True))) for i, (kind, p) in enumerate(FORMS.items())])
    return F.array_sort(F.concat(fixed, _spans(text, ENTROPY, len(FORMS), CANDIDATE, _is_random)))


def with_secrets(docs: DataFrame, spans_col: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of ``text``; spans of high entropy that lie wholly inside a fixed form are left out."""
    spans = F.col(spans_col)

    def is_new(span: Column) -> Column:
        return (span["kind"] != ENTROPY) | ~F.exists(
            spans, lambda other: (other["kind"] != ENTROPY) & (other["start"] <= span["start"]) & (other["end"] >= span["end"])
        )

    return docs.withColumn(spans_col, secret_spans(F.col("text"))).withColumn(spans_col, F.filter(spans, is_new))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with an asterisk in place of each character of a secret in ``text``; all else stays as it is."""
    found = with_secrets(docs, "__secrets")
    text = F.col("text")

    def hide(state: Column, span: Column) -> Column:
        start = F.greatest(state["at"], span["start"])
        end = F.greatest(state["at"], span["end"])
        parts = F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, start - state["at"]), F.repeat(F.lit("*"), end - start)))
        return F.struct(end.alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    hidden = F.aggregate(
        "__secrets", start, hide, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    )
    return found.withColumn("text", F.when(F.size("__secrets") > 0, hidden).otherwise(text)).drop("__secrets")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each fixed form, and where all of them stand."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs).select("doc_id", "secrets")
    fixed = F.filter("secrets", lambda span: span["kind"] != ENTROPY)
    kinds = F.transform("secrets", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(span_list(fixed), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
