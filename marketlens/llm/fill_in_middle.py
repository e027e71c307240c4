"""Fill-in-the-middle training texts: a text is cut at two places and its parts are put in another order.

Texts are cut between units: a run of the letters A-Z and a-z is one unit, any
other character one of its own.  The cuts are found without walking through the
text.  Its UTF-8 bytes are viewed as 64-bit words, and the top bit of every byte
that ends a unit is set by arithmetic on eight bytes at once.  Counting those bits
word by word and summing up the counts leads to the word that holds the n-th end,
and a sum within that word to its byte.

A cut text is written in one of two forms, with the marks ``<P>``, ``<S>`` and
``<M>`` before the prefix, the suffix and the middle:

* ``psm``: prefix, suffix, middle;
* ``spm``: suffix, prefix, middle.

Cuts and forms are drawn from a digest of the document's id, so a rerun, or a
task that runs again after its executor is lost, gives the same text.

Defined results: NULL and empty texts, and texts that hold one of the marks, stay
as they are (form ``plain``), as does a share of all others; NULL text gives an
empty one.  A NULL id is drawn like an empty one, and equal ids alike.  Parts may
be empty.  Whole texts are cut, however long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
PLAIN_PERCENT = 10
SPM_PERCENT = 20

_EVERY_BYTE = 0x0101010101010101
_TOP = np.uint64(0x80 * _EVERY_BYTE)
_LOW_BITS = np.uint64(0x7F * _EVERY_BYTE)
_CASE = np.uint64(0x20 * _EVERY_BYTE)
# Added to seven bits, these carry into the top bit from 'a' on, and from the sign after 'z' on.
_FROM_A = np.uint64((0x80 - ord("a")) * _EVERY_BYTE)
_PAST_Z = np.uint64((0x80 - ord("z") - 1) * _EVERY_BYTE)
_ONE, _BYTE, _REST = np.uint64(1), np.uint64(8), np.uint64(56)


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """The marks of each byte's successor, in its own place."""
    following = marks >> _BYTE
    following[:-1] |= marks[1:] << _REST
    return following


def unit_ends(text: bytes) -> np.ndarray:
    """A text as 64-bit words, in which the top bit of each byte is set if a unit ends there."""
    words = np.frombuffer(text + bytes(-len(text) % 8), "<u8")
    folded = (words | _CASE) & _LOW_BITS
    letters = (folded + _FROM_A) & ~(folded + _PAST_Z) & ~words & _TOP
    inside_character = words & ~(words << _ONE) & _TOP
    ends = ~(_next_byte(inside_character) | (letters & _next_byte(letters))) & _TOP
    if len(text) % 8:
        ends[-1] &= np.uint64((1 << 8 * (len(text) % 8)) - 1)
    return ends


def place_after(units: int, ends: np.ndarray, counts: np.ndarray) -> int:
    """Bytes of the first ``units`` units; ``counts`` are the running counts of ends by word."""
    if not units:
        return 0
    word = int(np.searchsorted(counts, units))
    rank = units - int(counts[word - 1]) if word else units
    # Byte k of the product counts the ends in bytes 0 to k; those that come too early are passed.
    so_far = (int(ends[word]) >> 7) * _EVERY_BYTE & (1 << 64) - 1
    reached = (so_far | int(_TOP)) - rank * _EVERY_BYTE & int(_TOP)
    return 8 * word + (reached & -reached).bit_length() // 8


def cut(text: bytes, first: int, second: int) -> tuple[int, int, int]:
    """Units of a text, and the places of its two cuts, in bytes; the draws pick one of all cuts each."""
    ends = unit_ends(text)
    counts = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    units = int(counts[-1]) if len(counts) else 0
    low, high = sorted((first % (units + 1), second % (units + 1)))
    return units, place_after(low, ends, counts), place_after(high, ends, counts)


@F.arrow_udf(StructType().add("n_units", "long").add("prefix", "string").add("middle", "string").add("suffix", "string"))
def _parts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    rows = []
    for text, *draws in zip(texts, first.to_pylist(), second.to_pylist(), strict=True):
        data = (text.as_py() or "").encode()
        units, start, end = cut(data, *draws)
        rows.append((units, data[:start].decode(), data[start:end].decode(), data[end:].decode()))
    columns = zip(*rows, strict=True) if rows else [()] * 4
    types = [pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n_units", "prefix", "middle", "suffix"])


def with_middle_last(
    docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT, out: str = "fim"
) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with a struct column ``out``, replaced if it exists.

    Its fields are ``n_units``, ``form``, ``prefix``, ``middle`` and ``suffix`` (NULL
    if plain) and ``output``, the text to train on.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, 8 * at + 1, 8), 16, 10).cast("long") for at in range(4))
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (third % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(fourth % 100 < spm_percent, "spm").otherwise("psm")
    part = {name: F.col(f"__parts.{name}") for name in ("prefix", "middle", "suffix")}
    start = F.concat(F.lit(PREFIX), part["prefix"]), F.concat(F.lit(SUFFIX), part["suffix"])
    end = F.concat(F.lit(MIDDLE), part["middle"])
    output = F.when(F.col("__form") == "psm", F.concat(*start, end)).when(F.col("__form") == "spm", F.concat(*start[::-1], end)).otherwise(text)
    cut_only = [F.when(F.col("__form") != "plain", column).alias(name) for name, column in part.items()]
    others = [c for c in docs.columns if c != out]
    return (
        docs.select(*others, form.alias("__form"), _parts(text, first, second).alias("__parts"))
        .withColumn(out, F.struct("__parts.n_units", F.col("__form").alias("form"), *cut_only, output.alias("output")))
        .select(*others, out)
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    before, after = F.when(form == "psm", pieces[1]).otherwise(pieces[2]), F.when(form == "psm", pieces[2]).otherwise(pieces[1])
    return F.when(form == "plain", output).otherwise(F.concat(before, pieces[3], after))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document; digests of the output and of the text restored from it prove that nothing is lost."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    output, form = F.col("fim.output"), F.col("fim.form")
    return with_middle_last(docs).select(
        "doc_id",
        F.col("fim.n_units").alias("n"),
        form.alias("form"),
        F.length("fim.prefix").cast("long").alias("prefix_chars"),
        F.length("fim.middle").cast("long").alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored_text(output, form), 256).alias("restored_sha256"),
    )
