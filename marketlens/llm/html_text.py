"""Main text of web pages, found by comparing each page with its nearest neighbour on the same host.

Pages of a site share menus, notices and footers.  Pages are sorted by host and
URL path, each is paired with the neighbour whose path is closest, the lines of
the two are aligned by their longest common subsequence, and shared lines are
deleted.  The page's own markup then settles what comparison cannot: text in
elements for navigation, notices, forms, adverts or comments goes even if no
neighbour repeats it, and where a page marks its article, that article is the text,
even if a neighbour carries it too.

A line is the text of one block element, with character references decoded and
each run of white space as one space.  Markup is read as browsers read it: an
element may end where the next begins, and an unfinished tag runs to the end of
the page.  Reading takes time in proportion to the page, whatever is wrong with it.

Defined results: NULL, empty and text-free pages give an empty text; a page without
a neighbour is judged by its markup; pages whose lines are all shared are copies of
one another, and keep them.
"""

from __future__ import annotations

import html
import os.path
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Elements that begin and end a line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of these ends where the next one begins.
ENDS_BEFORE = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
ARTICLE_TAGS = frozenset({"article", "main"})
# Elements that never hold main text.
HIDDEN_TAGS = frozenset("nav footer aside button select label dialog menu head template noscript object svg canvas".split())
# Those that stand inside a line, whatever blocks they hold.
CONTROL_TAGS = ("button", "select", "label", "template", "noscript", "object", "svg", "canvas")
# The same by class, id or role.  Adverts may also stand inside a line, and wrappers may have the article inside.
ADVERT_NAMES = frozenset("ad ads advert advertisement advertising promo sponsored".split())
HIDDEN_NAMES = ADVERT_NAMES | frozenset("comment comments cookie cookies newsletter notice popup related subscribe".split())
WRAPPER_NAMES = frozenset("banner breadcrumb breadcrumbs footer menu nav navbar navigation share sharing sidebar social widget".split())
# Words that may stand beside these in a name, as in site-footer; others, as in has-sidebar, make it another name.
PLACE_WORDS = frozenset("area bar block bottom box button buttons left link links list main right section site top".split())

# Kinds of places: text of the first two is left out, and the best kind on a page is its text.
HIDDEN, WRAPPER, PLAIN, WRAPPED_ARTICLE, ARTICLE = range(5)

_VALUE = r"""(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^\s>]*+))"""
# Every alternative ends at the end of the page at the latest, so that no part of it is read twice.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|"
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+|["'])*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(rf"([^\s=/>]++)(?:\s*+=\s*+{_VALUE})?+")
# Rows of the alignment table that are kept at once, in bits.
_TABLE_BITS = 1 << 26
# Sampled pages for each part that the pages are dealt to.
_SAMPLE = 20


def _names(attributes: str) -> Iterator[set[str]]:
    """The words of each class, id and role of an element."""
    for attribute in _ATTRIBUTE.finditer(attributes):
        if attribute[1].lower() in ("class", "id", "role"):
            for name in (attribute[2] or attribute[3] or attribute[4] or "").lower().split():
                yield set(re.split("[-_]+", name))


def place_kind(tag: str, attributes: str, around: int) -> int:
    """The kind of place inside an element, given that around it."""
    if around == HIDDEN or tag in HIDDEN_TAGS:
        return HIDDEN
    inline = tag not in BLOCK_TAGS
    kind = around
    if tag in ("form", "header") and around < WRAPPED_ARTICLE:
        kind = WRAPPER
    elif tag == "form":
        return HIDDEN
    if attributes and tag not in ("html", "body"):
        for words in _names(attributes):
            own = words - PLACE_WORDS
            if own and own <= (ADVERT_NAMES if inline else HIDDEN_NAMES | WRAPPER_NAMES):
                if own & HIDDEN_NAMES:
                    return HIDDEN
                kind = WRAPPER
    if tag in ARTICLE_TAGS:
        return WRAPPED_ARTICLE if kind in (WRAPPER, WRAPPED_ARTICLE) else ARTICLE
    return kind


def page_lines(page: str | None) -> list[tuple[str, int]]:
    """Lines of a page in order, each with the kind of place it stands in."""
    lines: list[tuple[str, int]] = []
    words: list[str] = []
    # Open elements that matter: all blocks, and whatever is left out or stands in it.
    inside: list[tuple[str, int]] = [("", PLAIN)]
    opened: Counter[str] = Counter()

    def end_line(kind: int) -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            lines.append((text, kind))

    def close(tag: str) -> None:
        name = None
        while name != tag:
            name, kind = inside.pop()
            opened[name] -= 1
            if kind > WRAPPER:
                end_line(kind)

    page, at = page or "", 0
    for markup in _MARKUP.finditer(page):
        if inside[-1][1] > WRAPPER:
            words.append(page[at : markup.start()])
        at = markup.end()
        if not markup[3]:
            continue
        tag = markup[3].lower()
        if markup[2]:
            if opened[tag]:
                close(tag)
            continue
        block = tag in BLOCK_TAGS
        if block and opened["p"] and not any(map(opened.__getitem__, CONTROL_TAGS)):
            close("p")
        if inside[-1][0] in ENDS_BEFORE.get(tag, ()):
            close(inside[-1][0])
        around = inside[-1][1]
        if around > WRAPPER:
            if block:
                end_line(around)
            elif tag == "br":
                words.append(" ")
        if tag in VOID_TAGS:
            continue
        kind = place_kind(tag, markup[4], around)
        if block or kind <= WRAPPER:
            inside.append((tag, kind))
            opened[tag] += 1
    if inside[-1][1] > WRAPPER:
        words.append(page[at:])
    close("")
    return lines


def _rows(a: list[str], b: list[str]) -> list[int]:
    """Bit rows of the table of longest common subsequences; bit j of row i is 0 where b[j] makes it longer."""
    every, places = (1 << len(b)) - 1, {}
    for at, key in enumerate(b):
        places[key] = places.get(key, 0) | 1 << at
    rows = [every]
    for key in a:
        row = rows[-1]
        same = row & places.get(key, 0)
        rows.append(((row + same) | (row - same)) & every)
    return rows


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    start = len(os.path.commonprefix([a, b]))
    end = len(os.path.commonprefix([a[start:][::-1], b[start:][::-1]]))
    found = {*range(start), *range(len(a) - end, len(a))}
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if len(a) > 1 and len(a) * len(b) > _TABLE_BITS:
        # Split where the two halves of ``a`` share most with the two parts of ``b``.
        half = len(a) // 2
        ahead, back = _rows(a[:half], b)[-1], _rows(a[half:][::-1], b[::-1])[-1]
        total = best = len(b) - back.bit_count()
        cut, back_bits, ahead_bits = 0, f"{back:0{len(b)}b}", f"{ahead:0{len(b)}b}"[::-1]
        for at in range(len(b)):
            total += (ahead_bits[at] == "0") - (back_bits[at] == "0")
            if total > best:
                best, cut = total, at + 1
        first, second = shared_lines(a[:half], b[:cut]), shared_lines(a[half:], b[cut:])
        return found | {start + at for at in first} | {start + half + at for at in second}
    rows, i, j = _rows(a, b), len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif a[i - 1] == b[j - 1]:
            found.add(start + i - 1)
            i, j = i - 1, j - 1
        else:
            i -= 1
    return found


class Page(NamedTuple):
    """A page that has been read, with its place among the others."""

    part: int
    host: str
    path: str
    lines: list[str]
    kinds: list[int]


def main_text(page: Page, *others: Page | None) -> str:
    """The lines that comparison with the closest of the others and the page's own markup leave."""
    own = max(page.kinds, default=HIDDEN)
    kept = [line for line, kind in zip(page.lines, page.kinds, strict=True) if kind == own]
    near = [other for other in others if other and (other.part, other.host) == (page.part, page.host)]
    if own == PLAIN and near:
        closest = max(near, key=lambda other: len(os.path.commonprefix([page.path, other.path])))
        shared = shared_lines(kept, closest.lines)
        if len(shared) < len(kept):
            kept = [line for at, line in enumerate(kept) if at not in shared]
    return "\n".join(kept)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted pages one after another, and compare each with those before and after it."""

    before = last = held = None
    for batch in chain(batches, [None]):
        rows = [part.select(["row", "own"]) for part in (held, batch) if part is not None]
        texts = []
        for at in range(batch.num_rows if batch else 0):
            part, host, path, source = (batch.column(name)[at].as_py() for name in ("part", "host", "path", "html"))
            lines = page_lines(source)
            page = Page(part, host, path, [line for line, _ in lines], [kind for _, kind in lines])
            if last:
                texts.append(main_text(last, before, page))
            before, last = last, page
        if batch is None and last:
            texts.append(main_text(last, before))
        if texts:
            # The last page waits for the one after it.
            done = pa.Table.from_batches(rows).slice(0, len(texts)).append_column("text", pa.array(texts, pa.string()))
            yield from done.filter(done["own"]).select(["row", "text"]).to_batches()
        held = batch.slice(batch.num_rows - 1) if batch else None


def with_main_text(pages: DataFrame, text_col: str = "text") -> DataFrame:
    """``pages`` (``url``, ``html`` and any other columns but ``html``) with their main text in ``text_col``.

    Pages are dealt to parts by ranges of their place, and each part also gets the
    page before its first and the one after its last, so that the result does not
    depend on where parts begin.
    """
    others = [c for c in pages.columns if c not in ("html", text_col)]
    # Host and path name a place in the site; scheme, query and fragment do not.
    place = r"(?i)^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    located = pages.select(
        F.struct(*others).alias("row"),
        F.lower(F.regexp_extract(url, place, 1)).alias("host"),
        F.regexp_extract(url, place, 2).alias("path"),
        F.xxhash64(*others, "html").alias("tie"),
        "html",
    )
    order = ["host", "path", "tie"]
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A sample of bounded size; it only decides where parts begin.
    sample = located.select(*order).orderBy(F.xxhash64("tie"), *order).limit(_SAMPLE * parts).collect()
    begins = sorted(map(tuple, sample))[_SAMPLE::_SAMPLE]

    @F.arrow_udf("int")
    def part_of(host: pa.Array, path: pa.Array, tie: pa.Array) -> pa.Array:
        return pa.array([bisect_right(begins, row) for row in zip(host.to_pylist(), path.to_pylist(), tie.to_pylist(), strict=True)], pa.int32())

    dealt = located.withColumn("part", part_of(*order))
    page = F.struct("host", "path", "tie", "html")
    ends = dealt.groupBy("part").agg(F.min_by(page, F.struct(*order)).alias("first"), F.max_by(page, F.struct(*order)).alias("last"))
    by_part = Window.orderBy("part")  # one row for each part
    edges = [
        ends.select("part", F.lag("last").over(by_part).alias("page")),
        ends.select("part", F.lead("first").over(by_part).alias("page")),
    ]
    beside = reduce(DataFrame.union, edges).where("page IS NOT NULL").select(F.lit(None).cast(dealt.schema["row"].dataType).alias("row"), "page.*", "part")
    met = dealt.withColumn("own", F.lit(True)).unionByName(beside.withColumn("own", F.lit(False)))
    result = StructType().add("row", dealt.schema["row"].dataType).add("text", StringType())
    texts = met.repartition("part").sortWithinPartitions("part", *order).mapInArrow(_texts, result)
    return texts.select("row.*", F.col("text").alias(text_col))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
