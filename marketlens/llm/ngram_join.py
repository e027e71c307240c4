"""Exact near-duplicate join: which texts share at least 80 % of their five-word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
the threshold; texts joined by a chain of links form a component.  The join is
size-aware:

* equal sets are folded into one class first, so that copies cost nothing;
* a set and its partner must share most shingles, hence also one of the few
  rarest ones of each (two of them, if one more is looked at);
* *light* sets enumerate all pairs of their rarest shingles and meet partners
  that have the same pair;
* *heavy* sets put their rarest shingles in inverted lists, which are scanned
  for partners.  The boundary between light and heavy is the one with the
  least total cost over the sizes found in the data; sets close to it do both.

Candidates are first held against each other by the bits of a short signature,
which bound what they can share, and then compared in full.  Within a list, members first meet one common
partner, so that a group of near copies becomes one component in linear time;
then every pair that still lies in different components is compared.  Long lists
are compared in blocks, each of which gives only the links that connect its
members, not all similar pairs.  No list is cut and no pair is skipped but those
already connected.

Defined results: a text with fewer than five words has its whole word sequence
as its one shingle; NULL and empty texts have no shingles and no links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import reliable_checkpoint, remove_copy, stored_alone
from marketlens.llm.components import connected_components

WIDTH = 5
# Shingle frequencies are counted in this many cells; sharing a cell only makes the search order less apt.
CELLS = 1 << 17
# Sets above this size are always heavy.
MAX_LIGHT = 400
# Reading one entry of an inverted list, against making one pair of shingles.
SCAN_COST = 4
# Bits that stand for a set where it is first held against another.
SIGNATURE_BITS = 4096
# Members of inverted lists up to this size are paired by a join; longer lists are compared in blocks.
SHORT_LIST = 16
BLOCK_MEMBERS = 1024
# Blocks of large sets have fewer members, so that about this many shingles fit.
BLOCK_SHINGLES = 1 << 20
# Members that are held against a block at once.
SLICE_MEMBERS = 8
# Bits of the filter that tells which documents the comparison needs.
FILTER_BITS = 1 << 20
STAR_ROUNDS = 2
# Sets of other sizes cannot be similar enough.
SIMILAR_SIZE = "5 * least(n, m) >= 4 * greatest(n, m)"
# Texts are hashed in parts of this many bytes.
PART_BYTES = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _FACTOR
    return values ^ (values >> np.uint64(29))


# A random-looking value for every byte, and 0 for those that separate words.
_VALUES = _mix(_mix(np.arange(1, 257, dtype=np.uint64)))
_VALUES[list(b" \t\n\r\x0b\x0c")] = 0


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions in a part of a text."""
    inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(PART_BYTES, base)])) for base in (_FACTOR, inverse))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, in order; a word has the same hash wherever it stands."""
    powers, inverses = _powers()
    # ``begun`` counts the bytes so far of a word that the next part may go on with.
    found, begun = [], 0
    for start in range(0, len(text), PART_BYTES):
        values = _VALUES.take(np.frombuffer(text[start : start + PART_BYTES], np.uint8))
        in_word = values != 0
        starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
        starts = np.concatenate([[0], starts]) if in_word[0] else starts
        if not len(starts):
            begun = 0
            continue
        hashes = np.add.reduceat(values * powers[: len(values)], starts) * inverses.take(starts)
        if begun and in_word[0]:
            found[-1][-1:] += hashes[:1] * np.uint64(pow(int(_FACTOR), begun, 1 << 64))
            hashes = hashes[1:]
        if len(hashes):
            found.append(hashes)
        begun = (0 if starts[-1] else begun) + len(values) - int(starts[-1]) if in_word[-1] else 0
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; A-Z count as a-z."""
    hashes = _mix(word_hashes((text or "").encode().lower()))
    if not len(hashes):
        return hashes
    width = min(WIDTH, len(hashes))
    found = np.full(len(hashes) - width + 1, width, np.uint64)
    for at in range(width):
        found = found * _FACTOR + hashes[at : at + len(found)]
    found = np.sort(_mix(found))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def least_overlap(size: int) -> int:
    """The fewest shingles that a set of this size shares with any partner."""
    return (4 * size + 4) // 5


def _cells(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64(CELLS - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle frequencies by cell, then set sizes, of one partition's texts."""
    counts = np.zeros(CELLS + MAX_LIGHT + 1, np.int64)
    for batch in batches:
        cells = [np.empty(0, np.int64)]
        for text in batch.column(0):
            found = shingles(text.as_py())
            cells.append(_cells(found))
            counts[CELLS + min(len(found), MAX_LIGHT)] += 1
        counts[:CELLS] += np.bincount(np.concatenate(cells), minlength=CELLS)
    cells = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])


def light_boundary(sizes: np.ndarray) -> int:
    """The largest size of a light set, from the number of sets of each size, that makes the join cheapest."""
    size = np.arange(len(sizes))
    prefix = size - (4 * size + 4) // 5 + 1
    light = np.cumsum(sizes * prefix * (prefix + 1) // 2)
    heavy = sizes * prefix * SCAN_COST
    # Partners of a heavy set can be a fifth smaller, so those sizes stand in the lists too.
    heavy_from = np.append(np.cumsum(heavy[::-1])[::-1], 0)
    costs = [light[b] + heavy_from[(4 * (b + 1) + 4) // 5] for b in range(3, len(sizes) - 1)]
    return 3 + int(np.argmin(costs))


def search_keys(found: np.ndarray, frequency: np.ndarray, boundary: int) -> np.ndarray:
    """The keys under which a set meets every possible partner: rare shingles, pairs of them, or both."""
    size = len(found)
    if size < 4:  # its partners are equal to it
        return np.empty(0, np.uint64)
    prefix = size - least_overlap(size) + 1
    ranked = found[np.lexsort((found, frequency[_cells(found)]))[: prefix + 1]]
    keys = []
    if size <= boundary:
        a, b = np.triu_indices(len(ranked), 1)
        keys.append(_mix(ranked[a] * _FACTOR + ranked[b]))
    if size >= least_overlap(boundary + 1):
        keys.append(ranked[:prefix])
    return np.unique(np.concatenate(keys))


def signature(found: np.ndarray) -> np.ndarray:
    """A bit for each shingle; what one set has and another lacks shows in their bits, but for shared ones."""
    bits = np.zeros(SIGNATURE_BITS, bool)
    bits[(found >> np.uint64(32)).astype(np.int64) % SIGNATURE_BITS] = True
    return np.packbits(bits).view(np.uint64)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of hashes, as signed integers."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *rows]).view(np.int64)))


def _set_columns(text: Column, frequency: np.ndarray, boundary: int) -> Column:
    @F.arrow_udf("n int, set_key binary, signature array<long>, keys array<long>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures, keys = [], [], [], []
        for text in texts:
            found = shingles(text.as_py())
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            signatures.append(signature(found))
            keys.append(search_keys(found, frequency, boundary))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), _lists(signatures), _lists(keys)],
            ["n", "set_key", "signature", "keys"],
        )

    return describe(text)


def _filter_bit(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS)).cast("int")


def _whole_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``cid`` and all shingle hashes of the given classes, made again from one document of each.

    A bit set of fixed size keeps most other documents from being read again.
    """
    bits = np.zeros(FILTER_BITS, bool)
    wanted = classes.select(_filter_bit(F.col("first_doc")).alias("bit")).distinct().toArrow()
    bits[wanted["bit"].to_numpy()] = True
    packed = np.packbits(bits)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = np.unpackbits(packed).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(needed[batch.column(0).to_numpy()]))
            sets = [shingles(text.as_py()) for text in batch.column(2)]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.record_batch([batch.column(1), pa.array(digests, pa.binary()), _lists(sets)], ["first_doc", "set_key", "shingles"])

    again = docs.select(_filter_bit(F.col("doc_id")), "doc_id", "text").mapInArrow(whole, "first_doc long, set_key binary, shingles array<long>")
    # Repeated rows of one document would give its class twice.
    again = again.dropDuplicates(["first_doc", "set_key"])
    return again.join(classes, ["first_doc", "set_key"]).select("cid", "shingles")


def _possible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those pairs that may be similar enough, by an upper bound of what they share.

    Every bit that only one of two signatures has is a shingle that only one set has.
    """

    def only(one: str, other: str) -> Column:
        bits = F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.aggregate(bits, F.lit(0), lambda total, n: total + n)

    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("cid").alias(side), F.col("n").alias(f"n{side}"), F.col("signature").alias(f"s{side}")), side)
    bound = pairs.withColumn("i", F.least(F.col("na") - only("sa", "sb"), F.col("nb") - only("sb", "sa")))
    return bound.where("100 * i >= 80 * (na + nb - i)").select("a", "b")


def _possible_in_block(
    bits: np.ndarray, sizes: np.ndarray, roots: np.ndarray, parts: np.ndarray, low: int, high: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For a few members of a block at a time: these, all they are held against, and which of those may be similar enough.

    See ``_possible``; members that have the same root when their turn comes are left out.
    """
    set_bits = np.bitwise_count(bits).sum(1, dtype=np.int64)
    first, second = np.flatnonzero(parts == low), np.flatnonzero(parts == high)
    if low == high:
        # Most members are connected already; the others are held against all.
        held, counts = np.unique(roots, return_counts=True)
        first = np.flatnonzero(roots != held[counts.argmax()])
    for start in range(0, len(first), SLICE_MEMBERS):
        a = first[start : start + SLICE_MEMBERS]
        common = np.bitwise_count(bits[a, None] & bits[None, second]).sum(2, dtype=np.int64)
        shared = np.minimum((sizes[a] - set_bits[a])[:, None], sizes[second] - set_bits[second]) + common
        similar = 100 * shared >= 80 * (sizes[a][:, None] + sizes[second] - shared)
        yield a, second, similar & (roots[a][:, None] != roots[second])


def _near_in_block(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
    """Pairs that join all members of a block that may be similar enough and are not connected yet: fewer than it has members."""
    bits = members["signature"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(members), -1)
    cids, sizes, roots, parts = (members[name].to_numpy() for name in ("cid", "n", "root", "part"))
    groups, found = np.arange(len(cids)), [np.empty((2, 0), np.int64)]
    for slice_members, second, possible in _possible_in_block(bits, sizes, roots, parts, key[1].as_py(), key[2].as_py()):
        for one, partners in zip(slice_members, possible):
            left = second[partners]
            left = left[groups[left] != groups[one]]
            if len(left):
                joined, at = np.unique(groups[left], return_index=True)
                found.append(np.stack([np.full(len(at), cids[one]), cids[left[at]]]))
                groups[np.isin(groups, joined)] = groups[one]
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def _links_in_block(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
    """Links that connect all similar members of a block: fewer than it has members."""
    lists = members["shingles"].combine_chunks()
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
    sets = [values[start:end] for start, end in zip(ends[:-1], ends[1:])]
    cids, parts, roots = members["cid"].to_numpy(), members["part"].to_numpy(), members["root"].to_numpy().copy()
    links = []
    blocks = _possible_in_block(np.stack([*map(signature, sets)]), np.diff(ends), roots, parts, key[1].as_py(), key[2].as_py())
    for slice_members, second, possible in blocks:
        for one, partners in zip(slice_members, possible):
            left = second[partners]
            while len(left := left[roots[left] != roots[one]]):
                other, left = left[0], left[1:]
                shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                if 100 * shared >= 80 * (len(sets[one]) + len(sets[other]) - shared):
                    links.append(sorted((cids[one], cids[other])))
                    roots[roots == roots[other]] = roots[one]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _sets_of(members: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``cid`` and all shingle hashes of the classes in ``members`` (``cid``)."""
    return reliable_checkpoint(_whole_sets(docs, members.distinct().join(classes.select("cid", "set_key", "first_doc"), "cid")))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("cid"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs of classes (``a``, ``b``) whose sets are similar enough."""
    first = sets.select(F.col("cid").alias("a"), F.col("shingles").alias("sa"))
    second = sets.select(F.col("cid").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    compared = pairs.join(first, "a").join(second, "b").select("a", "b", shared.alias("i"), (F.size("sa") + F.size("sb")).alias("s"))
    return compared.where("100 * i >= 80 * (s - i)").select("a", "b")


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs of classes (``a``, ``b``) whose sets are similar enough, after reading the sets again."""
    pairs = reliable_checkpoint(pairs)
    return _similar(pairs, _sets_of(_ends(pairs), classes, docs))


def _sized(rows: DataFrame) -> DataFrame:
    """Rows of lists with the number of members of their list and the size of all their sets."""
    return reliable_checkpoint(rows.join(rows.groupBy("key").agg(F.count("cid").alias("members"), F.sum("n").alias("total")), "key"))


def _in_blocks(sized: DataFrame, blocks: Column) -> DataFrame:
    """Members of lists dealt into so many blocks, of which every two (``low``, ``high``) meet once."""
    dealt = sized.withColumn("blocks", F.ceil(blocks).cast("int")).withColumn("part", F.pmod(F.hash("cid"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))


def _remaining_links(rows: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that connect all similar members of the same inverted list that are not connected yet.

    Members of long lists are first put into groups, outside which they have no
    possible partner, so that each set is compared in one group and not in every list.
    """
    sized = _sized(rows)
    short = sized.where(F.col("members") <= SHORT_LIST)
    others = short.select("key", F.col("cid").alias("b"), F.col("n").alias("m"), F.col("root").alias("other_root"))
    pairs = short.withColumnRenamed("cid", "a").join(others, "key").where(f"a < b AND root != other_root AND {SIMILAR_SIZE}")
    pairs = reliable_checkpoint(_possible(pairs.select("a", "b").distinct(), classes))

    met = _in_blocks(sized.where(F.col("members") > SHORT_LIST), F.col("members") / BLOCK_MEMBERS)
    met = met.join(classes.select("cid", "signature"), "cid")
    near = met.groupBy("key", "low", "high").applyInArrow(_near_in_block, "a long, b long")
    groups = connected_components(near).toDF("cid", "key").join(rows.select("cid", "n", "root").distinct(), "cid")
    groups = _sized(groups)

    sets = _sets_of(_ends(pairs).union(groups.select("cid")), classes, docs)
    met = _in_blocks(groups, F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("total") / BLOCK_SHINGLES)).join(sets, "cid")
    links = met.groupBy("key", "low", "high").applyInArrow(_links_in_block, "a long, b long")
    return _similar(pairs, sets).union(links).distinct()


def _with_roots(lists: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of inverted lists whose key still joins several components, with the component of each row."""
    roots = connected_components(links).withColumnRenamed("node", "cid")
    rows = lists.join(roots, "cid", "left").withColumn("root", F.coalesce("root", "cid"))
    open_keys = rows.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("key")
    return rows.join(open_keys, "key", "left_semi")


def _distinct_lists(lists: DataFrame) -> DataFrame:
    """One of all inverted lists that have the same members.

    Near copies share most of their rare shingles, and a list for each of them.
    """
    members = [F.bit_xor(F.xxhash64("cid", F.lit(seed))).alias(f"members{seed}") for seed in (1, 2)]
    one = lists.groupBy("key").agg(*members).groupBy("members1", "members2").agg(F.min("key").alias("key"))
    return lists.join(one.select("key"), "key")


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents with the key of their set, classes of equal sets, and the inverted lists of the classes.

    Sets with all their search keys are large, and removed as soon as the lists are made.
    """
    counts = docs.select("text").mapInArrow(_count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(CELLS + MAX_LIGHT + 1, np.int64)
    table[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    frequency, boundary = table[:CELLS].astype(np.float32), light_boundary(table[CELLS:])

    described = reliable_checkpoint(docs.select("doc_id", _set_columns(F.col("text"), frequency, boundary).alias("s")).select("doc_id", "s.*"))
    with_keys = described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_doc"), F.first("n").alias("n"), F.first("signature").alias("signature"), F.first("keys").alias("keys")
    )
    with_keys = reliable_checkpoint(with_keys.withColumn("cid", F.monotonically_increasing_id()))
    documents = reliable_checkpoint(described.select("doc_id", "n", "set_key"))
    remove_copy(described)

    # Lists with more than one member.
    entries = with_keys.select("cid", "n", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("cid").alias("members")).where("members > 1").select("key")
    lists = stored_alone(lambda: _distinct_lists(reliable_checkpoint(entries.join(shared, "key"))))
    classes = reliable_checkpoint(with_keys.drop("keys"))
    remove_copy(with_keys)
    return documents, classes, lists


def similar_classes(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents with their set, classes of equal sets, and links between classes that connect every component."""
    documents, classes, lists = _classes(docs)
    links = None
    rows = lists.withColumn("root", F.col("cid"))

    def with_new(build: Callable[[], DataFrame]) -> DataFrame:
        """The links so far, and new ones."""
        found = stored_alone(build)
        return found if links is None else links.union(found)

    for turn in range(STAR_ROUNDS):
        hub = F.min_by(F.struct("cid", "n", "root"), F.xxhash64("cid", F.lit(turn)))
        hubs = rows.groupBy("key").agg(hub.alias("hub")).select("key", "hub.cid", "hub.n", "hub.root").toDF("key", "hub", "m", "hub_root")
        pairs = rows.join(hubs, "key").where(f"root != hub_root AND {SIMILAR_SIZE}")
        pairs = pairs.select(F.least("cid", "hub").alias("a"), F.greatest("cid", "hub").alias("b")).distinct()
        links = with_new(lambda: _linked(_possible(pairs, classes), classes, docs))
        rows = stored_alone(lambda: _with_roots(lists, links))
    return documents, classes, with_new(lambda: _remaining_links(rows, classes, docs))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the least id it is linked with.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    """
    described, classes, links = similar_classes(docs)
    roots = connected_components(links).withColumnRenamed("node", "cid")
    joined = classes.select("cid", "first_doc").join(roots, "cid")
    least = joined.groupBy("root").agg(F.min("first_doc").alias("least_doc"))
    moved = joined.join(least, "root").select("cid", "least_doc")
    named = classes.join(moved, "cid", "left").select("set_key", F.coalesce("least_doc", "first_doc").alias("component_id"))
    return described.join(named, "set_key", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: that with the least ``doc_id``, once if it is repeated.

    Rows without a ``doc_id`` cannot be told apart and all stay.
    """
    first = near_duplicate_components(docs.select("doc_id", "text")).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least 80 % of their five-word shingles, directly or through others."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
