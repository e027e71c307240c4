"""Approximate nearest neighbours by inner product, through an inverted multi-index.

Each half of a vector is quantised by a codebook of its own, so that K centroids
for either half make K x K cells.  A search goes through the cells in order of the
summed nearness of their two centroids, best first with a heap, until it has passed
enough entries; those entries are then ranked by their exact inner products.

How far a search must go depends on the data: little where vectors form clusters,
far where they fill the space evenly.  So the reach is measured: for a fixed
number of queries the true neighbours are found among all vectors, and the reach is
the one at which ``AIM`` of them would have been passed.

Entries lie in blocks of bounded size, made of neighbouring cells; a large cell
spans several.  A query travels once to each block that it needs, with the list of
cells to look at, and the best entries of each block are merged.

Bounds: codebooks are fitted on at most ``SAMPLE`` vectors and the reach on
``PROBES`` queries; both are picked by a digest of the id.  Every vector is
indexed.  Of equal vectors only the ``k`` + 1 smallest ids can be among the ``k``
nearest of anything, and only they are compared.

Defined results: vectors that are NULL, zero, of another length than most, or that
hold a NULL or non-finite component take no part; ties go to the smaller id; a
query is never its own neighbour; with fewer than ``k`` candidates all are found;
no vectors or no queries give no rows.  Rows without an id take no part, and
repeated rows count once.  Where rows share an id but not the vector, all of them
can be found, and the least vector is searched for.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import reliable_checkpoint

NEAREST = 20
SAMPLE = 20_000
PROBES = 256
AIM = 0.95
ENTRIES_PER_CELL = 32
MAX_CENTROIDS = 256
BLOCK_ENTRIES = 4096
# Queries that are held against a block at once.
QUERY_SLICE = 512
FOUND = "query_id long, vec_id long, score double, cell int"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of one width as the rows of a matrix in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def usable(vectors: DataFrame) -> DataFrame:
    """The vectors that can be compared."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return whole.where(F.size("embedding") == whole.agg(F.mode(F.size("embedding"), deterministic=True)).scalar())


def codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centroids of a sample by k-means."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = closest(points, centroids)
        order = np.argsort(nearest, kind="stable")
        held, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(points[order], starts)
        centroids[held] = sums / np.diff(starts, append=len(points))[:, None]
    return centroids


def closest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)


class MultiIndex:
    """Two codebooks, the number of entries of each cell, and the blocks that hold them."""

    def __init__(self, sample: np.ndarray, entries: int):
        size = min(MAX_CENTROIDS, math.isqrt(entries // ENTRIES_PER_CELL) + 1)
        self.width, self.half = sample.shape[1], sample.shape[1] // 2
        self.books = codebook(sample[:, : self.half], size), codebook(sample[:, self.half :], size)

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        first, second = self.books
        return closest(points[:, : self.half], first) * len(second) + closest(points[:, self.half :], second)

    def lay_out(self, cells: np.ndarray, counts: np.ndarray) -> None:
        """Deal the cells to blocks, in order; a cell larger than a block gets several of its own."""
        self.counts = np.zeros(len(self.books[0]) * len(self.books[1]), np.int64)
        self.counts[cells] = counts
        self.parts = np.maximum(1, -(-self.counts // BLOCK_ENTRIES))
        alone = self.parts > 1
        before = np.cumsum(np.where(alone, 0, self.counts)) // BLOCK_ENTRIES
        # A new block begins with each large cell, after it, and where the small ones have filled one.
        begins = alone | np.append(False, alone[:-1]) | (np.diff(before, prepend=0) > 0)
        self.first_block = np.cumsum(begins) + np.cumsum(self.parts - 1) - (self.parts - 1)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """All cells, by falling sum of the inner products of the query's halves with the cell's centroids."""
        near = self.books[0] @ query[: self.half], self.books[1] @ query[self.half :]
        first, second = (np.argsort(-one, kind="stable").tolist() for one in near)
        a, b = (-np.sort(-one) for one in near)
        a, b, row = a.tolist(), b.tolist(), len(second)
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first[i] * row + second[j]
            # Each pair is reached from one other: along its row, or down the first column.
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if not j and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))

    def visited(self, query: np.ndarray, reach: int) -> list[dict]:
        """The blocks that a search of the given reach needs, each with its cells to look at."""
        passed, cells, counts = 0, [], self.counts.tolist()
        for cell in self.traverse(query):
            if counts[cell]:
                cells.append(cell)
                passed += counts[cell]
                if passed >= reach:
                    break
        cells = np.sort(np.array(cells, np.int64))
        parts = self.parts[cells]
        offsets = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        blocks, starts = np.unique(np.repeat(self.first_block[cells], parts) + offsets, return_index=True)
        return [{"block": int(b), "cells": part} for b, part in zip(blocks, np.split(np.repeat(cells, parts), starts[1:]), strict=True)]


def best_entries(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, entries: np.ndarray, k: int, allowed: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Row of the query, row of the entry and score of the ``k`` best entries of each query, other than itself."""
    rough = queries @ entries.T
    closed = query_ids[:, None] == ids
    rough[closed if allowed is None else closed | ~allowed] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    # Products of whole matrices may differ in the last digits between equal vectors, so ties are settled again.
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
    query, entry = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    score = (queries[query] * entries[entry]).sum(axis=1)
    order = np.lexsort((ids[entry], -score, query))
    query, entry, score = query[order], entry[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], entry[kept], score[kept]


def _found(query_ids: np.ndarray, ids: np.ndarray, cells: np.ndarray, best: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    query, entry, score = best
    columns = query_ids[query], ids[entry], score, cells[entry].astype(np.int32)
    return pa.record_batch([pa.array(column) for column in columns], ["query_id", "vec_id", "score", "cell"])


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(entries: DataFrame, queries: pa.Table, k: int = NEAREST) -> DataFrame:
    """The true neighbours of a bounded set of queries, by comparing them with every entry (``vec_id``, ``embedding``, ``cell``)."""
    query_ids = queries["vec_id"].to_numpy()
    width = len(queries["embedding"][0])
    points = matrix(queries["embedding"].combine_chunks(), width)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ENTRIES):
                part = batch.slice(start, BLOCK_ENTRIES)
                ids = part.column(0).to_numpy()
                best = best_entries(query_ids, points, ids, matrix(part.column(1), width), k)
                yield _found(query_ids, ids, part.column(2).to_numpy(), best)

    return _nearest(entries.select("vec_id", "embedding", "cell").mapInArrow(scan, FOUND), k)


def measured_reach(index: MultiIndex, entries: DataFrame, queries: pa.Table, k: int) -> int:
    """Entries that a search must pass to meet ``AIM`` of the true neighbours of the given queries."""
    true = exact_neighbours(entries, queries, k).select("query_id", "cell").toArrow()
    wanted: dict[int, list[int]] = {}
    for query_id, cell in zip(*(column.to_pylist() for column in true.columns), strict=True):
        wanted.setdefault(query_id, []).append(cell)
    passed = []
    for query_id, point in zip(queries["vec_id"].to_pylist(), matrix(queries["embedding"].combine_chunks(), index.width), strict=True):
        order = np.fromiter(index.traverse(point), np.int64)
        reached = np.zeros(len(order), np.int64)
        reached[order] = np.cumsum(index.counts[order])
        passed.extend(reached[wanted.get(query_id, [])].tolist())
    return max(k + 1, math.ceil(np.quantile(passed, AIM, method="higher"))) if passed else k + 1


def _some(vectors: DataFrame, rows: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).toArrow()


def _compare(width: int, k: int):
    """Rank the entries of a block for every query that comes to it; the entries come first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        block = None
        for batch in batches:
            is_query = batch.column("is_query")
            held.append(batch.filter(pc.invert(is_query)))
            asking = batch.filter(is_query)
            if not asking.num_rows:
                continue
            if block is None:
                rows = pa.Table.from_batches(held).combine_chunks()
                if not rows.num_rows:
                    return
                cells = rows["cells"].combine_chunks().flatten().to_numpy()
                block = rows["vec_id"].to_numpy(), matrix(rows["embedding"].combine_chunks(), width), cells, *np.unique(cells, return_inverse=True)
            ids, entries, cells, known, place = block
            for start in range(0, asking.num_rows, QUERY_SLICE):
                part = asking.slice(start, QUERY_SLICE)
                looked_at = part.column("cells")
                open_cells = np.zeros((part.num_rows, len(known)), bool)
                rows = np.repeat(np.arange(part.num_rows), pc.list_value_length(looked_at).to_numpy())
                open_cells[rows, np.searchsorted(known, looked_at.flatten().to_numpy())] = True
                query_ids = part.column("vec_id").to_numpy()
                yield _found(query_ids, ids, cells, best_entries(query_ids, matrix(part.column("embedding"), width), ids, entries, k, open_cells[:, place]))

    return compare


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest found for each vector that satisfies ``is_query``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns may be used by ``is_query``.
    """
    spark = vectors.sparkSession
    whole = usable(vectors.select("vec_id", "embedding", is_query.alias("is_query")))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = whole.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).select("embedding", "vec_id").distinct()
    distinct = reliable_checkpoint(distinct)
    queries = whole.where("is_query").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    probes = _some(queries, PROBES)
    if not probes.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _some(distinct, SAMPLE)["embedding"].combine_chunks()
    width = len(sample[0])
    index = MultiIndex(matrix(sample, width), distinct.count())

    @F.arrow_udf("int")
    def cell_of(embedding: pa.Array) -> pa.Array:
        return pa.array(index.cell_of(matrix(embedding, width)), pa.int32())

    entries = reliable_checkpoint(distinct.withColumn("cell", cell_of("embedding")))
    sizes = entries.groupBy("cell").count().toArrow()
    index.lay_out(sizes["cell"].to_numpy(), sizes["count"].to_numpy())
    reach = measured_reach(index, entries, probes, k)

    @F.arrow_udf("int")
    def block_of(cell: pa.Array, draw: pa.Array) -> pa.Array:
        cells = cell.to_numpy()
        return pa.array(index.first_block[cells] + draw.to_numpy() % index.parts[cells], pa.int32())

    @F.arrow_udf("array<struct<block: int, cells: array<int>>>")
    def visited(embedding: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("block", pa.int32()), ("cells", pa.list_(pa.int32()))]))
        return pa.array([index.visited(point, reach) for point in matrix(embedding, width)], kind)

    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    stored = entries.select(block_of("cell", draw).alias("block"), F.lit(False).alias("is_query"), "vec_id", "embedding", F.array("cell").alias("cells"))
    asked = queries.select("vec_id", "embedding", F.explode(visited("embedding")).alias("v"))
    asked = asked.select("v.block", F.lit(True).alias("is_query"), "vec_id", "embedding", "v.cells")
    met = stored.union(asked).repartition("block").sortWithinPartitions("block", "is_query")
    found = met.groupBy("block").applyInArrow(_compare(width, k), FOUND)
    return _nearest(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, searched for among all others."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
