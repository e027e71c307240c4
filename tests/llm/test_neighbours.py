"""Neighbours found through the index against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.neighbours import BLOCK_ENTRIES, MultiIndex, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(ids: np.ndarray, points: np.ndarray, query: int, k: int) -> list[int]:
    scores = (points * points[query]).sum(1)
    return [int(i) for i in ids[np.lexsort((ids, -scores))] if i != ids[query]][:k]


def found_for(spark, rows, k: int = 20) -> dict[int, list[tuple[int, float]]]:
    found: dict[int, list[tuple[int, float]]] = {}
    vectors = spark.createDataFrame(rows, SCHEMA)
    for row in sorted(nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k).collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    return found


def test_recall_on_even_and_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    even = rng.normal(size=(3000, 24))
    clustered = rng.normal(size=(60, 24))[rng.integers(0, 60, 3000)] + 0.1 * rng.normal(size=(3000, 24))
    for points in (even, clustered):
        points = points.astype(np.float32)
        found = found_for(spark, [(i, p.tolist(), None) for i, p in enumerate(points)])
        points, ids = points.astype(np.float64), np.arange(3000)
        assert len(found) == 150 and all(len(rows) == 20 for rows in found.values())
        hits = sum(len({i for i, _ in rows} & set(brute_force(ids, points, q, 20))) for q, rows in found.items())
        assert hits >= 0.9 * 150 * 20
        assert all(abs(score - points[i] @ points[q]) < 1e-12 for q, rows in found.items() for i, score in rows)


def test_few_vectors_are_ranked_exactly_and_odd_ones_left_out(spark):
    good = [(i, [float(i % 7), 1.0, float(i % 3)], "x") for i in range(12)]
    odd = [(20, None, "x"), (21, [0.0] * 3, "x"), (22, [1.0, None, 2.0], "x"), (40, [float("nan"), 1.0, 1.0], "x"), (41, [float("inf"), 1.0, 1.0], "x")]
    odd += [(42, [1.0], "x"), (43, [], "x"), (None, [1.0, 1.0, 1.0], "x"), good[0], good[5]]
    points = np.array([p for _, p, _ in good])
    found = found_for(spark, good + odd)
    assert {q: [i for i, _ in rows] for q, rows in found.items()} == {0: brute_force(np.arange(12), points, 0, 20)}
    assert found_for(spark, odd[:7]) == found_for(spark, []) == {}


def test_ties_among_many_copies_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [1.0, 2.0, 3.0, 4.0] if i % 3 else rng.normal(size=4).tolist(), None) for i in range(900)]
    found = found_for(spark, rows, k=5)
    copies = [i for i in range(900) if i % 3]
    for query in range(20, 900, 20):
        if query % 3:
            assert found[query] == [(i, 30.0) for i in copies if i != query][:5]


def test_cells_visited_by_falling_nearness_and_blocks_are_bounded():
    rng = np.random.default_rng(3)
    sample = rng.normal(size=(2000, 6))
    index = MultiIndex(sample, 2000)
    cells, counts = np.unique(index.cell_of(sample), return_counts=True)
    counts[3] = 3 * BLOCK_ENTRIES
    index.lay_out(cells, counts)
    query = rng.normal(size=6)
    order = list(index.traverse(query))
    sums = np.add.outer(index.books[0] @ query[:3], index.books[1] @ query[3:]).ravel()
    assert sorted(order) == list(range(len(sums))) and (np.diff(sums[order]) <= 1e-12).all()
    blocks = index.visited(query, int(counts.sum()))
    assert sorted({c for b in blocks for c in b["cells"].tolist()}) == cells.tolist()
    assert sum(cells[3] in b["cells"] for b in blocks) == 3
