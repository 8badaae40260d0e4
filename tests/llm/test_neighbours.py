"""Nearest neighbours against a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyspark.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_nearest(rows: dict[int, np.ndarray], asked: list[int], k: int) -> dict[int, list[int]]:
    ids = np.array(sorted(rows))
    matrix = np.array([rows[i] for i in ids], np.float64)
    out = {}
    for query in asked:
        scores = (matrix * np.asarray(rows[query], np.float64)).sum(axis=1)
        order = np.lexsort((ids, -scores))
        out[query] = [(int(ids[at]), float(scores[at])) for at in order if ids[at] != query][:k]
    return out


def search(spark, rows: dict[int, np.ndarray], k: int) -> dict[int, list[tuple]]:
    frame = spark.createDataFrame([(i, [float(x) for x in v], "own") for i, v in rows.items()], SCHEMA).repartition(3)
    got: dict[int, list[tuple]] = {}
    for r in sorted(neighbours.nearest_neighbours(frame, frame.filter("vec_id % 20 = 0"), k).collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


@pytest.mark.parametrize("spread", [0.05, 10.0])
def test_recall_in_clusters_and_without(spark, monkeypatch, spread):
    """With the small spread the vectors lie in clusters and are equally long; 401 of them are equal."""
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 150)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    rows = {int(i): (centres[i % 12] + spread * draw.normal(size=16)).astype(np.float32) for i in draw.permutation(3000)}
    if spread < 1:
        rows = {i: v / np.linalg.norm(v) for i, v in rows.items()}
    rows |= {i: rows[7] for i in range(100, 500)}
    every = brute_nearest(rows, [i for i in rows if i % 20 == 0], len(rows))
    true, got = {q: found[:20] for q, found in every.items()}, search(spark, rows, 20)
    assert set(got) == set(true) and all(len(g) == 20 for g in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in true[q]}) / 20 for q in true]
    assert np.mean(hits) >= 0.9
    scores = {q: dict(found) for q, found in every.items()}
    assert all(score == scores[q][i] for q, found in got.items() for i, score in found)
    if spread < 1:
        assert [i for i, _ in got[120]] == [7, *range(100, 119)]


def test_few_and_odd_vectors(spark):
    rows = [(20, [1.0, 2.0]), (40, [0.0, 0.0]), (60, None), (1, [2.0, 0.0]), (2, [2.0, None]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, [1.0]), (6, []), (None, [9.0, 9.0]), (7, [0.0, 1.0]), (7, [0.0, 1.0]), (7, [-1.0, 0.0])]
    frame = spark.createDataFrame([(i, v, "own") for i, v in rows], SCHEMA)
    got = neighbours.nearest_neighbours(frame, frame.filter("vec_id % 20 = 0")).orderBy("rank")
    assert [tuple(r) for r in got.collect()] == [(20, 1, 1, 2.0), (20, 2, 7, 2.0)]
    assert neighbours.nearest_neighbours(frame.limit(0), frame).count() == 0
