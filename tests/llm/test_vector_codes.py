"""Vector codes against plain k-means on whole numbers, odd vectors included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from callscope.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, code string, row int"


def plain(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int, scale: int):
    """Codes, errors and codebooks without bounds, one vector at a time."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[k * width : (k + 1) * width] for k in range(parts)] for i, v in whole.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]

    def nearest(k, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(books[k]))

    for _ in range(rounds):
        groups = [{} for _ in range(parts)]
        for i in cut:
            for k in range(parts):
                groups[k].setdefault(nearest(k, cut[i][k])[1], []).append(cut[i][k])
        books = [
            [[sum(c) // len(c) for c in zip(*groups[k][j])] if j in groups[k] else entry for j, entry in enumerate(books[k])]
            for k in range(parts)
        ]
    found = {i: [nearest(k, cut[i][k]) for k in range(parts)] for i in cut}
    return {i: (bytes(j for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def compress(spark, rows, **options):
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    return {r["row"]["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()}, books


def test_equals_plain_kmeans(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 12))
    vectors = {i: (centres[i % 5] + rng.normal(scale=0.2, size=12)).tolist() for i in range(300)}
    vectors |= {300 + i: [0.5] * 12 for i in range(8)} | {400: [-3.0] * 12}
    odd = [(500, None), (501, [None] + [0.0] * 11), (502, [math.nan] * 12), (503, [math.inf] * 12), (504, [1.0] * 6), (505, [])]
    rows = [(i, v, "clash", i) for i, v in [*vectors.items(), *odd]]
    options = dict(parts=3, entries=7, rounds=5, scale=100)
    codes, books = compress(spark, rows, **options)
    expected, plain_books = plain(vectors, **options)
    assert codes == expected
    assert books.tolist() == plain_books


def test_bounds_skip_parts_and_keep_codes():
    """Late rounds measure few parts, and every skipped part still has its nearest entry."""
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(2000, 1, 4)) * 50 + rng.integers(0, 4, (2000, 1, 1)) * 1000).astype(np.int64)
    history = x[:4].transpose(1, 0, 2)[None]
    bounds = np.zeros((2000, 1), vector_codes.BOUNDS)
    bounds["near"] = np.inf
    measured = []
    for _ in range(8):
        measured.append(int(vector_codes.assign(x, bounds, history).sum()))
        distance = ((x[:, 0, None] - history[-1, 0]) ** 2).sum(-1)
        assert (bounds["code"][:, 0] == distance.argmin(axis=1)).all()
        sums = vector_codes.sums_by_entry(x, bounds["code"], 4)
        mean = sums[..., :-1] // np.maximum(sums[..., -1:], 1)
        history = np.concatenate([history, np.where(sums[..., -1:] > 0, mean, history[-1])[None]])
    assert measured[0] == 2000 and measured[-1] < 200


def test_few_or_no_vectors(spark):
    codes, books = compress(spark, [(1, [0.5, 0.25], "", 1), (2, [0.5, 0.25], "", 2)], parts=2, entries=4, scale=4)
    assert codes == {1: (b"\0\0", 0), 2: (b"\0\0", 0)} and books.shape == (2, 2, 1)
    assert compress(spark, [(1, None, "", 1)])[0] == {}
    assert compress(spark, [])[0] == {}


def test_components_too_large_for_exact_distances(spark):
    with pytest.raises(Exception, match="would not be exact"):
        compress(spark, [(1, [1e30] * 8, "", 1)])
