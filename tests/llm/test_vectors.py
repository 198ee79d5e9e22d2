"""Nearest neighbours and close groups of vectors against all pairs of small tables."""

from __future__ import annotations

import numpy as np

from tiffin.llm import nearest as nearest_module
from tiffin.llm.near_vectors import close_groups
from tiffin.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def table(seed: int, n: int) -> list[tuple]:
    """Random vectors with close and equal ones among them, and odd rows."""
    rng = np.random.default_rng(seed)
    made = [rng.standard_normal(24)]
    while len(made) < n:
        base = made[rng.integers(len(made))]
        made.append([rng.standard_normal(24), base + 0.3 * rng.standard_normal(24), base, 2 * base][rng.integers(4)])
    rows = [(i, np.float32(v).tolist(), int(i % 3) if i % 17 else None, "x") for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    return rows + [(n + i, v, 1, None) for i, v in enumerate(odd)]


def test_close_groups_equal_all_pairs(spark):
    rows = table(1, 400)
    good = [r for r in rows[:400] if r[2] is not None]
    unit = np.array([r[1] for r in good], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(good), dtype=bool)
    root = np.array([r[0] for r in good])
    for _ in good:
        root = np.minimum(root, np.where(close, root, root.max()).min(axis=1))
    expected = {r[0]: (0, r[0]) for r in rows} | {r[0]: (int(c.sum()), int(x)) for r, c, x in zip(good, close, root)}
    got = close_groups(spark.createDataFrame(rows, SCHEMA).repartition(4), 0.93).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert close_groups(spark.createDataFrame([], SCHEMA), 0.93).count() == 0


def test_nearest_finds_most_true_neighbours(spark):
    rows = table(2, 900)
    data = spark.createDataFrame(rows, SCHEMA)
    vectors = np.array([r[1] for r in rows[:900]], np.float64)
    hits = 0
    got: dict[int, list] = {}
    for r in nearest(data, data.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 900, 20))
    for query, found in got.items():
        score = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != query][:20]
        assert len(found) == 20 and query not in dict(found)
        assert np.allclose([s for _, s in found], score[[i for i, _ in found]])
        hits += len(set(best) & set(dict(found)))
    assert hits >= 0.9 * 20 * len(got)
    few = data.where("vec_id < 5")
    assert nearest(few, few.where("vec_id = 0")).count() == 4
    assert nearest(data.limit(0), data.limit(0)).count() == 0


def test_a_common_vector_is_sampled_once(spark, monkeypatch):
    seen = []

    class Watched(nearest_module.Coder):
        def __init__(self, known, *rest):
            seen.append(known)
            super().__init__(known, *rest)

    monkeypatch.setattr(nearest_module, "Coder", Watched)
    rng = np.random.default_rng(5)
    rows = [(i, np.float32(rng.standard_normal(8) if i < 60 else np.ones(8)).tolist()) for i in range(300)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    nearest(data, data.limit(1))
    assert len(seen[0]) == 61


def test_radius_holds_with_one_far_longer_vector():
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((1500, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[0] *= 5
    coder = nearest_module.Coder(vectors, 5.0, 20)
    index, asked = nearest_module.Index(coder.codes(vectors)), coder.codes(vectors, query=True)
    hits = 0
    for i in range(0, 1500, 10):
        score = vectors @ vectors[i]
        score[i] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(index.within(asked[i], coder.radius)))
    assert hits >= 0.98 * 20 * 150, hits
