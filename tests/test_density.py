"""Grid DBSCAN against a comparison of all pairs."""

import numpy as np
import pandas as pd
import pytest
from quarry.operators.density import grid_dbscan


def by_all_pairs(ids: np.ndarray, x: np.ndarray, eps: float, min_pts: int) -> dict:
    """(cluster as a frozen set of core ids, is_core) per id."""
    d2 = ((x[:, None] - x[None]) ** 2).sum(2)
    near = d2 <= eps * eps
    core = near.sum(1) >= min_pts
    label = np.where(core, np.arange(len(x)), -1)
    while True:
        new = np.array([min((label[j] for j in np.flatnonzero(near[i] & core)), default=-1) if core[i] else -1 for i in range(len(x))])
        if (new == label).all():
            break
        label = new
    for i in np.flatnonzero(~core):
        around = np.flatnonzero(near[i] & core)
        if len(around):
            label[i] = label[min(around, key=lambda j: (d2[i, j], ids[j]))]
    members = {k: frozenset(ids[(label == k) & core].tolist()) for k in set(label.tolist()) if k >= 0}
    return {int(i): (members.get(k), bool(c)) for i, k, c in zip(ids, label.tolist(), core)}


@pytest.mark.parametrize("dims,eps,min_pts", [(1, 0.31, 3), (2, 0.5, 5), (3, 0.9, 12)])
def test_grid_equals_all_pairs(spark, dims, eps, min_pts):
    rng = np.random.default_rng(dims)
    # Dense spots, a thin chain between two of them, copies of one point and scattered noise.
    spots = [rng.normal(c, 0.3, (60, dims)) for c in (0, 3)]
    chain = np.linspace(0, 3, 9)[:, None] * np.ones(dims)
    x = np.concatenate([*spots, chain, np.full((20, dims), 7.5), rng.uniform(-4, 10, (60, dims))]).round(2)
    ids = rng.permutation(len(x)) * 3
    keys = np.where(rng.random(len(x)) < 0.8, "a", "b")
    points = spark.createDataFrame([(int(i), v.tolist(), k) for i, v, k in zip(ids, x, keys)], "id long, vec array<double>, k string").repartition(3)
    got = grid_dbscan(points, dims, eps, min_pts, ["k"]).collect()
    cores: dict = {}
    for r in got:
        if r["is_core"]:
            cores.setdefault(r["label"], set()).add(r["id"])
    want = {}
    for k in "ab":
        want |= by_all_pairs(ids[keys == k], x[keys == k], eps, min_pts)
    assert {r["id"]: (frozenset(cores[r["label"]]) if r["label"] is not None else None, r["is_core"]) for r in got} == want
    assert grid_dbscan(points.limit(0), dims, 0.5, 5).count() == 0
