import math

import numpy as np

from quarry.operators.ward import cut_tree, ward_clusters, ward_merges


def plain_ward(x, k):
    """Merges the cheapest of all pairs until k groups are left."""
    groups = [[i] for i in range(len(x))]
    while len(groups) > k:
        def cost(i, j):
            a, b = x[groups[i]], x[groups[j]]
            return len(a) * len(b) / (len(a) + len(b)) * ((a.mean(0) - b.mean(0)) ** 2).sum()
        i, j = min(((i, j) for i in range(len(groups)) for j in range(i + 1, len(groups))), key=lambda p: cost(*p))
        groups[i] += groups.pop(j)
    return {frozenset(g) for g in groups}


def as_sets(labels):
    return {frozenset(np.flatnonzero(labels == c).tolist()) for c in set(labels)}


def test_merges_equal_the_cheapest_pairs():
    x = np.random.default_rng(0).normal(size=(40, 3))
    merges = ward_merges(x, np.ones(40))
    for k in (1, 2, 5, 17, 40):
        assert as_sets(cut_tree(merges, 40, k)) == plain_ward(x, k)


def test_ward_on_small_tables(spark):
    schema = "id long, vec array<double>"
    assert ward_clusters(spark.createDataFrame([], schema), 3)[0].isEmpty()
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(30)], schema)
    assert ward_clusters(same, 3, held=10)[0].select("cluster").distinct().count() <= 3
