"""Ward's agglomerative clusters of any number of vectors.

Near vectors are first condensed into clustering features (a size and a mean), level by level, until few enough are
left for one merge tree. A table that is small enough from the start skips this, and its clusters are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import written

#: Features that one task merges at a time, and how many of them make one on the next level.
HELD, SHRINK = 1000, 4


def ward_merges(centres: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Merge tree of weighted points: rows (i, j, cost) by rising cost, joining the groups that hold points i and j.

    Follows chains of nearest neighbours: two groups that are nearest to each other can be merged at once, since
    under Ward's cost no later merge brings another group nearer. Cost is the growth of the squared error.
    """
    centres, sizes = np.array(centres, dtype=float), np.array(sizes, dtype=float)
    open_, merges, chain = np.ones(len(sizes), bool), [], []
    while len(merges) < len(sizes) - 1:
        if not chain:
            chain = [int(np.argmax(open_))]
        tip = chain[-1]
        cost = sizes * sizes[tip] / (sizes + sizes[tip]) * ((centres - centres[tip]) ** 2).sum(1)
        cost[~open_] = cost[tip] = np.inf
        nearest = int(np.argmin(cost))
        if len(chain) > 1 and cost[chain[-2]] <= cost[nearest]:
            other = chain[-2]
            del chain[-2:]
            merges.append((tip, other, cost[other]))
            total = sizes[tip] + sizes[other]
            centres[other] = (centres[tip] * sizes[tip] + centres[other] * sizes[other]) / total
            sizes[other], open_[tip] = total, False
        else:
            chain.append(nearest)
    merges = np.array(merges).reshape(-1, 3)
    return merges[np.argsort(merges[:, 2], kind="stable")]


def cut_tree(merges: np.ndarray, n: int, k: int) -> np.ndarray:
    """Cluster number of each of the ``n`` points when ``k`` groups are left, numbered by their first point."""
    root = np.arange(n)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j, _ in merges[:max(n - k, 0)]:
        a, b = sorted((find(int(i)), find(int(j))))
        root[b] = a
    return np.unique([find(i) for i in range(n)], return_inverse=True)[1]


def _condensed(group: pd.DataFrame) -> pd.DataFrame:
    """A chunk's features with the node that each goes to; the first one of a node carries the node's own feature."""
    group = group.sort_values("item", ignore_index=True)
    vectors, sizes = np.vstack(group["vec"]), group["size"].to_numpy(float)
    node = cut_tree(ward_merges(vectors, sizes), len(group), -(-len(group) // SHRINK))
    totals = np.bincount(node, sizes)
    means = np.zeros((len(totals), vectors.shape[1]))
    np.add.at(means, node, vectors * sizes[:, None])
    first = ~pd.Series(node).duplicated()
    return pd.DataFrame({"item": group["item"], "node": group["chunk"] * 2**24 + node,
                         "vec": [list(means[c] / totals[c]) if f else None for c, f in zip(node, first)], "size": totals[node]})


def ward_clusters(points: DataFrame, k: int, held: int = HELD) -> tuple[DataFrame, list[tuple]]:
    """Rows (id, leaf, cluster) of ``points`` (id long, vec array<double>) cut at ``k`` clusters, and the merge tree.

    The tree has rows (left, right, node, height, size); leaves are numbered from 0, later nodes follow.
    """
    features = written(points.select(F.col("id").alias("item"), "vec", F.lit(1.0).alias("size")), "ward_features")
    levels = []
    while (n := features.count()) > held:
        chunks = F.pmod(F.xxhash64("item", F.lit(len(levels))), F.lit(-(-n // held)))
        levels.append(written(features.withColumn("chunk", chunks).groupBy("chunk").applyInPandas(
            _condensed, "item long, node long, vec array<double>, size double"), "ward_level"))
        features = levels[-1].where("vec IS NOT NULL").select(F.col("node").alias("item"), "vec", "size")
    top = features.orderBy("item").collect()
    sizes = [r["size"] for r in top]
    merges = ward_merges(np.array([r["vec"] for r in top]), np.array(sizes)) if top else np.zeros((0, 3))
    labels = cut_tree(merges, len(top), k) if top else []
    spark = points.sparkSession
    found = spark.createDataFrame([(r["item"], i, int(c)) for i, (r, c) in enumerate(zip(top, labels))], "item long, leaf int, cluster int")
    for level in reversed(levels):
        found = level.select("item", "node").join(found.withColumnRenamed("item", "node"), "node").drop("node")
    return found.withColumnRenamed("item", "id"), _numbered(merges, sizes)


def _numbered(merges: np.ndarray, sizes: list[float]) -> list[tuple]:
    """The merge tree with a number for every node, a height (the distance that Ward's cost stands for) and its size."""
    group, tree = {i: {i} for i in range(len(sizes))}, []
    node = list(range(len(sizes)))
    weight = dict(enumerate(sizes))
    for i, j, cost in merges:
        left, right = sorted((node[int(i)], node[int(j)]))
        new = len(sizes) + len(tree)
        group[new], weight[new] = group.pop(left) | group.pop(right), weight[left] + weight[right]
        for leaf in group[new]:
            node[leaf] = new
        tree.append((left, right, new, float(np.sqrt(2 * cost)), float(weight[new])))
    return tree
