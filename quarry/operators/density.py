"""DBSCAN for points in one to three dimensions on a grid, without comparing all pairs.

Grid cells are so small that all points of one lie within ``eps`` of each other. A cell with enough points therefore
holds core points only, and a cluster is a set of linked cells. Points are compared only with those in the few cells
around their own, and two crowded cells only if no other chain of cells links them already.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import written


def _squared(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)


def grid_dbscan(points: DataFrame, dims: int, eps: float, min_pts: int, keys: Sequence[str] = ()) -> DataFrame:
    """(id, label, is_core) of every point (id, vec), clustered apart for every value of ``keys``.

    A point with ``min_pts`` points within ``eps``, itself included, is a core point; core points within ``eps`` share a
    cluster, and another point within ``eps`` of one joins the cluster of the nearest (ties: the smaller id). ``label``
    is the id of a core point of the cluster, or null for noise. Ids are unique longs.
    """
    side = eps / math.sqrt(dims) * (1 - 1e-9)
    reach = math.ceil(math.sqrt(dims))
    around = [o for o in product(range(-reach, reach + 1), repeat=dims) if sum(max(0, abs(k) - 1) ** 2 for k in o) * side * side <= eps * eps]

    def nearby(cell: str) -> Column:
        """The cells that can hold points within ``eps`` of a point in ``cell``, itself included."""
        return F.explode(F.array(*[F.array(*[F.col(cell)[i] + o[i] for i in range(dims)]) for o in around]))

    group = F.struct(F.lit(0).alias("_"), *keys)
    placed = written(points.select("id", "vec", group.alias("g"), F.transform("vec", lambda v: F.floor(v / side)).alias("cell")), "grid-points")
    sizes = placed.groupBy("g", "cell").agg(F.count("*").alias("n"))
    sparse = placed.join(sizes.where(F.col("n") < min_pts), ["g", "cell"], "left_semi")
    crowded = placed.join(sizes.where(F.col("n") >= min_pts), ["g", "cell"], "left_semi")

    def pairs(queries: DataFrame, others: DataFrame) -> DataFrame:
        """Points of ``others`` within ``eps`` of each query."""
        sent = queries.select("g", nearby("cell").alias("cell"), F.col("id").alias("q"), F.col("vec").alias("qv"))
        return sent.join(others, ["g", "cell"]).withColumn("d2", _squared("qv", "vec")).where(F.col("d2") <= eps * eps)

    counted = pairs(sparse, placed).groupBy("q").agg(F.count("*").alias("n")).where(F.col("n") >= min_pts).select(F.col("q").alias("id"))
    core = written(crowded.union(sparse.join(counted, "id", "left_semi").select(*crowded.columns)), "core-points")

    # Cells are the nodes of the cluster graph. Their outermost points link most neighbours that are linked at all.
    sides = [o for o in product((-1, 0, 1), repeat=dims) if any(o)]
    tilt = [sum((F.col("vec")[i] * o[i] for i in range(dims)), F.lit(0.0)) for o in sides]
    cells = written(core.groupBy("g", "cell").agg(F.min("id").alias("node"), F.array_distinct(F.array(*[F.max_by("vec", t) for t in tilt])).alias("outer")), "core-cells")
    ahead = cells.select("g", nearby("cell").alias("cell"), F.col("node").alias("src"), F.col("outer").alias("src_outer"))
    neighbours = ahead.join(cells, ["g", "cell"]).where("src < node").select("src", F.col("node").alias("dst"), "src_outer", "outer")
    close = F.exists("src_outer", lambda a: F.exists("outer", lambda b: F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x) <= eps * eps))
    neighbours = written(neighbours.select("src", "dst", close.alias("linked")), "cell-neighbours")
    links = neighbours.where("linked").select("src", "dst")

    def labels(edges: DataFrame) -> DataFrame:
        return cells.select("g", "cell", "node").join(connected_components(edges).withColumnRenamed("id", "node"), "node", "left").withColumn("label", F.coalesce("label", "node"))

    found = labels(links)
    ends = [found.select(F.col("node").alias(c), F.col("label").alias(f"{c}_label")) for c in ("src", "dst")]
    open_ = neighbours.where("NOT linked").join(ends[0], "src").join(ends[1], "dst").where("src_label != dst_label").select("src", "dst")
    members = core.join(cells.select("g", "cell", "node"), ["g", "cell"]).select("node", "vec")
    compared = (open_.join(members.select(F.col("node").alias("src"), F.col("vec").alias("a")), "src")
                .join(members.select(F.col("node").alias("dst"), F.col("vec").alias("b")), "dst").where(_squared("a", "b") <= eps * eps).select("src", "dst").distinct())
    more = written(compared, "cell-links")
    clusters = found if more.isEmpty() else labels(links.union(more))

    of_core = core.join(clusters.select("g", "cell", "label"), ["g", "cell"]).select("id", "label", "g", "cell", "vec")
    border = pairs(sparse.join(core.select("id"), "id", "left_anti"), of_core).groupBy("q").agg(F.min_by("label", F.struct("d2", "id")).alias("label"))
    labelled = of_core.select("id", "label", F.lit(True).alias("is_core")).union(border.select("q", "label", F.lit(False)))
    return points.select("id").join(labelled, "id", "left").select("id", "label", F.coalesce("is_core", F.lit(False)).alias("is_core"))
