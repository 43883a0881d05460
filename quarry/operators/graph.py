"""Graph operators over edge tables: breadth-first distances, shortest paths and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage, written


def bfs_tree(edges: DataFrame, a: str, b: str, start, max_iter: int = 1000, checkpoint_every: int = 4) -> DataFrame:
    """Breadth-first tree from ``start`` over undirected ``edges`` (columns ``a``, ``b``): rows (node, hops, parent).

    Each round joins the frontier to the adjacency and removes visited nodes with an anti join; the
    visited set is checkpointed every few rounds to keep the plan short. A node's parent is its smallest
    neighbour one hop nearer to the start, whose own parent is null. Raises if ``max_iter`` rounds pass
    without the frontier emptying.
    """
    adj = edges.select(F.col(a).alias("src"), F.col(b).alias("dst")).unionByName(
        edges.select(F.col(b).alias("src"), F.col(a).alias("dst"))).distinct()
    adj = cut_lineage(adj)
    spark = edges.sparkSession
    present = adj.where(F.col("src") == F.lit(start)).limit(1).count() > 0
    schema = "node string, hops int, parent string"
    if not present:
        return spark.createDataFrame([], schema)
    visited = spark.createDataFrame([(start, 0, None)], schema)
    frontier = visited
    for i in range(1, max_iter + 1):
        nxt = (frontier.join(adj, frontier.node == adj.src).groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("parent"))
               .join(visited, "node", "left_anti").select("node", F.lit(i).alias("hops"), "parent"))
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            return visited
        visited = visited.unionByName(nxt)
        if i % checkpoint_every == 0:
            visited = cut_lineage(visited)
        frontier = nxt
    raise RuntimeError(f"breadth-first search did not finish within {max_iter} rounds")


def bfs_hops(edges: DataFrame, a: str, b: str, start, max_iter: int = 1000) -> DataFrame:
    """Hop distance from ``start`` over undirected ``edges`` (columns ``a``, ``b``): rows (node, hops)."""
    return bfs_tree(edges, a, b, start, max_iter).select("node", "hops")


def shortest_paths(edges: DataFrame, a: str, b: str, start, max_iter: int = 1000) -> DataFrame:
    """A shortest path from ``start`` to every node it reaches: rows (node, hops, path), both ends on the path.

    Every node begins with the step from its parent. Each round puts the path of a piece's first node in
    front of the piece, which doubles its length, so a path of n hops is whole after log2(n) joins.
    """
    tree = cut_lineage(bfs_tree(edges, a, b, start, max_iter))
    paths = tree.select("node", "hops", F.array_compact(F.array("parent", "node")).alias("path"))
    for _ in range(max((tree.agg(F.max("hops")).first()[0] or 0) - 1, 0).bit_length()):
        whole = F.col("path")[0] == F.lit(start)
        upper = paths.select(F.col("node").alias("first"), F.col("path").alias("upper"))
        longer = paths.where(~whole).withColumn("first", F.col("path")[0]).join(upper, "first").select(
            "node", "hops", F.concat("upper", F.slice("path", F.lit(2), F.size("path"))).alias("path"))
        paths = cut_lineage(paths.where(whole).unionByName(longer))
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every linked node: rows (id, label) with the smallest node id reachable.

    ``edges`` has the columns ``src`` and ``dst``, read in both directions; nodes without a link to another
    node are left out. Each round hangs the neighbours of a node on its smallest neighbour, first the larger
    ones and then the smaller ones, until every component is a star. The number of rounds grows with the
    logarithm of the longest chain, and no round gathers the neighbours of a node in one place.
    """
    def smallest(e: DataFrame) -> DataFrame:
        return e.groupBy("src").agg(F.min("dst").alias("low"))

    stars, before = edges.where("src != dst").select("src", "dst"), None
    while True:
        both = stars.union(stars.select("dst", "src")).distinct()
        hung = (both.join(smallest(both), "src").where("dst > src")
                .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())
        low = smallest(hung)
        stars = written(hung.join(low, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                        .union(low).distinct(), "components")
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            return stars.select(F.col("src").alias("id"), F.col("dst").alias("label"))
        before = state
