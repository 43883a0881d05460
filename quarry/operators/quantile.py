"""Exact quantiles of columns of any size, by histograms that close in on the wanted positions.

A quantile lies between two positions of the sorted values. Counting the values in a few hundred bins tells in which
bin a position falls; the next pass bins only the values in there. Once few enough values are left, they are sorted.
So no task ever holds more than ``held`` values of a column and group, however many different ones there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Values that one task may sort, and bins per pass.
HELD, BINS = 100_000, 512


def _interpolated(values: Column, n: Column, ps: Sequence[float]) -> Column:
    """Quantiles from a map of sorted positions to values."""
    out = []
    for p in ps:
        at = F.lit(float(p)) * (n - 1)
        low, high = values[F.floor(at)], values[F.ceil(at)]
        # The weights add up as in the built-in percentile, which differs from low + part * (high - low) in the last digit.
        out.append(F.when(F.floor(at) == F.ceil(at), low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high))
    return F.array(*out)


def _narrowed(values: DataFrame, targets: DataFrame, held: int, bins: int) -> DataFrame:
    """``targets`` (id, k, below, size, lo, hi) closed in until each range [lo, hi] has few values or only one.

    ``k`` is a position among the sorted ``values`` (id, x) of an id and ``below`` how many of them lie under ``lo``.
    """
    done, turn = None, 0
    while True:
        targets = cut_lineage(targets)
        ready = (F.col("size") <= held) | (F.col("lo") == F.col("hi"))
        finished = targets.where(ready)
        done = finished if done is None else done.union(finished)
        open_ = targets.where(~ready)
        if open_.isEmpty():
            return done

        def scaled(x: Column) -> Column:
            # Every other pass bins by magnitude, so that far outliers cannot keep all values in one bin.
            return F.signum(x) * F.log1p(F.abs(x)) if turn % 2 else x

        share = (scaled(F.col("x")) - scaled(F.col("lo"))) / (scaled(F.col("hi")) - scaled(F.col("lo")))
        cell = F.least(F.nanvl(F.floor(share * bins).cast("double"), F.lit(0.0)), F.lit(bins - 1.0))
        # Each open range has more than ``held`` values, so there are few of them, and the values stay where they are.
        ranges = F.broadcast(open_.select("id", "lo", "hi").distinct())
        counts = (values.join(ranges, "id").where("x BETWEEN lo AND hi").groupBy("id", "lo", "hi", cell.alias("cell"))
                  .agg(F.count("*").alias("size"), F.min("x").alias("low"), F.max("x").alias("high")))
        before = Window.partitionBy("id", "lo", "hi").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("under", F.coalesce(F.sum("size").over(before), F.lit(0)))
        targets = (open_.drop("size").join(counts, ["id", "lo", "hi"])
                   .where((F.col("k") >= F.col("below") + F.col("under")) & (F.col("k") < F.col("below") + F.col("under") + F.col("size")))
                   .select("id", "k", (F.col("below") + F.col("under")).alias("below"), "size", F.col("low").alias("lo"), F.col("high").alias("hi")))
        turn += 1


def exact_quantiles(df: DataFrame, cols: Sequence[str], ps: Sequence[float], keys: Sequence[str] = (), rows: int | None = None,
                    held: int = HELD, bins: int = BINS) -> DataFrame:
    """(keys, column_name, n, q): the quantiles ``ps`` of every column in every group, linearly interpolated.

    Equal to the built-in ``percentile``. Null and NaN are left out; a column without values has a null ``q``.
    ``rows`` is the number of rows, or a bound on it, if known; it is counted otherwise.
    """
    def value(c: str) -> Column:
        x = F.col(f"`{c}`").cast("double")
        return F.when(~F.isnan(x), x)

    rows = df.count() if rows is None else rows
    if rows <= held:
        # All values are few enough to be sorted at once.
        stats = [F.struct(F.lit(c).alias("column_name"), F.count(value(c)).alias("n"), F.percentile(value(c), F.array(*map(F.lit, ps))).alias("q")) for c in cols]
        return df.groupBy(*keys).agg(F.array(*stats).alias("_stats")).select(*keys, F.inline("_stats"))
    group = F.struct(*keys, F.lit(0).alias("_")).alias("group")
    exploded = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("x")) for c in cols])).alias("v")
    values = df.select(group, exploded).select(F.struct("group", "v.column_name").alias("id"), "v.x")
    sizes = cut_lineage(values.groupBy("id").agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")))
    values = values.where("x IS NOT NULL")
    at = [F.lit(float(p)) * (F.col("n") - 1) for p in ps]
    targets = (sizes.where("n > 0").select("id", F.explode(F.array_distinct(F.array(*[f(a) for a in at for f in (F.floor, F.ceil)]))).alias("k"),
                                           F.lit(0).cast("long").alias("below"), F.col("n").alias("size"), "lo", "hi"))
    targets = _narrowed(values, targets, held, bins)
    # Ranges of one value need no further look; the others are sorted, each at most ``held`` values long.
    ranges = targets.where("lo < hi").select("id", "lo", "hi").distinct()
    # Only groups of more than ``held`` values would crowd a task. They are few, so their ranges go to the values.
    large = F.broadcast(sizes.where(F.col("n") > held).select("id"))
    picked = values.join(F.broadcast(ranges.join(large, "id", "left_semi")), "id")
    if not sizes.where(F.col("n").between(1, held)).isEmpty():
        picked = picked.unionByName(values.join(large, "id", "left_anti").join(ranges, "id"))
    sorted_values = picked.where("x BETWEEN lo AND hi").groupBy("id", "lo", "hi").agg(F.sort_array(F.collect_list("x")).alias("xs"))
    found = targets.join(sorted_values, ["id", "lo", "hi"], "left").select(
        "id", F.struct("k", F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.get("xs", (F.col("k") - F.col("below")).cast("int"))).alias("x")).alias("found"))
    positions = found.groupBy("id").agg(F.map_from_entries(F.collect_list("found")).alias("values"))
    return sizes.join(positions, "id", "left").select(
        *[F.col("id.group")[k].alias(k) for k in keys], "id.column_name", "n", F.when(F.col("n") > 0, _interpolated(F.col("values"), F.col("n"), ps)).alias("q"))


def sketched_quantiles(df: DataFrame, cols: Sequence[str], ps: Sequence[float], keys: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """The same columns as ``exact_quantiles`` in one pass and with little memory; ranks may be off by 1 / ``accuracy``."""
    stats = [F.struct(F.lit(c).alias("column_name"), F.count(f"`{c}`").alias("n"),
                      F.percentile_approx(F.col(f"`{c}`").cast("double"), list(ps), accuracy).alias("q")) for c in cols]
    return df.groupBy(*keys).agg(F.array(*stats).alias("_stats")).select(*keys, F.inline("_stats"))
