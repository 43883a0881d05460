"""Profiling operators: summaries, nulls, frequencies, contingency tables, correlations and the numbers
behind box plots, histograms and density plots.

Each is one or two aggregate passes; wide results are turned into long rows with ``stack`` so the
number of output columns never depends on the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.quantile import exact_quantiles, sketched_quantiles


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage per column (NaN counts as null for floating columns)."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(_q(f.name))
        cond = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        exprs.append(F.count(F.when(cond, 1)).alias(f.name))
    wide = df.agg(F.count(F.lit(1)).alias("__n"), *exprs)
    longf = wide.select(F.col("__n"), F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(_q(f.name)).cast("bigint").alias("nulls"))
        for f in df.schema.fields])))
    return longf.select("column_name", "nulls",
                        F.when(F.col("__n") > 0, F.col("nulls") * 100.0 / F.col("__n")).alias("null_pct"))


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False) -> DataFrame:
    """count, mean, sample sd, min, linear quartiles (exact unless ``approx``) and max per numeric column."""
    exprs = []
    for c in cols:
        x = F.col(_q(c)).cast("double")
        exprs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")))
    stats = df.agg(F.array(*exprs).alias("s")).select(F.inline("s"))
    quartiles = (sketched_quantiles if approx else exact_quantiles)(df, cols, [0.25, 0.5, 0.75]).select("column_name", "q")
    return stats.join(quartiles, "column_name").select(
        "column_name", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def column_profile(df: DataFrame, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """One row per column. Texts have their distinct values and the most frequent one (ties: the smallest by code
    point), numbers their moments and exact quartiles; the columns of the other kind are null. NaN counts as null.

    Each text column is counted by itself, so a scan reads only that column and no row is copied.
    """
    numeric = df.select(*[F.nanvl(F.col(_q(c)).cast("double"), F.lit(None)).alias(c) for c in numbers])
    out = describe(numeric, numbers).withColumn("kind", F.lit("number"))
    for c in texts:
        values = df.select(F.col(_q(c)).alias("v")).where("v IS NOT NULL").groupBy("v").agg(F.count("*").alias("n"))
        out = out.unionByName(values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("count"), F.count("*").alias("unique"),
            F.min_by("v", F.struct(-F.col("n"), "v")).alias("top"), F.coalesce(F.max("n"), F.lit(0)).alias("freq"),
        ).select(F.lit(c).alias("column_name"), F.lit("text").alias("kind"), "*"), allowMissingColumns=True)
    return out.select("column_name", "kind", "count", "unique", "top", "freq", "mean", "std", "min", "q25", "q50", "q75", "max")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency and share of every value (null included) of each column; is_top marks the mode.

    One pass: the columns are unpivoted to (column_name, value) and counted together.
    """
    longf = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("string").alias("value")) for c in cols]))
        .alias("kv")).select("kv.*")
    counts = longf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    from pyspark.sql import Window
    w = Window.partitionBy("column_name")
    ranked = Window.partitionBy("column_name").orderBy(F.col("value").isNull(), F.desc("count"), F.asc("value"))
    return counts.select(
        "column_name", "value", "count",
        (F.col("count") / F.sum("count").over(w)).alias("share"),
        ((F.row_number().over(ranked) == 1) & F.col("value").isNotNull()).alias("is_top"))


def crosstab(df: DataFrame, row: str, label: str, pos=1, neg=0) -> DataFrame:
    """Counts of a binary label per row value, plus a total row (``rollup`` keeps a null row value apart)."""
    return (df.rollup(row)
            .agg(F.grouping(row).cast("boolean").alias("is_total"),
                 F.count(F.when(F.col(label) == neg, 1)).alias("good"),
                 F.count(F.when(F.col(label) == pos, 1)).alias("bad"))
            .select(row, "is_total", "good", "bad", (F.col("good") + F.col("bad")).alias("total"),
                    F.when(F.col("good") + F.col("bad") > 0,
                           F.col("bad") / (F.col("good") + F.col("bad"))).alias("bad_rate")))


def corr_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair (a before b) in one aggregate pass."""
    structs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            xa, xb = F.col(_q(a)).cast("double"), F.col(_q(b)).cast("double")
            both = xa.isNotNull() & xb.isNotNull()
            structs.append(F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                F.count(F.when(both, 1)).alias("n"),
                F.corr(xa, xb).alias("r"),
                F.var_samp(F.when(both, xa)).alias("va"),
                F.var_samp(F.when(both, xb)).alias("vb")))
    wide = df.agg(F.array(*structs).alias("p"))
    longf = wide.select(F.inline("p"))
    return longf.select("col_a", "col_b", "n",
                        F.when((F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0) & ~F.isnan("r"),
                               F.col("r")).alias("r"))


def box_stats(df: DataFrame, value: str, by: str, k: float = 1.5) -> DataFrame:
    """Exact quartiles, whiskers and outlier count per group."""
    x = F.col(_q(value))
    data = df.where(x.isNotNull())
    q = (exact_quantiles(data, [value], [0.25, 0.5, 0.75], [by])
         .select(by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1")))
    lo = F.col("q1") - k * F.col("iqr")
    hi = F.col("q3") + k * F.col("iqr")
    qk = q.withColumnRenamed(by, "_g")
    joined = data.select(F.col(by).alias("_k"), x.alias("_v")).join(qk, F.col("_k").eqNullSafe(F.col("_g")))
    extra = joined.groupBy("_g").agg(
        F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("upper_whisker"),
        F.count(F.when((F.col("_v") < lo) | (F.col("_v") > hi), 1)).alias("outliers"))
    return (qk.join(extra, qk["_g"].eqNullSafe(extra["_g"])).drop(extra["_g"])
            .select(F.col("_g").alias(by), "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                    "outliers"))


def histogram(df: DataFrame, value: str, by: str, by_values: Sequence, bins: int = 10) -> DataFrame:
    """Equal-width bins over the global [min, max]; the last bin is closed; empty (bin, group) cells are 0."""
    x = F.col(_q(value))
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], f"bin int, {by} int, bin_low double, bin_high double, count bigint")
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin"), F.col(by)).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(i, v) for i in range(bins) for v in by_values], f"bin int, {by} int")
    return (grid.join(counts, ["bin", by], "left")
            .select("bin", by,
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_low"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_high"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def gaussian_kde(df: DataFrame, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid between min and max, Scott-style bandwidth s * n^(-1/5).

    Values are first counted per distinct value; then all grid points are summed in one aggregate pass
    (one sum per grid point), so no row is ever paired with the grid.
    """
    x = F.col(_q(value))
    st = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = df.sparkSession
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    if not n or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], "k int, x double, density double")
    h = s * n ** (-1 / 5)
    grid = [lo + k * (hi - lo) / (points - 1) for k in range(points)]
    distinct = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    sums = distinct.agg(*[F.sum(F.col("c") * F.exp(-((F.lit(g) - F.col("v")) ** 2) / F.lit(2 * h * h))).alias(f"d{k}")
                          for k, g in enumerate(grid)])
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(g).alias("x"), (F.col(f"d{k}") * F.lit(norm)).alias("density"))
        for k, g in enumerate(grid)])))
