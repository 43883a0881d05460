"""General table operators: projection, filtering, conditional columns, joins, aggregation, reshaping,
ordered windows, top-k, sampling and set operations — each a Spark expression or plan, DataFrame in and
DataFrame out.

Row order is never implicit: operators that need an order take the order columns (and a unique tie
key) as arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.quantile import exact_quantiles

# --- projection and filtering ----------------------------------------------------------------------


def project(df: DataFrame, cols: Sequence[str] | None = None, drop: Sequence[str] = (), rename: dict | None = None,
            prefix: str | None = None, dtype: str | None = None) -> DataFrame:
    """Select by name, by prefix or by type; drop columns; bulk-rename."""
    out = df
    if cols is not None:
        out = out.select(*cols)
    if prefix is not None:
        out = out.select(*[c for c in out.columns if c.startswith(prefix)])
    if dtype is not None:
        out = out.select(*[c for c, t in out.dtypes if t == dtype])
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def filter_any_column(df: DataFrame, value, keep: bool = True, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep (or drop) rows where any of the columns holds ``value``."""
    cols = list(cols or df.columns)
    hit = F.exists(F.array(*[F.col(c).cast("string") for c in cols]), lambda x: x.eqNullSafe(F.lit(str(value))))
    return df.where(hit if keep else ~hit)


def case_when(rules: Sequence[tuple[Column, object]], default=None, last_wins: bool = False) -> Column:
    """A conditional column. With ``last_wins`` a later matching rule overrides an earlier one (the
    behaviour of successive masked assignments)."""
    ordered = list(reversed(rules)) if last_wins else list(rules)
    expr = None
    for cond, value in ordered:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def recode(df: DataFrame, col: str, mapping: dict, out: str | None = None) -> DataFrame:
    """Map raw labels to canonical ones; unmatched values pass through unchanged."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out or col, F.coalesce(m[F.col(col)], F.col(col)))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None, thresh: int | None = None) -> DataFrame:
    """Drop rows with any null (in ``subset``), or with fewer than ``thresh`` non-null values."""
    return df.na.drop(how="any", thresh=thresh, subset=list(subset) if subset else None)


def drop_worst_columns(df: DataFrame, token: str, n: int) -> DataFrame:
    """Drop the n columns holding the placeholder ``token`` most often (ties by name), one count pass."""
    row = df.agg(*[F.count_if(F.col(c).cast("string") == token).alias(c) for c in df.columns]).first()
    worst = sorted(df.columns, key=lambda c: (-row[c], c))[:n]
    return df.drop(*worst)


def patch_periods(df: DataFrame, period_col: str, periods: Sequence, cols: Sequence[str], keys: Sequence[str] = (),
                  same_year: bool = False) -> DataFrame:
    """Overwrite values of known bad periods (yyyymm) by the key's mean over all rows, or over the rows
    of the same year."""
    part = list(keys) + ([F.floor(F.col(period_col) / 100)] if same_year else [])
    w = Window.partitionBy(*part) if part else Window.partitionBy()
    bad = F.col(period_col).isin(list(periods))
    return df.withColumns({c: F.when(bad, F.avg(c).over(w)).otherwise(F.col(c)) for c in cols})


# --- joins -----------------------------------------------------------------------------------------

def join_membership(left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "flag",
                    flag: str = "is_member") -> DataFrame:
    """Keep (``semi``), exclude (``anti``) or flag (``flag``) rows whose key is in ``right``."""
    keys = [key] if isinstance(key, str) else list(key)
    if how == "semi":
        return left.join(right.select(*keys), keys, "left_semi")
    if how == "anti":
        return left.join(right.select(*keys), keys, "left_anti")
    marks = right.select(*keys).distinct().withColumn(flag, F.lit(True))
    return left.join(marks, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def join_time_band(left: DataFrame, right: DataFrame, key: str, left_day: str, right_day: str,
                   lo_days: int, hi_days: int) -> DataFrame:
    """Equi-join on ``key`` where the right day falls lo..hi days after the left day.

    The left day is expanded to the hi - lo + 1 days it can reach, turning the band into an equi-join
    on (key, day); this also spreads a very frequent key over many join keys.
    """
    expanded = left.withColumn("_day", F.explode(F.sequence(F.date_add(left_day, lo_days),
                                                            F.date_add(left_day, hi_days))))
    r = right.withColumn("_day", F.to_date(right_day))
    return expanded.join(r, [key, "_day"]).drop("_day")


def join_range(df: DataFrame, bands: DataFrame, value: str, lo: str, hi: str, label: str, target: str,
               max_bands: int = 10_000) -> DataFrame:
    """Fill a missing category from the [lo, hi] band containing ``value``; when several bands match, the
    greatest label wins. The band table is a small dimension (checked against ``max_bands``) attached to
    every row as a literal array, so no row is paired with the band table by a join."""
    rows = bands.select(lo, hi, label).limit(max_bands + 1).collect()
    if len(rows) > max_bands:
        raise ValueError("band table too large to attach to every row")
    arr = F.array(*[F.struct(F.lit(r[lo]).alias("lo"), F.lit(r[hi]).alias("hi"), F.lit(r[label]).alias("label"))
                    for r in rows])
    hits = F.transform(F.filter(arr, lambda b: F.col(value).between(b["lo"], b["hi"])), lambda b: b["label"])
    return df.withColumn(target, F.coalesce(F.col(target), F.array_max(hits)))


def join_conditional(left: DataFrame, right: DataFrame, cond: Column, how: str = "inner") -> DataFrame:
    """Join on a Column expression (a key behind a CASE, or an extra predicate in ON)."""
    return left.join(right, cond, how)


def param_grid(df: DataFrame, grid: dict[str, Sequence]) -> DataFrame:
    """Every row once per point of a small parameter grid (the grid is literal, not a joined table)."""
    import itertools
    names = list(grid)
    points = list(itertools.product(*[grid[n] for n in names]))
    arr = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, p)]) for p in points])
    return df.withColumn("_g", F.explode(arr)).select("*", *[F.col(f"_g.{n}").alias(n) for n in names]).drop("_g")


def zip_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Column-wise concatenation of two tables on an explicit row id (never on implicit position)."""
    return left.join(right, key, "inner")


# --- aggregation -----------------------------------------------------------------------------------

AGGS = {"sum": F.sum, "count": F.count, "mean": F.avg, "min": F.min, "max": F.max, "std": F.stddev_samp,
        "var": F.var_samp, "median": F.median, "nunique": F.count_distinct}


def group_agg(df: DataFrame, keys: Sequence[str], aggs: dict[str, Sequence[str]]) -> DataFrame:
    """Several aggregates at once, grouped or global: {column: [sum, mean, ...]} gives ``column_sum``..."""
    exprs = [AGGS[a](c).alias(f"{c}_{a}") for c, names in aggs.items() for a in names]
    return df.groupBy(*keys).agg(*exprs)


def conditional_agg(cond: Column, col: str, fn=F.sum) -> Column:
    """``SUM(CASE WHEN cond THEN col END)``: null when no row matches."""
    return fn(F.when(cond, F.col(col)))


def having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], predicate: Column) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs).where(predicate)


def sum_once_per_key(df: DataFrame, group: Sequence[str], value: str, pk: str) -> DataFrame:
    """A sum that survives join fan-out: each primary key's value counts once per group (null as 0)."""
    once = df.groupBy(*group, pk).agg(F.first(value, ignorenulls=True).alias("_v"))
    return once.groupBy(*group).agg(F.sum(F.coalesce("_v", F.lit(0))).alias(f"{value}_sum"))


def collect_values(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(f"{col}_values"))


def value_counts(df: DataFrame, cols: Sequence[str], normalize: bool = False, by: Sequence[str] = ()) -> DataFrame:
    counts = df.groupBy(*by, *cols).agg(F.count(F.lit(1)).alias("count"))
    if not normalize:
        return counts
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


def quantiles(df: DataFrame, col: str, ps: Sequence[float], keys: Sequence[str] = (), method: str = "linear") -> DataFrame:
    """Exact quantiles, one column per entry of ``ps``, overall or per group.

    ``linear`` interpolates between the two values around a position, ``midpoint`` takes their mean.
    """
    if method == "linear":
        found = exact_quantiles(df, [col], ps, keys)
        return found.select(*keys, *[F.col("q")[i].alias(f"q{p}") for i, p in enumerate(ps)])
    if keys:
        raise ValueError("midpoint quantiles are computed over the whole column")
    n = df.agg(F.count(col)).first()[0]
    # The position of each neighbour, as a share, gives exactly that value.
    around = [k / max(1, n - 1) for p in ps for k in (int(p * (n - 1) // 1), int(-(-p * (n - 1) // 1)))] if n else [0.0] * 2 * len(ps)
    found = exact_quantiles(df, [col], around)
    return found.select(*[((F.col("q")[2 * i] + F.col("q")[2 * i + 1]) / 2).alias(f"q{p}") for i, p in enumerate(ps)])


def mode(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Most frequent value per group, ties to the smallest."""
    return df.where(F.col(col).isNotNull()).groupBy(*keys).agg(F.mode(col, deterministic=True).alias(f"{col}_mode"))


def pivot(df: DataFrame, index: Sequence[str], columns: str, values: str, agg: str = "mean",
          levels: Sequence | None = None) -> DataFrame:
    """Long to wide; pass ``levels`` to skip the pass that finds them."""
    g = df.groupBy(*index)
    g = g.pivot(columns, list(levels)) if levels is not None else g.pivot(columns)
    return g.agg(AGGS[agg](values))


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], var: str = "variable", value: str = "value") -> DataFrame:
    return df.unpivot(list(ids), list(cols), var, value)


def row_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per-row sum, mean and range of the given numeric columns (nulls skipped)."""
    arr = F.filter(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x.isNotNull())
    total = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)
    return df.withColumns({"row_sum": total,
                           "row_mean": F.when(F.size(arr) > 0, total / F.size(arr)),
                           "row_range": F.array_max(arr) - F.array_min(arr)})


# --- ordered windows -------------------------------------------------------------------------------

def _w(keys: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)


def lead_targets(df: DataFrame, col: str, horizons: Sequence[int], keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    w = _w(keys, order)
    return df.withColumns({f"{col}_{h}": F.lead(col, h).over(w) for h in horizons})


def diff(df: DataFrame, col: str, keys: Sequence[str], order: Sequence[str], n: int = 1, pct: bool = False) -> DataFrame:
    w = _w(keys, order)
    prev = F.lag(col, n).over(w)
    return df.withColumn(f"{col}_{'pct' if pct else 'diff'}",
                         F.try_divide(F.col(col) - prev, prev) if pct else F.col(col) - prev)


def rolling(df: DataFrame, col: str, n: int, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Trailing mean and sample sd over n rows; null until n values exist."""
    w = _w(keys, order).rowsBetween(-(n - 1), 0)
    full = F.count(col).over(w) == n
    return df.withColumns({f"{col}_mean_{n}": F.when(full, F.avg(col).over(w)),
                           f"{col}_sd_{n}": F.when(full, F.stddev_samp(col).over(w))})


def cumsum(df: DataFrame, col: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(f"{col}_cumsum", F.sum(col).over(w))


def fill_directional(df: DataFrame, col: str, keys: Sequence[str], order: Sequence[str], direction: str = "forward") -> DataFrame:
    w = _w(keys, order)
    if direction == "forward":
        return df.withColumn(col, F.last(col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return df.withColumn(col, F.first(col, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)))


def interpolate(df: DataFrame, x: str, y: str, keys: Sequence[str]) -> DataFrame:
    """Linear interpolation of y onto every integer x between consecutive points of each key."""
    w = _w(keys, [x])
    nxt = df.select(*keys, x, y).withColumn("_x2", F.lead(x).over(w)).withColumn("_y2", F.lead(y).over(w))
    grid = nxt.select(*keys, F.explode(F.sequence(F.col(x).cast("long"),
                                                  F.coalesce(F.col("_x2").cast("long") - 1, F.col(x).cast("long")))).alias("_gx"),
                      x, y, "_x2", "_y2")
    val = F.when(F.col("_x2").isNull() | (F.col("_gx") == F.col(x)), F.col(y)).otherwise(
        F.col(y) + (F.col("_y2") - F.col(y)) * (F.col("_gx") - F.col(x)) / (F.col("_x2") - F.col(x)))
    return grid.select(*keys, F.col("_gx").alias(x), val.alias(y))


def ecdf(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Share of values at or below each distinct value, from pre-aggregated counts."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_c"))
    w = _w(keys, [col]).rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return counts.select(*keys, col, (F.sum("_c").over(w) / F.sum("_c").over(tot)).alias("ecdf"))


def sequence_windows(df: DataFrame, col: str, n: int, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The n previous values (oldest first) and the current value as a training row."""
    w = _w(keys, order)
    past = F.collect_list(col).over(w.rowsBetween(-n, -1))
    return df.select(*keys, *order, past.alias("inputs"), F.col(col).alias("target")).where(F.size("inputs") == n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Sort and take k rows; give a unique tie key in ``order`` for a repeatable result."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def slice_rows(df: DataFrame, order: Sequence[Column], lo: int, hi: int) -> DataFrame:
    return df.orderBy(*order).offset(lo).limit(hi - lo)


def sample(df: DataFrame, n: int, id_col: str, seed: int = 0) -> DataFrame:
    """n rows chosen by a hash of (id, seed): the same rows for the same input on any cluster."""
    return df.orderBy(F.xxhash64(F.col(id_col), F.lit(seed)), F.col(id_col)).limit(n)


def union_labelled(frames: dict[str, DataFrame], label: str = "source") -> DataFrame:
    out = None
    for name, df in frames.items():
        d = df.withColumn(label, F.lit(name))
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out


def set_ops(a: DataFrame, b: DataFrame, op: str) -> DataFrame:
    if op == "union":
        return a.union(b).distinct()
    if op == "intersect":
        return a.intersect(b)
    if op == "difference":
        return a.subtract(b)
    raise ValueError(op)


# --- user functions over groups --------------------------------------------------------------------

def group_transform(df: DataFrame, keys: Sequence[str], agg: Column, name: str, keep: Column | None = None) -> DataFrame:
    """Attach a group statistic to each row (a window aggregate); with ``keep``, keep whole groups that pass."""
    out = df.withColumn(name, agg.over(Window.partitionBy(*keys)))
    return out.where(keep) if keep is not None else out


def apply_groups(df: DataFrame, keys: Sequence[str], fn, schema: str) -> DataFrame:
    """Group to table with a pandas function; each group must fit one task."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def map_values(df: DataFrame, col: str, fn, return_type: str = "double", out: str | None = None) -> DataFrame:
    """Apply a vectorised pandas function to a column (Arrow batches, never row by row)."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out or col, udf(F.col(col)))
