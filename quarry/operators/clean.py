"""Cleaning operators: copies, versions, invalid rows, missing values and outliers.

All are DataFrame-in, DataFrame-out and stay inside Spark's built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.quantile import exact_quantiles, sketched_quantiles


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key when rows sharing the key are exact copies (a hash aggregate, no sort)."""
    return df.dropDuplicates(list(keys))


def latest_version(df: DataFrame, key: str | Sequence[str], version: str, tie: Sequence[str] = ()) -> DataFrame:
    """Keep, per key, the row with the greatest ``version``.

    Uses ``max_by`` over a struct so the work is a hash aggregate with map-side combine rather than a
    sort of every row of a key; a hot key then costs one partial row per task, not a big window.
    Rows equal in key and version are copies, so which of them wins does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order = F.struct(F.col(version), *[F.col(t) for t in tie])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
    return agg.select(*keys, *[F.col("_row." + c).alias(c) for c in others]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in the given order (ties fall to the order's later terms)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def quarantine(df: DataFrame, rules: Iterable[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined); a quarantined row carries the first failing rule as ``reason``.

    A rule is (reason, condition-that-marks-the-row-invalid); a null condition counts as passing.
    """
    rules = list(rules)
    reason = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def filter_not_true(flag: Column) -> Column:
    """False and null both pass: ``NOT x OR x IS NULL``."""
    return ~flag.eqNullSafe(F.lit(True))


def coerce(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns; text that does not parse becomes null instead of failing the job."""
    return df.withColumns({c: F.expr(f"try_cast(`{c}` as {t})") for c, t in types.items()})


def replace_sentinels(df: DataFrame, cols: Sequence[str], values: Sequence, to=None) -> DataFrame:
    """Sentinel codes (such as -1 or 999) to null, or to another value."""
    return df.withColumns({c: F.when(F.col(c).isin(list(values)), F.lit(to)).otherwise(F.col(c)) for c in cols})


def missing_flags(df: DataFrame, cols: Sequence[str], suffix: str = "_missing_values_flag") -> DataFrame:
    """Add an int 0/1 column per input column telling whether the value is null."""
    return df.withColumns({c + suffix: F.col(c).isNull().cast("int") for c in cols})


def column_quartiles(df: DataFrame, cols: Sequence[str], approx: bool = False, rows: int | None = None) -> dict[str, tuple]:
    """Linear Q1, median and Q3 of each column, exact unless ``approx``; ``rows`` bounds the number of rows, if known."""
    ps = [0.25, 0.5, 0.75]
    table = sketched_quantiles(df, cols, ps) if approx else exact_quantiles(df, cols, ps, rows=rows)
    found = {r["column_name"]: r["q"] for r in table.collect()}
    return {c: tuple(found[c]) if found.get(c) else (None, None, None) for c in cols}


def iqr_fences(q: tuple, k: float = 1.5) -> tuple:
    q1, _, q3 = q
    if q1 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def iqr_clip(df: DataFrame, cols: Sequence[str], k: float = 1.5, stats: dict | None = None) -> DataFrame:
    """Clamp each column to its fences; nulls stay null. ``stats`` lets fitted quartiles be reused."""
    stats = stats or column_quartiles(df, cols)
    out = {}
    for c in cols:
        lo, hi = iqr_fences(stats[c], k)
        if lo is None:
            continue
        out[c] = F.when(F.col(c).isNull(), F.col(c)).otherwise(F.least(F.greatest(F.col(c), F.lit(lo)), F.lit(hi)))
    return df.withColumns(out) if out else df


def iqr_filter(df: DataFrame, cols: Sequence[str], k: float = 1.5, sequential: bool = True) -> DataFrame:
    """Drop rows outside the fences. The sequential form recomputes quartiles on the kept rows after each column.

    Each step is one aggregate pass returning three numbers; the filters accumulate lazily.
    """
    cur = df
    rows = df.count()
    stats = None if sequential else column_quartiles(df, cols, rows=rows)
    for c in cols:
        q = column_quartiles(cur, [c], rows=rows)[c] if sequential else stats[c]
        lo, hi = iqr_fences(q, k)
        if lo is None:
            continue
        cur = cur.where(F.col(c).isNull() | F.col(c).between(lo, hi))
    return cur


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict:
    return {c: q[1] for c, q in column_quartiles(df, cols).items()}


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict:
    """Most frequent non-null value per column, ties to the smallest (one grouped count per column)."""
    out = {}
    for c in cols:
        r = (df.where(F.col(c).isNotNull()).groupBy(c).count()
             .orderBy(F.desc("count"), F.asc(c)).limit(1).first())
        out[c] = r[c] if r is not None else None
    return out


def impute(df: DataFrame, values: dict) -> DataFrame:
    """Fill nulls with fitted constants (medians, means, modes) given as {column: value}."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if v is not None})


def impute_by_group(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Fill with the group mean (a window aggregate, the group is never collected)."""
    return df.withColumn(col, F.coalesce(F.col(col), F.avg(col).over(Window.partitionBy(*keys))))


def sigma_replace(df: DataFrame, col: str, keys: Sequence[str] = (), k: float = 3.0) -> DataFrame:
    """Replace values further than k sample standard deviations from the median by the median.

    Both are aggregated first and joined back, so neither the table nor a large group has to fit in one task.
    """
    spread = df.groupBy(*keys).agg(F.stddev_samp(col).alias("_sd"))
    middle = exact_quantiles(df, [col], [0.5], keys).select(*keys, F.col("q")[0].alias("_median"))
    if keys:
        pairs = [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in keys]
        stats = spread.alias("s").join(middle.alias("m"), pairs).select(*[F.col(f"s.{c}").alias(f"_{c}") for c in keys], "_sd", "_median")
        joined = df.join(stats, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
    else:
        joined = df.crossJoin(spread.crossJoin(middle))  # one row
    far = F.abs(F.col(col) - F.col("_median")) > k * F.col("_sd")
    return joined.withColumn(col, F.when(far, F.col("_median")).otherwise(F.col(col))).select(*df.columns)


def drop_sparse_columns(df: DataFrame, min_share: float = 0.8) -> DataFrame:
    """Drop columns filled in fewer than ``min_share`` of rows (one count pass)."""
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    n = row["_n"] or 0
    keep = [c for c in df.columns if n and row[c] / n >= min_share]
    return df.select(*keep)
