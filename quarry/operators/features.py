"""Feature preparation: category codes, indicators, scaling, row normalisation, variance filtering and
principal components. Every fitted statistic is a small aggregate computed once (fit on the training
rows, apply to any rows)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.clean import column_quartiles


def label_encode(df: DataFrame, col: str, order: str = "sorted", order_col: str | None = None,
                 out: str | None = None) -> DataFrame:
    """Zero-based codes: by sorted value, or by first appearance in ``order_col``; null is -1.
    The dictionary (one row per distinct value) is built once and joined back."""
    vals = df.where(F.col(col).isNotNull())
    if order == "first":
        d = vals.groupBy(col).agg(F.min(order_col).alias("_first"))
        d = d.withColumn("_code", (F.row_number().over(Window.orderBy("_first", col)) - 1).cast("int"))
    else:
        d = vals.select(col).distinct().withColumn("_code", (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))
    return (df.join(d.select(col, "_code"), col, "left")
            .withColumn(out or f"{col}_code", F.coalesce("_code", F.lit(-1))).drop("_code"))


def one_hot(df: DataFrame, col: str, levels: Sequence | None = None, drop_first: bool = False) -> DataFrame:
    """One 0/1 column per category (levels found in one distinct pass unless given)."""
    if levels is None:
        levels = sorted(r[0] for r in df.select(col).distinct().where(F.col(col).isNotNull()).collect())
    use = list(levels)[1:] if drop_first else list(levels)
    return df.withColumns({f"{col}_{v}": (F.col(col) == F.lit(v)).cast("int") for v in use})


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict:
    """mean, population sd, min, max and exact quartiles per column."""
    exprs = []
    for c in cols:
        exprs += [F.avg(c).alias(f"{c}|m"), F.stddev_pop(c).alias(f"{c}|s"), F.min(c).alias(f"{c}|a"),
                  F.max(c).alias(f"{c}|b")]
    r, quartiles = df.agg(*exprs).first(), column_quartiles(df, cols)
    return {c: {"m": r[f"{c}|m"], "s": r[f"{c}|s"], "a": r[f"{c}|a"], "b": r[f"{c}|b"], "q": quartiles[c]} for c in cols}


def scale(df: DataFrame, cols: Sequence[str], kind: str = "standard", stats: dict | None = None) -> DataFrame:
    """``standard`` (population sd), ``minmax`` or ``robust`` ((x - median) / IQR); null when the divisor is 0."""
    st = stats or fit_scaler(df, cols)
    out = {}
    for c in cols:
        s = st[c]
        x = F.col(c)
        if kind == "standard":
            out[c] = F.when(F.lit(s["s"] or 0) != 0, (x - F.lit(s["m"])) / F.lit(s["s"] or 1))
        elif kind == "minmax":
            rng = (s["b"] - s["a"]) if s["a"] is not None else 0
            out[c] = F.when(F.lit(rng) != 0, (x - F.lit(s["a"])) / F.lit(rng or 1))
        else:
            q = s["q"] or [None, None, None]
            iqr = (q[2] - q[0]) if q[0] is not None else 0
            out[c] = F.when(F.lit(iqr) != 0, (x - F.lit(q[1])) / F.lit(iqr or 1))
    return df.withColumns(out)


def normalize_rows(df: DataFrame, cols: Sequence[str], out_prefix: str = "") -> DataFrame:
    """Unit L2 norm per row (a zero row stays zero)."""
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in cols), F.lit(0.0)))
    return df.withColumns({out_prefix + c: F.when(norm > 0, F.col(c) / norm).otherwise(F.lit(0.0)) for c in cols})


def variance_filter(df: DataFrame, cols: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """Drop feature columns whose population variance is at or below ``threshold``."""
    r = df.agg(*[F.var_pop(c).alias(c) for c in cols]).first()
    return df.drop(*[c for c in cols if r[c] is None or r[c] <= threshold])


def pca(df: DataFrame, cols: Sequence[str], k: int):
    """MLlib PCA on centred features: (scores DataFrame, explained variance list, loadings matrix)."""
    from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    va = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(df)
    centred = StandardScaler(inputCol="_v", outputCol="_c", withMean=True, withStd=False).fit(va).transform(va)
    model = PCA(k=k, inputCol="_c", outputCol="_p").fit(centred)
    scores = model.transform(centred).withColumn("scores", vector_to_array("_p")).drop("_v", "_c", "_p")
    return scores, list(model.explainedVariance), model.pc.toArray()
