"""Model evaluation and helpers around MLlib: metrics from grouped counts, hash splits and fold ids.

Metrics are computed from a ``groupBy(label, prediction).count()`` so they cost one small aggregate
whatever the number of scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction", positive=1) -> DataFrame:
    lab = F.col(label) == F.lit(positive)
    pred = F.col(prediction) == F.lit(positive)
    return scored.agg(
        F.count(F.when(pred & lab, 1)).alias("tp"), F.count(F.when(pred & ~lab, 1)).alias("fp"),
        F.count(F.when(~pred & ~lab, 1)).alias("tn"), F.count(F.when(~pred & lab, 1)).alias("fn"))


def binary_metrics_row(scored: DataFrame, label: str = "label", prediction: str = "prediction", positive=1) -> DataFrame:
    """tp, fp, tn, fn, accuracy, precision, recall, F1 and Cohen's kappa; a zero denominator gives 0."""
    c = confusion_counts(scored, label, prediction, positive)
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    acc = _ratio(F.col("tp") + F.col("tn"), n)
    pe = _ratio((F.col("tp") + F.col("fp")) * (F.col("tp") + F.col("fn"))
                + (F.col("fn") + F.col("tn")) * (F.col("fp") + F.col("tn")), n * n)
    m = c.select("tp", "fp", "tn", "fn", acc.alias("accuracy"), precision.alias("precision"), recall.alias("recall"),
                 pe.alias("_pe"))
    return m.select("tp", "fp", "tn", "fn", "accuracy", "precision", "recall",
                    _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
                    F.when(F.lit(1) - F.col("_pe") != 0, (F.col("accuracy") - F.col("_pe")) / (1 - F.col("_pe")))
                    .otherwise(F.lit(0.0)).alias("kappa"))


def split_metrics(scored: DataFrame, split: str = "split", label: str = "label", prediction: str = "prediction",
                  positive=1, metrics: Sequence[str] = ("accuracy", "precision", "recall", "f1", "rows")) -> DataFrame:
    """Long (split, metric, value) rows of positive-class metrics per split."""
    lab = F.col(label) == F.lit(positive)
    pred = F.col(prediction) == F.lit(positive)
    c = scored.groupBy(split).agg(
        F.count(F.when(pred & lab, 1)).alias("tp"), F.count(F.when(pred & ~lab, 1)).alias("fp"),
        F.count(F.when(~pred & ~lab, 1)).alias("tn"), F.count(F.when(~pred & lab, 1)).alias("fn"))
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    values = {
        "accuracy": _ratio(F.col("tp") + F.col("tn"), n),
        "precision": p,
        "recall": r,
        "f1": _ratio(2 * p * r, p + r),
        "rows": n.cast("double"),
    }
    return c.select(F.col(split).alias("split"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), values[m].cast("double").alias("value")) for m in metrics])).alias("m")) \
        .select("split", "m.metric", "m.value")


def f1_of(scored: DataFrame, label: str = "label", prediction: str = "prediction", positive=1) -> float:
    row = confusion_counts(scored, label, prediction, positive).first()
    tp, fp, fn = row["tp"], row["fp"], row["fn"]
    p = tp / (tp + fp) if tp + fp else 0.0
    r = tp / (tp + fn) if tp + fn else 0.0
    return 2 * p * r / (p + r) if p + r else 0.0


def hash_fraction(cols: Sequence[Column | str], seed: int = 7) -> Column:
    """A repeatable number in [0, 1) from a hash of the given columns, independent of the cluster layout."""
    return F.pmod(F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols], F.lit(seed)),
                  F.lit(1 << 40)) / F.lit(float(1 << 40))


def hash_split(df: DataFrame, key_cols: Sequence[str], test_fraction: float, seed: int = 7) -> DataFrame:
    """Add ``split`` = 'test' for about ``test_fraction`` of rows, decided by a hash of the key."""
    return df.withColumn("split", F.when(hash_fraction(key_cols, seed) < test_fraction, "test").otherwise("train"))


def regression_metrics(scored: DataFrame, label: str = "y", prediction: str = "p", keys: Sequence[str] = ()) -> DataFrame:
    """mse, rmse, mae, r2, mape (over y != 0), smape (0/0 counts 0), max and min absolute percentage error."""
    y, p = F.col(label), F.col(prediction)
    err = y - p
    ape = F.when(y != 0, F.abs(err) / F.abs(y) * 100)
    sden = F.abs(y) + F.abs(p)
    sape = F.when(sden == 0, F.lit(0.0)).otherwise(2 * F.abs(err) / sden * 100)
    grouped = scored.groupBy(*keys) if keys else scored.groupBy()
    agg = grouped.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                      F.sum(err * err).alias("_sse"), F.var_pop(y).alias("_vy"), F.count(y).alias("_n"),
                      F.avg(ape).alias("mape"), F.avg(sape).alias("smape"), F.max(ape).alias("max_ape"),
                      F.min(ape).alias("min_ape"))
    return agg.select(*keys, "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("_vy") > 0, 1 - F.col("_sse") / (F.col("_vy") * F.col("_n"))).alias("r2"),
                      "mape", "smape", "max_ape", "min_ape")
