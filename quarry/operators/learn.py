"""Supervised learning helpers on MLlib: estimator factories, ensembles, boosting, threshold sweeps,
baselines, ROC curves, cross-validation and per-class reports.

Data stay in DataFrames; only fitted model state (coefficients, trees, weights) comes back.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def classifier(kind: str, label: str = "label", features: str = "features", **params):
    """MLlib classifier by name: logistic, tree, forest, gbt, svm, bayes, mlp."""
    make = {"logistic": LogisticRegression, "tree": DecisionTreeClassifier, "forest": RandomForestClassifier,
            "gbt": GBTClassifier, "svm": LinearSVC, "bayes": NaiveBayes, "mlp": MultilayerPerceptronClassifier}[kind]
    return make(labelCol=label, featuresCol=features, **params)


def regressor(kind: str, label: str = "label", features: str = "features", alpha: float = 0.0,
              l1_ratio: float = 0.0, **params):
    """linear (ridge/lasso/elastic net through ``alpha`` and ``l1_ratio``), tree, forest or gbt."""
    if kind == "linear":
        return LinearRegression(labelCol=label, featuresCol=features, regParam=alpha, elasticNetParam=l1_ratio, **params)
    make = {"tree": DecisionTreeRegressor, "forest": RandomForestRegressor, "gbt": GBTRegressor}[kind]
    return make(labelCol=label, featuresCol=features, **params)


def simple_regression(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Least-squares line per group with slope, intercept and R squared (pure aggregates)."""
    g = df.groupBy(*keys) if keys else df.groupBy()
    return g.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                 F.regr_r2(y, x).alias("r2"), F.regr_count(y, x).alias("n"))


def coefficient_report(model, feature_names: Sequence[str], df: DataFrame | None = None) -> list[tuple]:
    """(feature, coefficient, mean) ranked by absolute coefficient; zero (lasso-dropped) features last."""
    coefs = list(model.coefficients)
    means = {}
    if df is not None:
        r = df.agg(*[F.avg(c).alias(c) for c in feature_names]).first()
        means = {c: r[c] for c in feature_names}
    rows = [(f, float(c), means.get(f)) for f, c in zip(feature_names, coefs)]
    return sorted(rows, key=lambda t: (-abs(t[1]), t[0]))


def random_fourier_features(df: DataFrame, features: str, dim: int, gamma: float, seed: int = 0,
                            out: str = "rff") -> DataFrame:
    """Random Fourier features approximating an RBF kernel exp(-gamma |x - y|^2); a linear model on
    them approximates the kernel model. The projection is a small literal matrix."""
    d = len(df.select(features).first()[features])
    rng = np.random.default_rng(seed)
    w = rng.normal(scale=math.sqrt(2 * gamma), size=(dim, d))
    b = rng.uniform(0, 2 * math.pi, size=dim)
    arr = vector_to_array(features)
    comps = [F.lit(math.sqrt(2.0 / dim)) * F.cos(
        F.aggregate(F.zip_with(F.array(*[F.lit(float(v)) for v in w[i]]), arr, lambda p, q: p * q),
                    F.lit(float(b[i])), lambda acc, v: acc + v)) for i in range(dim)]
    return df.withColumn(out, array_to_vector(F.array(*comps)))


def hard_vote(members: Column) -> Column:
    """The class that most of an array of predictions name, ties to the smallest."""
    return F.array_min(F.transform(members, lambda m: F.struct(
        (-F.size(F.filter(members, lambda other: other == m))).alias("votes"), m.alias("class"))))["class"]


def soft_vote(probabilities: Sequence[Column]) -> Column:
    """Index of the greatest sum of the members' class probabilities (arrays of one length), ties to the smallest."""
    total = probabilities[0]
    for p in probabilities[1:]:
        total = F.zip_with(total, p, lambda x, y: x + y)
    return F.array_position(total, F.array_max(total)).cast("int") - 1


def random_search(make: Callable[..., Estimator], space: dict[str, Sequence], df: DataFrame, key: str, tries: int = 6,
                  folds: int = 3, seed: int = 0, parallel: int = 4) -> tuple[dict, list[tuple]]:
    """The best of ``tries`` different parameter sets drawn from ``space``, by mean accuracy over hash-based folds.

    ``make`` builds an estimator from a set. Also returns a row (try, parameters, fold, accuracy) for every fit;
    the same seed draws the same sets and folds. Earlier sets win ties.
    """
    sizes = [len(v) for v in space.values()]
    drawn = random.Random(seed).sample(range(math.prod(sizes)), min(tries, math.prod(sizes)))
    sets = []
    for number in drawn:
        chosen = {}
        for name, values in space.items():
            number, at = divmod(number, len(values))
            chosen[name] = values[at]
        sets.append(chosen)
    data = df.withColumn("_fold", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(folds)).cast("int")).persist()
    judge = MulticlassClassificationEvaluator(metricName="accuracy")

    def fitted(job: tuple[int, int]) -> tuple:
        i, fold = job
        model = make(**sets[i]).fit(data.where(F.col("_fold") != fold))
        return i, str(sets[i]), fold, judge.evaluate(model.transform(data.where(F.col("_fold") == fold)))

    with ThreadPool(parallel) as pool:
        rows = pool.map(fitted, [(i, f) for i in range(len(sets)) for f in range(folds)])
    data.unpersist()
    best = max(range(len(sets)), key=lambda i: (sum(r[3] for r in rows if r[0] == i), -i))
    return sets[best], rows


def adaboost(df: DataFrame, label: str = "label", features: str = "features", rounds: int = 10, depth: int = 1,
             n_classes: int | None = None):
    """Multi-class boosting by row weights (SAMME): each round fits a weighted tree, up-weights its
    mistakes and checkpoints the weights. Returns [(tree, alpha)]."""
    k = n_classes or int(df.agg(F.max(label)).first()[0]) + 1
    n = df.count()
    data = cut_lineage(df.withColumn("w", F.lit(1.0 / n)))
    ensemble = []
    for _ in range(rounds):
        tree = DecisionTreeClassifier(labelCol=label, featuresCol=features, maxDepth=depth, weightCol="w").fit(data)
        pred = tree.transform(data).withColumn("miss", (F.col("prediction") != F.col(label)).cast("double"))
        err = pred.agg(F.sum(F.col("w") * F.col("miss")) / F.sum("w")).first()[0]
        if err is None or err >= 1 - 1.0 / k:
            break
        alpha = math.log((1 - err) / max(err, 1e-12)) + math.log(k - 1)
        ensemble.append((tree, alpha))
        if err == 0:
            break
        upd = pred.withColumn("w", F.col("w") * F.exp(F.lit(alpha) * F.col("miss")))
        # The weights summed to 1, and a share ``err`` of them has grown.
        total = 1 - err + err * math.exp(alpha)
        data = cut_lineage(upd.withColumn("w", F.col("w") / total).drop("prediction", "rawPrediction",
                                                                          "probability", "miss"))
    return ensemble


def adaboost_predict(ensemble: Sequence[tuple], df: DataFrame, n_classes: int, out: str = "boosted") -> DataFrame:
    """``df`` with the class that has the greatest weight of trees behind it, ties to the smallest."""
    names, scores = df.columns, F.array_repeat(F.lit(0.0), n_classes)
    df = df.withColumn("_scores", scores)
    for tree, alpha in ensemble:
        voted = F.transform("_scores", lambda s, c: s + F.when(c == F.col("prediction"), F.lit(alpha)).otherwise(0.0))
        df = tree.transform(df).select(*names, voted.alias("_scores"))
    return df.select(*names, (F.array_position("_scores", F.array_max("_scores")).cast("int") - 1).alias(out))


def threshold_sweep(df: DataFrame, score: str, label: str, lo: int, hi: int) -> DataFrame:
    """Accuracy of ``score >= t`` for each integer t in [lo, hi]; the smallest best t is flagged.
    Counts per integer ceiling of the score make it one small aggregate plus running sums."""
    per = df.groupBy(F.ceil(score).alias("c")).agg(F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
                                                   F.count(F.when(F.col(label) != 1, 1)).alias("neg"))
    n_neg = per.agg(F.sum("neg")).first()[0] or 0
    n = per.agg(F.sum(F.col("pos") + F.col("neg"))).first()[0] or 0
    grid = df.sparkSession.range(lo, hi + 1).withColumnRenamed("id", "t")
    j = grid.join(F.broadcast(per), per.c >= grid.t, "left").groupBy("t").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("pg"), F.coalesce(F.sum("neg"), F.lit(0)).alias("ng"))
    acc = j.select("t", ((F.col("pg") + F.lit(n_neg) - F.col("ng")) / F.lit(max(n, 1))).alias("accuracy"))
    w = Window.orderBy(F.desc("accuracy"), F.asc("t"))
    return acc.withColumn("is_best", F.row_number().over(w) == 1)


def baseline_classifier(df: DataFrame, key: str, classes: Sequence, seed: int = 0) -> DataFrame:
    """A uniform random label per row from a hash of its key: the floor any model must beat."""
    arr = F.array(*[F.lit(c) for c in classes])
    return df.withColumn("prediction", F.element_at(arr, (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(len(classes))) + 1).cast("int")))


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """ROC points over distinct scores (descending) with the trapezoid area as ``auc`` on every row."""
    per = df.groupBy(score).agg(F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
                                F.count(F.when(F.col(label) != 1, 1)).alias("neg"))
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    w = Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0)
    pts = per.select(score, (F.sum("pos").over(w) / F.lit(tot["P"] or 1)).alias("tpr"),
                     (F.sum("neg").over(w) / F.lit(tot["N"] or 1)).alias("fpr"))
    o = Window.orderBy(F.desc(score))
    area = pts.withColumn("_a", (F.col("fpr") - F.coalesce(F.lag("fpr").over(o), F.lit(0.0)))
                          * (F.col("tpr") + F.coalesce(F.lag("tpr").over(o), F.lit(0.0))) / 2)
    auc = area.agg(F.sum("_a")).first()[0]
    return pts.withColumn("auc", F.lit(auc))


def per_class_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class from grouped counts (0 on a zero denominator)."""
    tp = scored.groupBy(F.col(label).alias("cls")).agg(
        F.count(F.when(F.col(prediction) == F.col(label), 1)).alias("tp"), F.count(F.lit(1)).alias("support"))
    pc = scored.groupBy(F.col(prediction).alias("cls")).agg(F.count(F.lit(1)).alias("predicted"))
    j = tp.join(pc, "cls", "full").fillna(0)
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    return j.select("cls", p.alias("precision"), r.alias("recall"),
                    F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0).alias("f1"), "support")


def cross_validate(estimator, grid: dict | None, df: DataFrame, folds: int = 5, metric: str = "f1",
                   label: str = "label", parallelism: int = 4, seed: int = 1):
    """Grid search by k-fold cross-validation on MLlib; returns (best model, [(params, mean metric)])."""
    b = ParamGridBuilder()
    for param, values in (grid or {}).items():
        b = b.addGrid(getattr(estimator, param), list(values))
    maps = b.build()
    ev = MulticlassClassificationEvaluator(labelCol=label, metricName=metric)
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=maps, evaluator=ev, numFolds=folds,
                        parallelism=parallelism, seed=seed).fit(df)
    board = [({p.name: v for p, v in m.items()}, float(s)) for m, s in zip(maps, cv.avgMetrics)]
    return cv.bestModel, board


def one_vs_rest(base) -> OneVsRest:
    return OneVsRest(classifier=base)


def pipeline(*stages) -> Pipeline:
    return Pipeline(stages=list(stages))


def column_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
