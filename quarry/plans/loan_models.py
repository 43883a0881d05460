"""Loan default models on MLlib: a tuned forest, a cross-validated leaderboard, permutation importance,
readable tree rules and recursive feature elimination.

Preparation (quartile fences, medians, modes, category codes) is always fitted on the training rows
only and then applied to every split.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.rank import global_rank
from quarry.operators.models import f1_of, split_metrics
from quarry.plans.loans import CATEGORICAL, FEATURES, FLAGGED, apply_preparation, fit_preparation, loans_once, \
    stratified_split
from quarry.session import cut_lineage, fresh_path

CODED = [c + "_code" for c in CATEGORICAL]
MODEL_FEATURES = FEATURES + [c + "_missing_values_flag" for c in FLAGGED] + CODED


def encoder() -> list:
    return [StringIndexer(inputCol=c, outputCol=c + "_code", handleInvalid="keep", stringOrderType="alphabetAsc")
            for c in CATEGORICAL]


def assembler(features=None) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features or MODEL_FEATURES), outputCol="features")


def prepared_split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) with preparation fitted on the train rows; label column ``label``."""
    lo = loans_once(spark, base)
    split = stratified_split(lo, "loan_id", "BAD")
    train_raw = split.where(F.col("split") == "train")
    stats = fit_preparation(train_raw)
    both = apply_preparation(split.drop("split"), stats).join(split.select("loan_id", "split"), "loan_id")
    both = both.withColumn("label", F.col("BAD").cast("double"))
    both = cut_lineage(both)
    return both.where(F.col("split") == "train"), both.where(F.col("split") == "test")


def forest_search(seed: int = 42) -> CrossValidator:
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", seed=seed)
    pipe = Pipeline(stages=[*encoder(), assembler(), rf])
    grid = (ParamGridBuilder().addGrid(rf.numTrees, [50, 100]).addGrid(rf.maxDepth, [6, 10]).build())
    ev = MulticlassClassificationEvaluator(labelCol="label", metricName="f1")
    return CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=ev, numFolds=3, seed=seed, parallelism=4)


def train_default_model(spark: SparkSession, base: str):
    train, test = prepared_split(spark, base)
    model = forest_search().fit(train).bestModel
    return model, train, test


def loan_default_model(spark: SparkSession, base: str) -> DataFrame:
    """Tuned random forest on the train split; accuracy, precision, recall, F1 and rows per split.

    The fitted model and the per-loan test predictions are written beside each other."""
    model, train, test = train_default_model(spark, base)
    out_dir = fresh_path(spark, "loan_default_model")
    model.write().overwrite().save(f"{out_dir}/model")
    scored = model.transform(train.unionByName(test))
    scored.where(F.col("split") == "test").select("loan_id", "BAD", "prediction") \
        .write.mode("overwrite").parquet(f"{out_dir}/test_predictions")
    return split_metrics(scored, "split", "label", "prediction", 1.0)


# --- leaderboard -----------------------------------------------------------------------------------

def leaderboard_models(seed: int = 42) -> dict:
    return {
        "logistic_regression": LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01,
                                                  elasticNetParam=0.0, maxIter=100),
        "decision_tree": DecisionTreeClassifier(labelCol="label", featuresCol="features", impurity="gini",
                                                maxDepth=6, seed=seed),
        "random_forest": RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=50, seed=seed),
        "linear_svm": LinearSVC(labelCol="label", featuresCol="features", regParam=0.01, maxIter=100),
        "naive_bayes": NaiveBayes(labelCol="label", featuresCol="features", modelType="gaussian"),
    }


def fold_ids(df: DataFrame, folds: int, seed: int = 3) -> DataFrame:
    """Folds 0..folds-1 that each hold the same number of every class, give or take one row.

    Loans are numbered class by class in the order of a hash of their id and dealt out in turn, so the folds
    do not depend on the cluster layout.
    """
    ranked = global_rank(df.select("loan_id", "BAD"), [F.col("BAD"), F.xxhash64("loan_id", F.lit(seed)), F.col("loan_id")])
    return df.join(ranked.select("loan_id", (F.col("rank") % folds).cast("int").alias("fold")), "loan_id")


def loan_model_leaderboard(spark: SparkSession, base: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated F1 of five classifiers on the train split; mean, sample sd and rank."""
    lo = loans_once(spark, base)
    train = stratified_split(lo, "loan_id", "BAD").where(F.col("split") == "train").drop("split")
    data = cut_lineage(fold_ids(train, folds))
    scores: dict[str, list[float]] = {m: [] for m in leaderboard_models()}
    for f in range(folds):
        fit_part = data.where(F.col("fold") != f)
        held = data.where(F.col("fold") == f)
        stats = fit_preparation(fit_part)
        prep = Pipeline(stages=[*encoder(), assembler()])
        a = apply_preparation(fit_part, stats).withColumn("label", F.col("BAD").cast("double"))
        b = apply_preparation(held, stats).withColumn("label", F.col("BAD").cast("double"))
        pm = prep.fit(a)
        a_v, b_v = cut_lineage(pm.transform(a)), cut_lineage(pm.transform(b))

        def fit_score(item):
            name, est = item
            return name, f1_of(est.fit(a_v).transform(b_v), "label", "prediction", 1.0)

        # the five fits of a fold are independent Spark jobs; submit them together
        with ThreadPoolExecutor(max_workers=5) as pool:
            for name, score in pool.map(fit_score, leaderboard_models().items()):
                scores[name].append(score)
    rows = []
    for name, vals in scores.items():
        mean = sum(vals) / len(vals)
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) if len(vals) > 1 else None
        rows.append((name, mean, sd))
    out = spark.createDataFrame(rows, "model string, mean_f1 double, sd_f1 double")
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_f1"), F.asc("model"))).cast("int"))


# --- permutation importance ------------------------------------------------------------------------

def shuffled_inputs(test: DataFrame, inputs: list[str], repeats: int, seed: int, bucket_rows: int) -> DataFrame:
    """Every test row once per input (``fi``) and repeat (``rep``), with that input's value taken from another row.

    Rows change partners inside hash buckets of about ``bucket_rows`` rows: the row at a position in id order is paired
    with the one at the same position in seeded hash order. A repeat pairs each row once for all inputs, so only
    ``repeats`` copies of the rows are shuffled.
    """
    buckets = max(1, test.count() // bucket_rows)
    rows = test.withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn("bucket", F.pmod(F.xxhash64("loan_id"), F.lit(buckets)))
    part = Window.partitionBy("rep", "bucket")
    placed = rows.withColumn("pos", F.row_number().over(part.orderBy("loan_id")))
    partners = rows.select("rep", "bucket", F.row_number().over(part.orderBy(F.xxhash64("loan_id", "rep", F.lit(seed)), "loan_id")).alias("pos"),
                           F.struct(*inputs).alias("other"))
    paired = placed.join(partners, ["rep", "bucket", "pos"]).withColumn("fi", F.explode(F.sequence(F.lit(0), F.lit(len(inputs) - 1))))
    return paired.withColumns({c: F.when(F.col("fi") == i, F.col("other")[c]).otherwise(F.col(c)) for i, c in enumerate(inputs)}).drop("other")


def loan_permutation_importance(spark: SparkSession, base: str, repeats: int = 5, seed: int = 9,
                                bucket_rows: int = 50_000) -> DataFrame:
    """F1 drop on the test split when one input feature is shuffled, 5 repeats per feature, all scored in one pass."""
    model, _, test = train_default_model(spark, base)
    inputs = FEATURES + [c + "_missing_values_flag" for c in FLAGGED] + CATEGORICAL
    base_f1 = f1_of(model.transform(test), "label", "prediction", 1.0)
    y = shuffled_inputs(test, inputs, repeats, seed, bucket_rows)
    scored = model.transform(y)
    lab = F.col("label") == 1.0
    pred = F.col("prediction") == 1.0
    per = scored.groupBy("fi", "rep").agg(
        F.count(F.when(pred & lab, 1)).alias("tp"), F.count(F.when(pred & ~lab, 1)).alias("fp"),
        F.count(F.when(~pred & lab, 1)).alias("fn"))
    p = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    r = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
    names = F.array(*[F.lit(c) for c in inputs])
    return (per.withColumn("f1", f1).groupBy("fi")
            .agg(F.avg("f1").alias("mf"), F.stddev_samp("f1").alias("sd"))
            .select(F.element_at(names, F.col("fi") + 1).alias("feature"),
                    (F.lit(base_f1) - F.col("mf")).alias("mean_drop"), F.col("sd").alias("sd_drop")))


# --- tree rules ------------------------------------------------------------------------------------

def _tree_rules(java_node, names: list[str], labels_of: dict, path: list[str], out: list, counter: list):
    kind = java_node.getClass().getSimpleName()
    if kind == "LeafNode" or not hasattr(java_node, "leftChild"):
        stats = list(java_node.impurityStats().stats())
        total = sum(stats)
        pred = int(java_node.prediction())
        prob = stats[pred] / total if total else 0.0
        out.append((counter[0], " AND ".join(path) if path else "(all)", pred, float(prob), float(total)))
        counter[0] += 1
        return
    split = java_node.split()
    f = names[split.featureIndex()]
    if split.getClass().getSimpleName() == "ContinuousSplit":
        t = split.threshold()
        left, right = f"{f} <= {t:.6g}", f"{f} > {t:.6g}"
    else:
        cats = sorted(float(c) for c in split.leftCategories())
        shown = [labels_of.get(f, {}).get(int(c), str(c)) for c in cats]
        left, right = f"{f} in ({', '.join(map(str, shown))})", f"{f} not in ({', '.join(map(str, shown))})"
    _tree_rules(java_node.leftChild(), names, labels_of, path + [left], out, counter)
    _tree_rules(java_node.rightChild(), names, labels_of, path + [right], out, counter)


def loan_tree_rules(spark: SparkSession, base: str, depth: int = 4) -> DataFrame:
    """One readable rule per leaf of a Gini decision tree fitted on the train split: class, probability
    and support (training loans reaching the leaf)."""
    train, _ = prepared_split(spark, base)
    pipe = Pipeline(stages=[*encoder(), assembler(),
                            DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=depth, seed=1)])
    pm = pipe.fit(train)
    labels_of = {}
    for st in pm.stages[:len(CATEGORICAL)]:
        labels_of[st.getOutputCol()] = dict(enumerate(st.labels))
    tree = pm.stages[-1]
    rows: list = []
    _tree_rules(tree._java_obj.rootNode(), MODEL_FEATURES, labels_of, [], rows, [0])
    return spark.createDataFrame(rows, "leaf int, rule string, predicted_class int, probability double, support double")


# --- recursive feature elimination -----------------------------------------------------------------

def loan_feature_elimination(spark: SparkSession, base: str, min_features: int = 4, folds: int = 3) -> DataFrame:
    """Drop the least important feature (forest impurity importance) one at a time, scoring each feature
    set by cross-validated F1 on the train split, down to ``min_features``."""
    train, _ = prepared_split(spark, base)
    enc = Pipeline(stages=encoder()).fit(train)
    data = cut_lineage(fold_ids(enc.transform(train), folds))
    current = FEATURES + CODED
    rows = []
    step = 0
    while True:
        f1s = []
        imp = [0.0] * len(current)
        for f in range(folds):
            va = assembler(current)
            a = va.transform(data.where(F.col("fold") != f))
            b = va.transform(data.where(F.col("fold") == f))
            m = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=6,
                                       seed=11).fit(a)
            f1s.append(f1_of(m.transform(b), "label", "prediction", 1.0))
            imp = [x + float(y) for x, y in zip(imp, m.featureImportances.toArray())]
        cv = sum(f1s) / len(f1s)
        drop = None
        if len(current) > min_features:
            drop = min(range(len(current)), key=lambda i: (imp[i], current[i]))
        rows.append((step, len(current), list(current), cv, current[drop] if drop is not None else None))
        if drop is None:
            break
        current = [c for i, c in enumerate(current) if i != drop]
        step += 1
    return spark.createDataFrame(rows, "step int, n_features int, features array<string>, cv_f1 double, "
                                       "dropped string")
