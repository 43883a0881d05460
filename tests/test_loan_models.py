from pyspark.sql import functions as F

from quarry.plans import loan_models


def test_default_model_metrics(spark, sf001):
    out = {(r.split, r.metric): r.value for r in loan_models.loan_default_model(spark, sf001).collect()}
    for s in ("train", "test"):
        for m in ("accuracy", "precision", "recall", "f1"):
            assert 0 <= out[(s, m)] <= 1
    from quarry.plans.loans import loans_once
    test_n = out[("test", "rows")]
    assert out[("train", "rows")] + test_n == loans_once(spark, sf001).count()


def test_preparation_fitted_on_train_only(spark, sf001):
    train, test = loan_models.prepared_split(spark, sf001)
    for c in ("DEBTINC", "MORTDUE"):
        assert test.where(F.col(c).isNull()).count() == 0
        assert train.where(F.col(c).isNull()).count() == 0


def test_tree_rules_cover_training_rows(spark, sf001):
    rules = loan_models.loan_tree_rules(spark, sf001).collect()
    train, _ = loan_models.prepared_split(spark, sf001)
    assert abs(sum(r.support for r in rules) - train.count()) < 1e-6
    assert all(0 <= r.probability <= 1 for r in rules)


def test_leaderboard_and_importance(spark, sf001):
    lb = loan_models.loan_model_leaderboard(spark, sf001).collect()
    assert sorted(r["rank"] for r in lb) == list(range(1, 6))
    assert all(0 <= r.mean_f1 <= 1 for r in lb)
    imp = loan_models.loan_permutation_importance(spark, sf001).collect()
    assert len(imp) == len(loan_models.FEATURES) + len(loan_models.FLAGGED) + 2


def test_a_shuffled_input_takes_the_values_of_other_rows(spark):
    """Rows made up for this test."""
    rows = spark.createDataFrame([(i, float(i), f"t{i}") for i in range(40)], "loan_id long, a double, b string")
    got = loan_models.shuffled_inputs(rows, ["a", "b"], 3, 9, 50_000).toPandas()
    assert len(got) == 2 * 3 * 40
    for (fi, _), part in got.groupby(["fi", "rep"]):
        a, b = [float(i) for i in part.loan_id], [f"t{i}" for i in part.loan_id]
        assert (part.b if fi == 0 else part.a).tolist() == (b if fi == 0 else a)
        moved = (part.a if fi == 0 else part.b).tolist()
        assert moved != (a if fi == 0 else b) and sorted(moved) == sorted(a if fi == 0 else b)


def test_few_copies_of_the_rows_are_shuffled(spark):
    """Copies for the inputs are made after the last exchange of rows."""
    rows = spark.range(40).selectExpr("id AS loan_id", "CAST(id AS double) AS a", "CAST(id AS string) AS b")
    plan = loan_models.shuffled_inputs(rows, ["a", "b"], 3, 9, 50_000)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    copies = next(i for i, line in enumerate(plan) if "explode" in line.lower() and "fi#" in line)
    assert copies < next(i for i, line in enumerate(plan) if "Join" in line)
