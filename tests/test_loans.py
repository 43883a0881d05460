import math

import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from quarry.plans import loans

CASES = [
    (loans.loan_null_profile, loans.LOAN_NULL_PROFILE_SQL),
    (loans.loan_describe, loans.LOAN_DESCRIBE_SQL),
    (loans.loan_category_counts, loans.LOAN_CATEGORY_COUNTS_SQL),
    (loans.loan_crosstab, loans.LOAN_CROSSTAB_SQL),
    (loans.loan_corr, loans.LOAN_CORR_SQL),
    (loans.loan_box_stats, loans.LOAN_BOX_STATS_SQL),
    (loans.loan_histogram, loans.LOAN_HISTOGRAM_SQL),
    (loans.loan_density, loans.LOAN_DENSITY_SQL),
    (loans.loan_score_auc, loans.LOAN_SCORE_AUC_SQL),
    (loans.loan_rule_metrics, loans.LOAN_RULE_METRICS_SQL),
    (loans.loan_threshold_sweep, loans.LOAN_THRESHOLD_SWEEP_SQL),
    (loans.loan_encode, loans.LOAN_ENCODE_SQL),
    (loans.loan_prepare, loans.LOAN_PREPARE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base, sql))


def test_target_corr_p_values(spark, sf001):
    rows = {r["feature"]: r for r in loans.loan_target_corr(spark, sf001).collect()}
    ref = duck(sf001, f"WITH {loans.LOANS_ONCE_SQL} SELECT corr(DEBTINC, BAD) AS r, "
                      "count(DEBTINC) AS n FROM lo")
    r = rows["DEBTINC"]
    assert math.isclose(r["r"], ref["r"][0], rel_tol=1e-9)
    assert r["n"] == ref["n"][0]
    assert 0 <= r["p"] <= 1


def test_t_distribution_tail():
    from quarry.functions.stats import t_two_sided_p
    # two-sided 5% critical values of Student t
    assert abs(t_two_sided_p(2.228, 10) - 0.05) < 1e-3
    assert abs(t_two_sided_p(1.960, 1e6) - 0.05) < 1e-3
    assert abs(t_two_sided_p(12.706, 1) - 0.05) < 1e-3


def test_iqr_filter_sequential(spark, sf001):
    got = loans.loan_iqr_filter(spark, sf001)
    import pandas as pd
    pdf = duck(sf001, f"WITH {loans.LOANS_ONCE_SQL} SELECT * FROM lo")
    for c in loans.FEATURES:
        s = pdf[c].dropna()
        q1, q3 = s.quantile(0.25), s.quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        pdf = pdf[pdf[c].isna() | ((pdf[c] >= lo) & (pdf[c] <= hi))]
    assert sorted(r["loan_id"] for r in got.select("loan_id").collect()) == sorted(pdf["loan_id"].tolist())
    assert isinstance(pdf, pd.DataFrame)


def test_split_exact_and_layout_free(spark, sf001):
    a = loans.loan_split(spark, sf001)
    counts = {(r["BAD"], r["split"]): r["c"] for r in a.groupBy("BAD", "split").agg(F.count("*").alias("c")).collect()}
    for bad in (0, 1):
        n = counts.get((bad, "test"), 0) + counts.get((bad, "train"), 0)
        assert counts.get((bad, "test"), 0) == math.floor(0.3 * n + 0.5)
    lo = loans.loans_once(spark, sf001).repartition(7)
    b = loans.stratified_split(lo, "loan_id", "BAD").select("loan_id", "split")
    assert sorted(map(tuple, a.select("loan_id", "split").collect())) == sorted(map(tuple, b.collect()))


def test_pca_ratios(spark, sf001):
    rows = loans.loan_pca(spark, sf001).collect()
    assert abs(sum(r["explained_variance_ratio"] for r in rows) - 1) < 1e-9
    ratios = [r["explained_variance_ratio"] for r in rows]
    assert ratios == sorted(ratios, reverse=True)


def test_scale_ranges(spark, sf001):
    df = loans.loan_scale(spark, sf001)
    agg = df.groupBy("feature").agg(F.min("minmax").alias("a"), F.max("minmax").alias("b"),
                                    F.avg("z").alias("mz")).collect()
    for r in agg:
        if r["a"] is not None:
            assert abs(r["a"]) < 1e-12 and abs(r["b"] - 1) < 1e-12
            assert abs(r["mz"]) < 1e-9


def test_normality_runs(spark, sf001):
    rows = loans.loan_normality(spark, sf001).collect()
    assert len(rows) == len(loans.FEATURES)
    for r in rows:
        assert len(r["qq_points"]) == 99


def test_split_band_narrowing_gives_same_cut(spark, sf001, monkeypatch):
    lo = loans.loans_once(spark, sf001)
    wide = sorted(map(tuple, loans.stratified_split(lo, "loan_id", "BAD").select("loan_id", "split").collect()))
    monkeypatch.setattr(loans, "BAND_ROWS", 3)
    narrow = sorted(map(tuple, loans.stratified_split(lo, "loan_id", "BAD").select("loan_id", "split").collect()))
    assert wide == narrow


def test_approximate_quartiles_are_close(spark, sf001):
    from quarry.operators import clean, profile
    lo = loans.loans_once(spark, sf001)
    exact = clean.column_quartiles(lo, ["LOAN"])["LOAN"]
    approx = clean.column_quartiles(lo, ["LOAN"], approx=True)["LOAN"]
    spread = exact[2] - exact[0]
    assert all(abs(a - e) <= 0.05 * spread for a, e in zip(approx, exact))
    rows = profile.describe(lo, ["LOAN"], approx=True).first()
    assert rows["count"] == lo.where("LOAN IS NOT NULL").count()
