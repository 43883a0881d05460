"""Exact quantiles, narrowed down over many passes, against a sort of all values."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import clean, frame, profile
from quarry.operators.quantile import exact_quantiles

PS = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    n = 4000
    pdf = pd.DataFrame({
        "group": rng.choice(["a", "b", None], n, p=[0.7, 0.2, 0.1]),
        "plain": rng.normal(size=n),
        "ties": rng.integers(0, 3, n).astype(float),
        # Outliers that leave all other values in one of the bins of equal width.
        "far": np.where(rng.random(n) < 0.01, rng.choice([-1e300, 1e300], n), rng.normal(size=n) * 1e-9),
        "empty": np.full(n, np.nan),
    })
    pdf.loc[rng.random(n) < 0.2, "plain"] = np.nan
    return pdf, spark.createDataFrame(pdf).repartition(5)


@pytest.mark.parametrize("held", [20, 500, 10_000])
def test_quantiles_equal_those_of_sorted_values(table, held):
    pdf, df = table
    cols = ["plain", "ties", "far", "empty"]
    got = {(r["group"], r["column_name"]): r for r in exact_quantiles(df, cols, PS, ["group"], held=held, bins=16).collect()}
    assert len(got) == 3 * len(cols)
    for group, part in pdf.groupby("group", dropna=False):
        for c in cols:
            r = got[None if pd.isna(group) else group, c]
            x = part[c].dropna().to_numpy()
            assert r["n"] == len(x)
            if len(x):
                np.testing.assert_allclose(r["q"], np.quantile(x, PS), rtol=1e-12, atol=1e-24)
            else:
                assert r["q"] is None or r["q"] == [None] * len(PS)


def test_profiles_use_the_same_quantiles(table, monkeypatch):
    pdf, df = table
    want = str(profile.describe(df, ["plain", "far"]).orderBy("column_name").collect())
    boxes = sorted(map(tuple, profile.box_stats(df, "plain", "group").collect()), key=str)
    middle = frame.quantiles(df, "plain", [0.3, 0.5], method="midpoint").first()
    # From here on 50 values at most are sorted at once.
    monkeypatch.setattr(exact_quantiles, "__defaults__", ((), None, 50, 16))
    assert str(profile.describe(df, ["plain", "far"]).orderBy("column_name").collect()) == want
    assert sorted(map(tuple, profile.box_stats(df, "plain", "group").collect()), key=str) == boxes
    x = pdf["plain"].dropna()
    assert tuple(middle) == pytest.approx([x.quantile(p, interpolation="midpoint") for p in (0.3, 0.5)])
    assert clean.column_quartiles(df, ["plain"])["plain"] == pytest.approx(tuple(x.quantile([0.25, 0.5, 0.75])))
    assert clean.column_medians(df, ["plain", "ties"]) == pytest.approx({"plain": x.median(), "ties": pdf["ties"].median()})


@pytest.mark.parametrize("keys", [(), ("k",)])
def test_far_values_become_the_median(spark, keys):
    rows = [("a" if i % 2 else None, float(i % 3)) for i in range(60)] + [("a", 500.0), (None, None)]
    got = clean.sigma_replace(spark.createDataFrame(rows, "k string, x double"), "x", keys)
    assert got.columns == ["k", "x"] and got.count() == len(rows)
    assert sorted(r["x"] for r in got.where("x IS NOT NULL").collect()) == sorted([x for _, x in rows[:60]] + [1.0])


def test_values_of_a_column_are_not_gathered_in_one_task(spark):
    df = spark.range(3000).select(F.col("id").cast("double").alias("x"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = exact_quantiles(df, ["x"], [0.5], held=50, bins=16)
        assert found.first()["q"] == [1499.5]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The values, exploded from the columns, must not be dealt out by their column alone.
    assert "Generate" in plan
    assert not re.search(r"hashpartitioning\(id#\d+, \d+\).*\n(?:.*(?:Project|Filter).*\n)*.*Generate", plan)
