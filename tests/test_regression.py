"""Regression from covariances against a least-squares fit of the rows, and sentence cutting against a scan by character."""

import re

import numpy as np
import pytest

from quarry.functions.text import ABBREVIATIONS, sentences
from quarry.operators.regression import Moments, drop_terms, stepwise_regression


@pytest.fixture(scope="module")
def planted(spark):
    """y depends on a and c; d nearly equals a + c, e is constant and f is noise."""
    rng = np.random.default_rng(4)
    a, b, c, f = rng.normal(size=(4, 400))
    x = np.stack([a, b * 1e6, c + 50, a + c + rng.normal(size=400) * 0.01, np.full(400, 0.1), f], 1)
    y = 3 + 2 * a - c + rng.normal(size=400) * 0.5
    rows = [(*map(float, r), float(v)) for r, v in zip(x, y)] + [(None, *[1.0] * 6)]
    return x, y, spark.createDataFrame(rows, "a double, b double, c double, d double, e double, f double, y double")


def test_model_equals_least_squares(planted):
    x, y, df = planted
    moments = Moments(df, list("abcdef"), "y")
    fit = moments.fit(["a", "b", "c"])
    design = np.column_stack((np.ones(len(y)), x[:, :3]))
    beta, rss, *_ = np.linalg.lstsq(design, y, rcond=None)
    error = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss[0] / (len(y) - 4))
    np.testing.assert_allclose(fit.coefficient, beta, rtol=1e-6)
    np.testing.assert_allclose(fit.std_error, error, rtol=1e-6)
    assert fit.adjusted_r2 == pytest.approx(1 - rss[0] / (len(y) - 4) / y.var(ddof=1))
    others = np.column_stack((np.ones(len(y)), x[:, 1:3]))
    left = ((x[:, 0] - others @ np.linalg.lstsq(others, x[:, 0], rcond=None)[0]) ** 2).sum() / ((x[:, 0] - x[:, 0].mean()) ** 2).sum()
    assert fit.vif[0] == pytest.approx(1 / left)


def test_selection_finds_the_planted_terms(planted):
    _, _, df = planted
    moments = Moments(df, list("abcdef"), "y")
    assert "e" in moments.constant and max(moments.vif(list("acd"))) > 1000
    kept = drop_terms(moments, list("abcdef"))
    assert len(kept.terms) == 2 and set(kept.terms) < set("acd") and max(kept.p) < 0.001
    assert stepwise_regression(df, list("abcef"), "y", "p_value")[-1]["features"] in (["a", "c"], ["c", "a"])
    assert [s["action"] for s in stepwise_regression(df, list("abcdef"), "y", "vif")] == ["remove"]
    assert drop_terms(Moments(df.selectExpr("a", "a * 2 AS b", "y"), ["a", "b"], "y"), ["a", "b"]).terms == ["a"]


def test_sentences(spark):
    texts = ["One. Two! “Three?” Four… five", "Dr. No met Mrs. X (e.g. at 3.5 p.m.). So what?!   Yes", "He saw Mr.", "no end", " . .. ", "", None, "a.b. c Xmr. d mr... e", "(Well.) \n Then.'x. y"]

    def by_scan(text: str) -> list[str]:
        out, start = [], 0
        for m in re.finditer("[.!?…]+[\"'”’»)\\]]*", text):
            run = re.match("[.!?…]+", m[0])[0]
            before = re.search(r"[^\W\d_.]*(?:\.*[^\W\d_]*)*$", text[:m.start()])[0].lower()
            if m.end() < len(text) and not text[m.end()].isspace() or run == "." and before in ABBREVIATIONS and m.end() < len(text):
                continue
            out.append(text[start:m.end()])
            start = m.end()
        return [s.strip() for s in [*out, text[start:]] if s.strip()]

    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", sentences("text").alias("s")).collect()
    assert {r["text"]: r["s"] for r in rows} == {t: None if t is None else by_scan(t) for t in texts}
    # Very long texts without a sentence end, and with many.
    long = spark.createDataFrame([("1." * 200_000,), ("." * 500_000,), ("a. " * 100_000,)], "text string")
    assert [len(r[0]) for r in long.select(sentences("text")).collect()] == [1, 1, 100_000]
