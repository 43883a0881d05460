import numpy as np
import pandas as pd

from quarry.functions import arma, series
from quarry.plans import forecast


def test_adf_recovers_stationarity():
    rng = np.random.default_rng(1)
    noise = rng.normal(size=400)
    walk = np.cumsum(noise)
    ar = np.zeros(400)
    for t in range(1, 400):
        ar[t] = 0.3 * ar[t - 1] + noise[t]
    assert series.adf_test(ar, 10)["stationary"] is True
    assert series.adf_test(walk, 10)["stationary"] is False


def test_sarima_recovers_planted_ar():
    rng = np.random.default_rng(2)
    n = 600
    w = np.zeros(n)
    for t in range(1, n):
        w[t] = 0.6 * w[t - 1] + rng.normal()
    m = series.fit_sarima_cls(w, p=1, d=0, D=0)
    assert abs(m["phi"][0] - 0.6) < 0.08
    pts, lo, hi = series.forecast_sarima(m, 12)
    assert np.all(lo < pts) and np.all(pts < hi)
    assert np.all(np.diff(hi - lo) >= -1e-12)


def test_seasonal_integration_reproduces_pattern():
    season = np.tile(np.arange(12, dtype=float), 8)
    y = 100 + season + np.arange(96) * 0.5
    m = series.fit_sarima_cls(y, p=0, d=1, D=1)
    pts, _, _ = series.forecast_sarima(m, 12)
    expected = 100 + np.arange(12) + np.arange(96, 108) * 0.5
    assert np.allclose(pts, expected, atol=1e-6)


def test_a_missing_month_does_not_shift_the_season(spark):
    months = [(y * 100 + m, 100.0 + 50 * (m == 12)) for y in range(2015, 2022) for m in range(1, 13)]
    rows = [("l", "p", ym, v) for ym, v in months if ym not in (201705, 201903, 202002)]
    rt = spark.createDataFrame(rows, "lob string, product string, year_month int, total_revenue double")
    got = {r.year_month: r.forecast for r in forecast.compute_arima_forecast(rt).collect()}
    assert list(sorted(got))[0] == 202201 and max(got, key=got.get) == 202212
    assert np.isclose(got[202212], 150) and np.isclose(got[202206], 100)


def test_forecast_jobs_run(spark, sf001):
    adf = forecast.adf_test(spark, sf001).collect()
    assert len(adf) >= 1 and all(r["adf_stat"] is not None for r in adf)
    ar = forecast.arima_forecast(spark, sf001).collect()
    assert len(ar) == 12 * len(adf)
    cv = forecast.rolling_origin_cv(spark, sf001).collect()
    assert len(cv) == len(forecast.GRID) * len(adf)
    lf = forecast.lag_forecast(spark, sf001).toPandas()
    assert len(lf) == 12 * len(adf) and lf["prediction"].notna().all()
    sf = forecast.scenario_forecast(spark, sf001).toPandas()
    base = sf[sf.scenario == "base"]
    assert np.allclose(base.prediction, base.base_prediction)
    rs = forecast.scenario_reshape(spark, sf001).toPandas()
    assert set(rs[rs.scenario_name == "base"].scenario) == {"Base Prediction"}


def test_target_changes_reach_their_targets(spark):
    rows = [("p", 202300 + m if m <= 12 else 202400 + m - 12, 0.8, 100.0 if m <= 12 else 150.0, 40.0) for m in range(1, 25)]
    rt = spark.createDataFrame(rows, "product string, year_month int, renewal_rate double, new_business_revenue double, cancellation_revenue double")
    got = {r.scenario: r for r in forecast.compute_scenario_from_targets(rt).collect()}
    assert np.isclose(0.8 * (1 + got["renewals at 90 percent"].renewal_rate / 100), 0.9)
    growth = got["new business up 10 percent"]
    assert np.isclose(150 * (1 + growth.new_business_revenue / 100), 1.1 * 100) and growth.renewal_rate == 0


def test_likelihood_equals_the_normal_density():
    w, ar, ma = np.random.default_rng(3).normal(size=30), np.array([0.5, -0.2]), np.array([0.4])
    errors, variances, _ = arma._filter(w, ar, ma)
    weights = [1.0, ar[0] + ma[0]]
    while len(weights) < 400:
        weights.append(ar[0] * weights[-1] + ar[1] * weights[-2])
    weights = np.array(weights)
    lags = np.array([weights[:400 - k] @ weights[k:] for k in range(30)])
    covariance = lags[np.abs(np.subtract.outer(np.arange(30), np.arange(30)))]
    assert np.isclose(np.log(variances).sum(), np.linalg.slogdet(covariance)[1])
    assert np.isclose((errors ** 2 / variances).sum(), w @ np.linalg.solve(covariance, w))


def test_seasonal_arima_recovers_planted_terms():
    noise = np.random.default_rng(4).normal(size=1500)
    w = np.zeros(1500)
    for t in range(13, 1500):
        w[t] = 0.6 * w[t - 1] + noise[t] - 0.3 * noise[t - 1] - 0.5 * noise[t - 12] + 0.15 * noise[t - 13]
    y = np.cumsum(w)
    for t in range(12, 1500):
        y[t] += y[t - 12]
    m = arma.fit(y)
    assert np.allclose([m.ar[0], m.ma[0], m.ma[11]], [0.6, -0.3, -0.5], atol=0.12) and abs(m.variance - 1) < 0.1
    points, low, high = arma.forecast(m, 24)
    assert np.all(low < points) and np.all(np.diff(high - low) > 0)
    assert np.isclose(high[0] - points[0], 1.96 * np.sqrt(m.variance), rtol=1e-4)


def test_seasonal_arima_of_an_exact_pattern_and_of_short_series():
    y = 100 + np.arange(96) * 0.5 + np.tile(np.arange(12.0), 8)
    points, low, high = arma.forecast(arma.fit(y), 12)
    assert np.allclose(points, 100 + np.arange(96, 108) * 0.5 + np.arange(12)) and np.allclose(low, high)
    assert arma.fit(y[:15]) is None and arma.fit(np.zeros(0)) is None
