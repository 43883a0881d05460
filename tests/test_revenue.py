import numpy as np
import pytest
from conftest import assert_same, duck

from quarry.plans import revenue

CASES = [
    (revenue.revenue_table, revenue.REVENUE_TABLE_SQL),
    (revenue.holdout_by_time, revenue.HOLDOUT_BY_TIME_SQL),
    (revenue.revenue_metrics, revenue.REVENUE_METRICS_SQL),
    (revenue.seasonal_decompose, revenue.SEASONAL_DECOMPOSE_SQL),
    (revenue.ccf, revenue.CCF_SQL),
    (revenue.trend_forecast, revenue.TREND_FORECAST_SQL),
    (revenue.trend_forecast_accuracy, revenue.TREND_FORECAST_ACCURACY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base, sql))


def test_acf_and_pacf(spark, sf001):
    got = revenue.acf_pacf(spark, sf001)
    assert_same(got.select("product", "lag", "acf", "band"), duck(sf001, revenue.ACF_SQL))
    # PACF against solving the Yule-Walker equations directly
    for prod in [r["product"] for r in got.select("product").distinct().collect()]:
        rows = sorted((r["lag"], r["acf"], r["pacf"]) for r in got.where(f"product = '{prod}'").collect())
        acf = np.array([a for _, a, _ in rows])
        for k in (1, 2, 5, 12):
            R = np.array([[acf[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(R, acf[1:k + 1])
            assert abs(phi[-1] - rows[k][2]) < 1e-8
