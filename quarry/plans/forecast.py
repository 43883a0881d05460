"""Forecasting jobs over the wide revenue table: stationarity tests, seasonal ARIMA forecasts,
rolling-origin validation, the lasso lead-target model and what-if scenarios.

Series kernels run per product with ``applyInPandas`` (a product's monthly history is a few hundred
rows at most); models over many products are fitted with MLlib.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import LinearRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import arma, series
from quarry.plans.revenue import MEASURE_COLS, compute_holdout, revenue_rows
from quarry.session import fresh_path
from quarry.sources.tables import load

SCENARIO_COLS = ["new_business_revenue", "cancellation_revenue", "renewal_rate", "rate_commission_percentage",
                 "rate_commission"]
MAX_SCENARIOS = 10_000


def _series(rt: DataFrame) -> DataFrame:
    return rt.select("lob", "product", "year_month", F.col("total_revenue").alias("y"))


# --- stationarity ----------------------------------------------------------------------------------

ADF_SCHEMA = ("product string, n int, used_lag int, adf_stat double, crit_1pct double, crit_5pct double, "
              "crit_10pct double, stationary boolean")


def compute_adf(rt: DataFrame, maxlag: int = 20) -> DataFrame:
    def per_product(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("year_month")
        res = series.adf_test(pdf["y"].to_numpy(dtype=float), maxlag)
        return pd.DataFrame([{"product": pdf["product"].iloc[0], **res}])

    return _series(rt).groupBy("product").applyInPandas(per_product, ADF_SCHEMA)


def adf_test(spark: SparkSession, base: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic per product revenue series, lag by AIC up to 20, cutoff 1%."""
    return compute_adf(revenue_rows(spark, base))


# --- seasonal ARIMA --------------------------------------------------------------------------------

def _add_months(ym: int, k: int) -> int:
    y, m = divmod(ym, 100)
    idx = y * 12 + (m - 1) + k
    return (idx // 12) * 100 + idx % 12 + 1


def _monthly(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """A product's revenue on every month from its first to its last, so that a season is always 12 steps.

    Returns the values, with missing months interpolated, which of them were observed, and the last month.
    """
    y = pdf.dropna(subset="y").set_index("year_month")["y"].sort_index().astype(float)
    months = (y.index // 100) * 12 + y.index % 100 - 1
    if not len(months):
        return np.zeros(0), np.zeros(0, bool), 0
    calendar = np.arange(months[0], months[-1] + 1)
    return np.interp(calendar, months, y), np.isin(calendar, months), int(y.index[-1])


def compute_arima_forecast(rt: DataFrame, steps: int = 12, order: tuple = (1, 1, 1), seasonal: tuple = (0, 1, 1)) -> DataFrame:
    """Forecasts with 95% bounds for the ``steps`` months after each product's last one; too short a series gets none."""
    def per_product(pdf: pd.DataFrame) -> pd.DataFrame:
        y, _, last = _monthly(pdf)
        model = arma.fit(y, order, seasonal)
        if model is None:
            return pd.DataFrame(columns=["product", "year_month", "forecast", "lower", "upper"])
        pts, lo, hi = arma.forecast(model, steps)
        return pd.DataFrame({"product": pdf["product"].iloc[0], "year_month": [_add_months(last, k + 1) for k in range(steps)],
                             "forecast": pts, "lower": lo, "upper": hi})

    return _series(rt).groupBy("product").applyInPandas(
        per_product, "product string, year_month int, forecast double, lower double, upper double")


def arima_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal ARIMA(1,1,1)(0,1,1)12 forecast by maximum likelihood with a 95% interval, one model per product."""
    return compute_arima_forecast(revenue_rows(spark, base))


# --- rolling-origin validation ---------------------------------------------------------------------

GRID = [(p, d, D) for p in (0, 1, 2) for d in (0, 1) for D in (0, 1)]


def compute_rolling_origin_cv(rt: DataFrame, horizon: int = 12, folds: int = 3, grid=GRID) -> DataFrame:
    """Train on the first k months, test on the next 12, for the last ``folds`` cuts; mean MAPE and AIC.

    Months without revenue are filled for training and left out of the error.
    """
    def per_product(pdf: pd.DataFrame) -> pd.DataFrame:
        y, observed, _ = _monthly(pdf)
        n = len(y)
        out = []
        for p, d, D in grid:
            mapes, aics = [], []
            for f in range(folds, 0, -1):
                k = n - f * horizon
                if k < 24 + p + 3:
                    continue
                model = series.fit_sarima_cls(y[:k], p=p, d=d, D=D)
                if model is None:
                    continue
                pts, _, _ = series.forecast_sarima(model, horizon)
                actual = y[k:k + horizon]
                nz = (actual != 0) & observed[k:k + horizon]
                if nz.any():
                    mapes.append(float(np.mean(np.abs(actual[nz] - pts[nz]) / np.abs(actual[nz])) * 100))
                aics.append(model["aic"])
            out.append({"product": pdf["product"].iloc[0], "p": p, "d": d, "seasonal_d": D, "folds": len(mapes),
                        "mean_mape": float(np.mean(mapes)) if mapes else None,
                        "mean_aic": float(np.mean(aics)) if aics else None})
        return pd.DataFrame(out)

    return _series(rt).groupBy("product").applyInPandas(
        per_product, "product string, p int, d int, seasonal_d int, folds int, mean_mape double, mean_aic double")


def rolling_origin_cv(spark: SparkSession, base: str) -> DataFrame:
    """Per product and grid point (AR order, difference, seasonal difference): mean MAPE and AIC over folds."""
    return compute_rolling_origin_cv(revenue_rows(spark, base))


# --- lasso on lead targets -------------------------------------------------------------------------

def fit_lob_models(rt: DataFrame, alpha: float = 0.01, target: str = "total_revenue_12") -> dict:
    """One lasso per business line on the train split of horizon 12; returns bounded model state per lob:
    training means (for filling), coefficients and intercept."""
    split = compute_holdout(rt, horizons=(12,)).where(F.col("split") == "train").select("product", "year_month")
    train = rt.join(split, ["product", "year_month"], "left_semi").persist()
    lobs = [r["lob"] for r in train.select("lob").distinct().collect()]
    models = {}
    for lob in lobs:
        part = train.where(F.col("lob") == lob)
        means = part.agg(*[F.avg(c).alias(c) for c in MEASURE_COLS]).first().asDict()
        filled = part.select(*[F.coalesce(F.col(c), F.lit(means[c] if means[c] is not None else 0.0)).alias(c)
                               for c in MEASURE_COLS], F.col(target).alias("label"))
        vec = VectorAssembler(inputCols=MEASURE_COLS, outputCol="features").transform(filled)
        lr = LinearRegression(regParam=alpha, elasticNetParam=1.0, standardization=True, maxIter=200).fit(vec)
        models[lob] = {"means": means, "coef": [float(x) for x in lr.coefficients], "intercept": float(lr.intercept)}
    train.unpersist()
    return models


def predict_expr(models: dict):
    """The per-lob linear prediction as one Column expression (no Python per row)."""
    expr = F.lit(None).cast("double")
    for lob, m in models.items():
        val = F.lit(m["intercept"])
        for c, b in zip(MEASURE_COLS, m["coef"]):
            fill = m["means"][c] if m["means"][c] is not None else 0.0
            val = val + F.lit(b) * F.coalesce(F.col(c), F.lit(fill))
        expr = F.when(F.col("lob") == lob, val).otherwise(expr)
    return expr


def save_coefficients(spark: SparkSession, models: dict, path: str) -> None:
    rows = [(lob, feat, coef) for lob, m in models.items() for feat, coef in zip(MEASURE_COLS, m["coef"])]
    rows += [(lob, "(intercept)", m["intercept"]) for lob, m in models.items()]
    spark.createDataFrame(rows, "lob string, feature string, coefficient double").write.mode("overwrite").parquet(path)


def compute_lag_forecast(spark: SparkSession, rt: DataFrame, coef_path: str | None = None) -> DataFrame:
    models = fit_lob_models(rt)
    if coef_path:
        save_coefficients(spark, models, coef_path)
    test = compute_holdout(rt, horizons=(12,)).where(F.col("split") == "test").select("product", "year_month")
    rows = rt.join(test, ["product", "year_month"], "left_semi")
    return rows.select("lob", "product", "year_month", F.col("total_revenue_12").alias("actual"),
                       predict_expr(models).alias("prediction"))


def lag_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Total revenue 12 months ahead from current measures, one lasso per business line, on test months."""
    return compute_lag_forecast(spark, revenue_rows(spark, base), fresh_path(spark, "lasso_coefficients"))


# --- scenarios -------------------------------------------------------------------------------------

def bounded_rows(df: DataFrame, limit: int = MAX_SCENARIOS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"scenario table exceeds {limit} rows")
    return rows


def with_commission(rows: DataFrame, change=lambda driver: F.lit(0.0)) -> DataFrame:
    """``rows`` with the revenue drivers changed by ``change(driver)`` percent and the commission that follows.

    Commission is what total revenue leaves after new business and cancellations, so it is derived again
    whenever these change; its percentage is its share of total revenue. Models are trained and scored on it.
    """
    scaled = {c: F.col(c) * (1 + change(c) / 100) for c in ("new_business_revenue", "cancellation_revenue", "renewal_rate")}
    left = F.col("total_revenue") - scaled["new_business_revenue"] - scaled["cancellation_revenue"]
    commission = left * (1 + change("rate_commission") / 100) * (1 + change("rate_commission_percentage") / 100)
    return rows.withColumns({**scaled, "rate_commission": commission, "rate_commission_percentage": F.try_divide(commission, F.col("total_revenue"))})


def compute_scenario_forecast(spark: SparkSession, rt: DataFrame, scenarios: DataFrame, months: int = 12) -> DataFrame:
    """Score each scenario on every product's last ``months`` months (forecasting 12 months ahead).

    The scenario table is small and checked to be so; it is attached to each row as a literal array and
    exploded, so rows multiply by the number of scenarios without a cartesian join.
    """
    models = fit_lob_models(with_commission(rt))
    sc = bounded_rows(scenarios.select("scenario", *SCENARIO_COLS))
    arr = F.array(*[F.struct(F.lit(r["scenario"]).alias("scenario"),
                             *[F.lit(float(r[c])).alias(f"s_{c}") for c in SCENARIO_COLS]) for r in sc])
    from pyspark.sql import Window
    w = Window.partitionBy("product").orderBy(F.desc("year_month"))
    recent = rt.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= months).drop("_r")
    base = with_commission(recent).select("product", "year_month", predict_expr(models).alias("base_prediction"))
    x = recent.join(base, ["product", "year_month"]).withColumn("sc", F.explode(arr)).select("*", "sc.*").drop("sc")
    scored = with_commission(x, lambda driver: F.col(f"s_{driver}")).withColumn("prediction", predict_expr(models))
    ym = F.col("year_month")
    target = ((F.floor(ym / 100) + 1) * 100 + ym % 100).cast("int")
    return scored.select("scenario", "lob", "product", target.alias("year_month"), "prediction", "base_prediction",
                         F.when(F.col("base_prediction") != 0,
                                (F.col("prediction") / F.col("base_prediction") - 1) * 100).alias("change_pct"),
                         *[F.col(f"s_{c}") for c in SCENARIO_COLS])


def scenario_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast revenue 12 months ahead under every what-if scenario, per product and month."""
    out = compute_scenario_forecast(spark, revenue_rows(spark, base), load(spark, base, "scenarios"))
    return out.drop(*[f"s_{c}" for c in SCENARIO_COLS])


def compute_scenario_reshape(forecasts: DataFrame) -> DataFrame:
    """Long rows labelled ``<metric>_<change>`` by the first changed driver, or 'Base Prediction'."""
    label = F.lit("Base Prediction")
    for c in reversed(SCENARIO_COLS):
        label = F.when(F.col(f"s_{c}") != 0, F.concat(F.lit(f"{c}_"), F.col(f"s_{c}").cast("string"))).otherwise(label)
    return forecasts.select("year_month", "lob", "product", F.col("prediction").alias("value"),
                            F.col("scenario").alias("scenario_name"), label.alias("scenario"))


def scenario_reshape(spark: SparkSession, base: str) -> DataFrame:
    """Scenario forecasts as long rows labelled by the driver each scenario changes."""
    fc = compute_scenario_forecast(spark, revenue_rows(spark, base), load(spark, base, "scenarios"))
    return compute_scenario_reshape(fc)


#: Targets by scenario: the mean level of a rate, or the growth of a revenue over the year before.
TARGETS = {
    "renewals at 90 percent": {"renewal_rate": 0.9},
    "new business up 10 percent": {"new_business_revenue": 0.1},
    "cancellations down 5 percent": {"cancellation_revenue": -0.05},
}


def compute_scenario_from_targets(rt: DataFrame, targets: dict[str, dict[str, float]] = TARGETS) -> DataFrame:
    """Per scenario and product, the percent change of each driver that takes its last 12 months to the target.

    Drivers without a target stay as they are (0); a target that no change can reach, from zero or without a
    year before, gives null.
    """
    month = F.floor(F.col("year_month") / 100) * 12 + F.col("year_month") % 100
    last = rt.groupBy("product").agg(F.max(month).alias("last"))
    age = F.col("last") - month
    drivers = sorted({d for t in targets.values() for d in t})
    means = rt.join(last, "product").groupBy("product").agg(
        *[F.avg(F.when(age < 12, F.col(d))).alias(f"now_{d}") for d in drivers],
        *[F.avg(F.when((age >= 12) & (age < 24), F.col(d))).alias(f"before_{d}") for d in drivers])

    def change(driver: str, target: dict[str, float]):
        if driver not in target:
            return F.lit(0.0)
        goal = F.lit(target[driver]) if driver.endswith("_rate") else (1 + target[driver]) * F.col(f"before_{driver}")
        return (F.try_divide(goal, F.col(f"now_{driver}")) - 1) * 100

    rows = F.array(*[F.struct(F.lit(name).alias("scenario"), *[change(c, t).alias(c) for c in SCENARIO_COLS]) for name, t in targets.items()])
    return means.select("product", F.explode(rows).alias("s")).select("s.scenario", "product", *[f"s.{c}" for c in SCENARIO_COLS])


def scenario_from_targets(spark: SparkSession, base: str) -> DataFrame:
    """Percent changes per product that reach the target rates and growth figures."""
    return compute_scenario_from_targets(revenue_rows(spark, base))
