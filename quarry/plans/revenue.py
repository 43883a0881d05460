"""Monthly business measures: the wide revenue table, holdouts, revenue metrics and the series
statistics behind forecasting (decomposition, autocorrelation, cross-correlation, trend lines).

The long measure table is pivoted once into one row per (product, month); every series job then works
per product, so the work grows with the number of series and each series stays small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.models import regression_metrics
from quarry.session import fresh_path
from quarry.sources.tables import load

# Measure names as they appear in the long table, in column order of the wide table.
MEASURES = ["Total Revenue", "New Business Revenue", "Cancellation Revenue", "Renewal Rate", "Retention Rate",
            "Cancellation Rate", "Rate Commission", "Rate Commission Percentage", "Policies In Force",
            "New Policies"]
RATES = ["renewal_rate", "retention_rate", "cancellation_rate"]
# Months with distorted figures in the commercial line, patched by means.
RATE_PATCH_MONTHS = [202101, 202003, 202004]
REVENUE_PATCH_MONTHS = [202003, 202004]
PATCH_LOB = "CL"
LEADS = [("total_revenue", 12), ("total_revenue", 18), ("total_revenue", 24), ("new_business_revenue", 12),
         ("cancellation_revenue", 12)]


def col_name(measure: str) -> str:
    return measure.strip().lower().replace(" ", "_")


MEASURE_COLS = [col_name(m) for m in MEASURES]
TABLE_COLS = (["lob", "product", "year_month", "year", "month"] + MEASURE_COLS
              + [f"{c}_{h}" for c, h in LEADS])


def compute_revenue_table(km: DataFrame) -> DataFrame:
    """Pivot to one row per (lob, product, month), add lead targets, then patch the distorted months."""
    long = km.withColumn("measure_name", F.trim("measure_name"))
    first = (long.groupBy("lob", "product", "year_month", "measure_name")
             .agg(F.min_by("value", "loaded_at").alias("value")))
    wide = (first.groupBy("lob", "product", "year_month").pivot("measure_name", MEASURES).agg(F.first("value"))
            .withColumnsRenamed({m: col_name(m) for m in MEASURES})
            .where(F.col("total_revenue").isNotNull()))
    w = Window.partitionBy("product").orderBy("year_month")
    wide = wide.withColumns({f"{c}_{h}": F.lead(c, h).over(w) for c, h in LEADS})
    per = Window.partitionBy("product")
    cl = F.col("lob") == F.lit(PATCH_LOB)
    patched = {}
    for r in RATES:
        patched[r] = F.when(cl & F.col("year_month").isin(RATE_PATCH_MONTHS), F.avg(r).over(per)).otherwise(F.col(r))
    rev2020 = F.avg(F.when(F.floor(F.col("year_month") / 100) == 2020, F.col("total_revenue"))).over(per)
    patched["total_revenue"] = F.when(cl & F.col("year_month").isin(REVENUE_PATCH_MONTHS), rev2020) \
        .otherwise(F.col("total_revenue"))
    out = wide.withColumns(patched).withColumns({
        "year": (F.col("year_month") / 100).cast("int"), "month": (F.col("year_month") % 100).cast("int")})
    return out.select(*TABLE_COLS)


def revenue_rows(spark: SparkSession, base: str) -> DataFrame:
    return compute_revenue_table(load(spark, base, "key_measures"))


def write_revenue_table(rows: DataFrame, target: str) -> None:
    """Write partitioned by lob; a rerun replaces the previous output."""
    rows.write.mode("overwrite").partitionBy("lob").parquet(target)


def revenue_table(spark: SparkSession, base: str) -> DataFrame:
    """The wide monthly revenue table, written partitioned by business line and read back."""
    target = fresh_path(spark, "revenue_table")
    write_revenue_table(revenue_rows(spark, base), target)
    return spark.read.parquet(target).select(*TABLE_COLS)


REVENUE_TABLE_SQL = f"""
WITH f AS (
  SELECT lob, product, year_month, trim(measure_name) AS m, arg_min_null(value, loaded_at) AS v
  FROM key_measures GROUP BY 1, 2, 3, 4),
w AS (
  SELECT lob, product, year_month,
         {", ".join(f"max(v) FILTER (WHERE m = '{m}') AS {col_name(m)}" for m in MEASURES)}
  FROM f GROUP BY 1, 2, 3 HAVING max(v) FILTER (WHERE m = 'Total Revenue') IS NOT NULL),
l AS (
  SELECT *, {", ".join(f"lead({c}, {h}) OVER (PARTITION BY product ORDER BY year_month) AS {c}_{h}" for c, h in LEADS)}
  FROM w)
SELECT lob, product, year_month, CAST(year_month // 100 AS INTEGER) AS year, CAST(year_month % 100 AS INTEGER) AS month,
  CASE WHEN lob = 'CL' AND year_month IN (202003, 202004)
       THEN avg(CASE WHEN year_month // 100 = 2020 THEN total_revenue END) OVER (PARTITION BY product)
       ELSE total_revenue END AS total_revenue,
  new_business_revenue, cancellation_revenue,
  {", ".join(f"CASE WHEN lob = 'CL' AND year_month IN (202101, 202003, 202004) THEN avg({r}) OVER (PARTITION BY product) ELSE {r} END AS {r}" for r in RATES)},
  rate_commission, rate_commission_percentage, policies_in_force, new_policies,
  {", ".join(f"{c}_{h}" for c, h in LEADS)}
FROM l
"""


# --- holdout and metrics ---------------------------------------------------------------------------

def compute_holdout(rt: DataFrame, horizons=(12, 18, 24), n_test: int = 12) -> DataFrame:
    parts = []
    for h in horizons:
        lab = rt.where(F.col(f"total_revenue_{h}").isNotNull()).select("lob", "product", "year_month",
                                                                       F.lit(h).alias("horizon"))
        parts.append(lab)
    x = parts[0]
    for p in parts[1:]:
        x = x.unionByName(p)
    w = Window.partitionBy("product", "horizon").orderBy(F.desc("year_month"))
    return x.withColumn("split", F.when(F.row_number().over(w) <= n_test, "test").otherwise("train"))


def holdout_by_time(spark: SparkSession, base: str) -> DataFrame:
    """Per product and horizon, the last 12 labelled months as test, earlier labelled months as train."""
    return compute_holdout(revenue_rows(spark, base))


HOLDOUT_BY_TIME_SQL = f"""
WITH rt AS ({REVENUE_TABLE_SQL}),
x AS (SELECT lob, product, year_month, 12 AS horizon FROM rt WHERE total_revenue_12 IS NOT NULL
      UNION ALL SELECT lob, product, year_month, 18 FROM rt WHERE total_revenue_18 IS NOT NULL
      UNION ALL SELECT lob, product, year_month, 24 FROM rt WHERE total_revenue_24 IS NOT NULL)
SELECT lob, product, year_month, horizon,
       CASE WHEN row_number() OVER (PARTITION BY product, horizon ORDER BY year_month DESC) <= 12 THEN 'test' ELSE 'train' END AS split
FROM x
"""


def compute_revenue_metrics(rt: DataFrame) -> DataFrame:
    prior = rt.select("product", (F.col("year_month") + 100).alias("year_month"),
                      F.col("total_revenue").alias("py_total_revenue"))
    x = rt.select("product", "year_month", "total_revenue", "new_business_revenue", "cancellation_revenue") \
        .join(prior, ["product", "year_month"], "left")
    rc = F.col("total_revenue") - (F.col("cancellation_revenue") + F.col("new_business_revenue"))
    x = x.withColumn("rate_commission", rc)
    return x.select("product", "year_month", "total_revenue", "py_total_revenue", "rate_commission",
                    F.when(F.col("rate_commission") != 0,
                           (F.col("rate_commission") - F.col("py_total_revenue")) / F.col("rate_commission"))
                    .alias("rate_commission_percentage"))


def revenue_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Prior-year revenue, rate commission and its percentage per product and month."""
    return compute_revenue_metrics(revenue_rows(spark, base))


REVENUE_METRICS_SQL = f"""
WITH rt AS ({REVENUE_TABLE_SQL}),
x AS (SELECT a.product, a.year_month, a.total_revenue, p.total_revenue AS py_total_revenue,
             a.total_revenue - (a.cancellation_revenue + a.new_business_revenue) AS rate_commission
      FROM rt a LEFT JOIN rt p ON p.product = a.product AND p.year_month = a.year_month - 100)
SELECT *, CASE WHEN rate_commission <> 0 THEN (rate_commission - py_total_revenue) / rate_commission END
          AS rate_commission_percentage FROM x
"""


# --- series statistics -----------------------------------------------------------------------------

def positioned(rt: DataFrame, cols) -> DataFrame:
    w = Window.partitionBy("product").orderBy("year_month")
    return rt.select("product", "year_month", *cols).withColumn("i", F.row_number().over(w) - 1)


def compute_seasonal_decompose(rt: DataFrame, period: int = 12) -> DataFrame:
    x = positioned(rt, [F.col("total_revenue").alias("y")])
    w = Window.partitionBy("product").orderBy("i")
    half = period // 2
    full = w.rowsBetween(-half, half)
    trend = F.when(F.count("y").over(full) == period + 1,
                   (F.sum("y").over(full) - 0.5 * (F.lag("y", half).over(w) + F.lead("y", half).over(w))) / period)
    x = x.withColumn("trend", trend).withColumn("phase", F.col("i") % period)
    phase_mean = x.groupBy("product", "phase").agg(F.avg(F.col("y") - F.col("trend")).alias("s"))
    phase_mean = phase_mean.withColumn("seasonal", F.col("s") - F.avg("s").over(Window.partitionBy("product")))
    out = x.join(phase_mean.select("product", "phase", "seasonal"), ["product", "phase"], "left")
    return out.select("product", "year_month", F.col("y").alias("observed"), "trend", "seasonal",
                      (F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"))


def seasonal_decompose(spark: SparkSession, base: str) -> DataFrame:
    """Additive decomposition of each product's monthly revenue (period 12)."""
    return compute_seasonal_decompose(revenue_rows(spark, base))


SEASONAL_DECOMPOSE_SQL = f"""
WITH rt AS ({REVENUE_TABLE_SQL}),
x AS (SELECT product, year_month, total_revenue AS y, row_number() OVER (PARTITION BY product ORDER BY year_month) - 1 AS i FROM rt),
t AS (SELECT *, CASE WHEN count(y) OVER (PARTITION BY product ORDER BY i ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13 THEN
          (sum(y) OVER (PARTITION BY product ORDER BY i ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
           - 0.5 * (lag(y, 6) OVER (PARTITION BY product ORDER BY i) + lead(y, 6) OVER (PARTITION BY product ORDER BY i))) / 12
        END AS trend, i % 12 AS phase FROM x),
s AS (SELECT product, phase, avg(y - trend) AS s FROM t GROUP BY 1, 2),
s2 AS (SELECT product, phase, s - avg(s) OVER (PARTITION BY product) AS seasonal FROM s)
SELECT t.product, t.year_month, t.y AS observed, t.trend, s2.seasonal, t.y - t.trend - s2.seasonal AS residual
FROM t LEFT JOIN s2 USING (product, phase)
"""


def _pacf_from_acf(acf: np.ndarray) -> np.ndarray:
    """Durbin-Levinson recursion: partial autocorrelations from autocorrelations 0..K."""
    k_max = len(acf) - 1
    pacf = np.full(k_max + 1, np.nan)
    pacf[0] = 1.0
    if k_max == 0:
        return pacf
    phi = np.zeros(k_max + 1)
    phi[1] = acf[1]
    pacf[1] = acf[1]
    v = 1 - acf[1] ** 2
    for k in range(2, k_max + 1):
        if v <= 0:
            break
        a = (acf[k] - np.dot(phi[1:k], acf[k - 1:0:-1])) / v
        new = phi.copy()
        new[k] = a
        new[1:k] = phi[1:k] - a * phi[k - 1:0:-1]
        phi = new
        pacf[k] = a
        v *= (1 - a * a)
    return pacf


def compute_acf_pacf(rt: DataFrame, nlags: int = 24) -> DataFrame:
    """ACF by a self-join on position (lag k pairs row t with row t + k), then PACF per product from
    its at most nlags + 1 autocorrelations."""
    x = positioned(rt, [F.col("total_revenue").alias("y")])
    stats = x.groupBy("product").agg(F.avg("y").alias("m"), F.count("y").alias("n"))
    xc = x.join(stats, "product").withColumn("d", F.col("y") - F.col("m"))
    left = xc.select("product", "i", "d", "n", F.explode(F.sequence(F.lit(0), F.lit(nlags))).alias("lag"))
    right = xc.select("product", F.col("i").alias("j"), F.col("d").alias("d2"))
    pairs = left.join(right, (left.product == right.product) & (right.j == left.i + left.lag)).drop(right.product)
    num = pairs.groupBy("product", "lag").agg(F.sum(F.col("d") * F.col("d2")).alias("num"), F.first("n").alias("n"))
    den = xc.groupBy("product").agg(F.sum(F.col("d") * F.col("d")).alias("den"))
    acf = num.join(den, "product").select("product", F.col("lag").cast("int").alias("lag"),
                                          F.when(F.col("den") != 0, F.col("num") / F.col("den")).alias("acf"),
                                          (1.96 / F.sqrt("n")).alias("band"))

    def pacf_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        vals = pdf["acf"].to_numpy(dtype=float)
        pdf = pdf.assign(pacf=_pacf_from_acf(vals) if len(vals) else vals)
        return pdf[["product", "lag", "acf", "pacf", "band"]]

    return acf.groupBy("product").applyInPandas(
        pacf_group, "product string, lag int, acf double, pacf double, band double")


def acf_pacf(spark: SparkSession, base: str) -> DataFrame:
    """Autocorrelation and partial autocorrelation of each product's revenue up to lag 24."""
    return compute_acf_pacf(revenue_rows(spark, base))


def compute_ccf(rt: DataFrame, nlags: int = 36) -> DataFrame:
    both = rt.where(F.col("new_business_revenue").isNotNull() & F.col("total_revenue").isNotNull())
    x = positioned(both, [F.col("new_business_revenue").alias("x"), F.col("total_revenue").alias("y")])
    stats = x.groupBy("product").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"), F.stddev_pop("x").alias("sx"),
                                     F.stddev_pop("y").alias("sy"), F.count(F.lit(1)).alias("n"))
    xc = x.join(stats, "product")
    left = xc.select("product", "i", (F.col("y") - F.col("my")).alias("dy"), "n", "sx", "sy",
                     F.explode(F.sequence(F.lit(0), F.lit(nlags))).alias("lag")).where(F.col("lag") < F.col("n"))
    right = xc.select(F.col("product").alias("p2"), F.col("i").alias("j"), (F.col("x") - F.col("mx")).alias("dx"))
    pairs = left.join(right, (left.product == right.p2) & (right.j == left.i + left.lag))
    return pairs.groupBy("product", "lag").agg(
        F.sum(F.col("dx") * F.col("dy")).alias("s"), F.first("n").alias("n"), F.first("sx").alias("sx"),
        F.first("sy").alias("sy")).select(
        "product", F.col("lag").cast("int").alias("lag"),
        F.when((F.col("sx") != 0) & (F.col("sy") != 0), F.col("s") / (F.col("n") * F.col("sx") * F.col("sy"))).alias("ccf"),
        (2 / F.sqrt("n")).alias("band"))


def ccf(spark: SparkSession, base: str) -> DataFrame:
    """Cross-correlation of new business revenue (led by k) with total revenue, lags 0 to 36."""
    return compute_ccf(revenue_rows(spark, base))


CCF_SQL = f"""
WITH rt AS ({REVENUE_TABLE_SQL}),
x AS (SELECT product, new_business_revenue AS x, total_revenue AS y,
             row_number() OVER (PARTITION BY product ORDER BY year_month) - 1 AS i
      FROM rt WHERE new_business_revenue IS NOT NULL AND total_revenue IS NOT NULL),
s AS (SELECT product, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy, count(*) AS n FROM x GROUP BY 1),
l AS (SELECT unnest(range(0, 37)) AS lag)
SELECT a.product, CAST(l.lag AS INTEGER) AS lag,
       CASE WHEN s.sx <> 0 AND s.sy <> 0 THEN sum((b.x - s.mx) * (a.y - s.my)) / (s.n * s.sx * s.sy) END AS ccf,
       2 / sqrt(s.n) AS band
FROM x a JOIN s USING (product) CROSS JOIN l JOIN x b ON b.product = a.product AND b.i = a.i + l.lag
WHERE l.lag < s.n
GROUP BY a.product, l.lag, s.sx, s.sy, s.n
"""


ACF_SQL = f"""
WITH rt AS ({REVENUE_TABLE_SQL}),
x AS (SELECT product, total_revenue AS y, row_number() OVER (PARTITION BY product ORDER BY year_month) - 1 AS i FROM rt),
s AS (SELECT product, avg(y) AS m, count(*) AS n FROM x GROUP BY 1),
d AS (SELECT x.product, i, y - m AS d, n FROM x JOIN s USING (product)),
den AS (SELECT product, sum(d * d) AS den FROM d GROUP BY 1),
l AS (SELECT unnest(range(0, 25)) AS lag)
SELECT a.product, CAST(l.lag AS INTEGER) AS lag, sum(a.d * b.d) / den.den AS acf, 1.96 / sqrt(a.n) AS band
FROM d a CROSS JOIN l JOIN d b ON b.product = a.product AND b.i = a.i + l.lag JOIN den ON den.product = a.product
GROUP BY a.product, l.lag, den.den, a.n
"""


# --- trend lines -----------------------------------------------------------------------------------

def month_number(year_month_col: str = "year_month"):
    ym = F.col(year_month_col)
    return (F.floor(ym / 100) - 2015) * 12 + ym % 100 - 1


def compute_trend_forecast(rt: DataFrame, horizon: int = 12) -> DataFrame:
    x = rt.select("product", "year_month", month_number().alias("x"), F.col("total_revenue").alias("y"))
    fit = x.groupBy("product").agg(F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
                                   F.max("year_month").alias("last"), F.count("y").alias("n"))
    fit = fit.where(F.col("b").isNotNull() & (F.col("n") >= 2))
    last_x = (F.floor(F.col("last") / 100) - 2015) * 12 + F.col("last") % 100 - 1
    ahead = fit.select("product", "a", "b", F.explode(F.sequence(last_x + 1, last_x + horizon)).alias("x"))
    ym = (F.floor(F.col("x") / 12) + 2015) * 100 + F.col("x") % 12 + 1
    return ahead.select("product", ym.cast("int").alias("year_month"),
                        F.expr("CAST(a + b * x AS BIGINT)").alias("forecast"))


def trend_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Per product, a least-squares line of revenue on month number extrapolated 12 months, truncated."""
    return compute_trend_forecast(revenue_rows(spark, base))


TREND_FORECAST_SQL = f"""
WITH rt AS ({REVENUE_TABLE_SQL}),
x AS (SELECT product, year_month, (year_month // 100 - 2015) * 12 + year_month % 100 - 1 AS x, total_revenue AS y FROM rt),
f AS (SELECT product, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(x) AS lx, count(y) AS n FROM x GROUP BY 1),
h AS (SELECT product, a, b, lx + k AS x FROM f, range(1, 13) t(k) WHERE b IS NOT NULL AND n >= 2)
SELECT product, CAST((x // 12 + 2015) * 100 + x % 12 + 1 AS INTEGER) AS year_month, CAST(trunc(a + b * x) AS BIGINT) AS forecast
FROM h
"""


def compute_trend_forecast_accuracy(rt: DataFrame, n_test: int = 12) -> DataFrame:
    x = rt.select("product", "year_month", month_number().alias("x"), F.col("total_revenue").alias("y"))
    w = Window.partitionBy("product")
    x = x.withColumn("n", F.count(F.lit(1)).over(w)).withColumn(
        "r", F.row_number().over(w.orderBy(F.desc("year_month")))).where(F.col("n") >= n_test + 2)
    x = x.withColumn("test", F.col("r") <= n_test)
    fit = x.where(~F.col("test")).groupBy("product").agg(F.regr_slope("y", "x").alias("b"),
                                                         F.regr_intercept("y", "x").alias("a"))
    scored = x.where(F.col("test")).join(fit, "product").withColumn("p", F.col("a") + F.col("b") * F.col("x"))
    return regression_metrics(scored, "y", "p", ["product"])


def trend_forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Holdout error of the per-product trend line over its last 12 months."""
    return compute_trend_forecast_accuracy(revenue_rows(spark, base))


TREND_FORECAST_ACCURACY_SQL = f"""
WITH rt AS ({REVENUE_TABLE_SQL}),
x AS (SELECT product, (year_month // 100 - 2015) * 12 + year_month % 100 - 1 AS x, total_revenue AS y,
             count(*) OVER (PARTITION BY product) AS n,
             row_number() OVER (PARTITION BY product ORDER BY year_month DESC) AS r FROM rt),
f AS (SELECT product, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM x WHERE n >= 14 AND r > 12 GROUP BY 1),
s AS (SELECT x.product, y, a + b * x AS p FROM x JOIN f USING (product) WHERE r <= 12)
SELECT product, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(y)) END AS r2,
       avg(CASE WHEN y <> 0 THEN abs(y - p) / abs(y) * 100 END) AS mape,
       avg(CASE WHEN abs(y) + abs(p) = 0 THEN 0 ELSE 2 * abs(y - p) / (abs(y) + abs(p)) * 100 END) AS smape,
       max(CASE WHEN y <> 0 THEN abs(y - p) / abs(y) * 100 END) AS max_ape,
       min(CASE WHEN y <> 0 THEN abs(y - p) / abs(y) * 100 END) AS min_ape
FROM s GROUP BY product
"""
