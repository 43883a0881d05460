"""Home-equity loan applications: profiling, preparation for modelling, splitting and simple scores.

Every job reads one row per ``loan_id`` (exact copies dropped) unless it says it reads the table as stored.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import dagostino_k2, normal_quantile, t_two_sided_p
from quarry.operators import clean, profile
from quarry.operators.quantile import exact_quantiles
from quarry.operators.regression import Moments, drop_terms
from quarry.session import fresh_path
from quarry.sources.tables import load

FEATURES = ["LOAN", "MORTDUE", "VALUE", "YOJ", "DEROG", "DELINQ", "CLAGE", "NINQ", "CLNO", "DEBTINC"]
NUMERIC = ["BAD"] + FEATURES
CATEGORICAL = ["REASON", "JOB"]
FLAGGED = ["MORTDUE", "VALUE", "REASON", "JOB", "YOJ", "DEROG", "DELINQ", "CLAGE", "NINQ", "CLNO", "DEBTINC"]
COLUMNS = ["loan_id", "BAD", "LOAN", "MORTDUE", "VALUE", "REASON", "JOB", "YOJ", "DEROG", "DELINQ", "CLAGE",
           "NINQ", "CLNO", "DEBTINC"]


def loans_once(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "loans").dropDuplicates(["loan_id"])


# --- profiling -------------------------------------------------------------------------------------

def loan_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null count and share of every column of the loan table as received (copies included)."""
    return profile.null_profile(load(spark, base, "loans"))


LOAN_NULL_PROFILE_SQL = "WITH n AS (SELECT count(*) AS n FROM loans)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(\"{c}\")" if c in FEATURES else "") + f") AS BIGINT) AS nulls, "
    f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL" + (f" OR isnan(\"{c}\")" if c in FEATURES else "")
    + ") / (SELECT n FROM n) AS null_pct FROM loans" for c in COLUMNS)


def loan_describe(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, sample sd, min, quartiles and max of each numeric loan column."""
    return profile.describe(loans_once(spark, base), NUMERIC)


LOANS_ONCE_SQL = "lo AS (SELECT * FROM loans QUALIFY row_number() OVER (PARTITION BY loan_id) = 1)"

LOAN_DESCRIBE_SQL = f"WITH {LOANS_ONCE_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(\"{c}\") AS count, avg(\"{c}\") AS mean, stddev_samp(\"{c}\") AS std, "
    f"CAST(min(\"{c}\") AS DOUBLE) AS min, quantile_cont(\"{c}\", 0.25) AS q25, quantile_cont(\"{c}\", 0.5) AS q50, "
    f"quantile_cont(\"{c}\", 0.75) AS q75, CAST(max(\"{c}\") AS DOUBLE) AS max FROM lo" for c in NUMERIC)


def loan_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency and share of each REASON and JOB value, null included."""
    return profile.value_counts(loans_once(spark, base), CATEGORICAL)


LOAN_CATEGORY_COUNTS_SQL = f"""
WITH {LOANS_ONCE_SQL},
kv AS (SELECT 'REASON' AS column_name, REASON AS value FROM lo UNION ALL SELECT 'JOB', JOB FROM lo),
c AS (SELECT column_name, value, count(*) AS count FROM kv GROUP BY ALL)
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share,
       value IS NOT NULL AND row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, count DESC, value) = 1 AS is_top
FROM c
"""


def loan_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """JOB against default: good, bad, total and default rate, with a total row."""
    return profile.crosstab(loans_once(spark, base), "JOB", "BAD")


LOAN_CROSSTAB_SQL = f"""
WITH {LOANS_ONCE_SQL}
SELECT JOB, false AS is_total, count(*) FILTER (WHERE BAD = 0) AS good, count(*) FILTER (WHERE BAD = 1) AS bad,
       count(*) FILTER (WHERE BAD IN (0, 1)) AS total,
       count(*) FILTER (WHERE BAD = 1) / count(*) FILTER (WHERE BAD IN (0, 1)) AS bad_rate
FROM lo GROUP BY JOB
UNION ALL
SELECT NULL, true, count(*) FILTER (WHERE BAD = 0), count(*) FILTER (WHERE BAD = 1),
       count(*) FILTER (WHERE BAD IN (0, 1)), count(*) FILTER (WHERE BAD = 1) / count(*) FILTER (WHERE BAD IN (0, 1))
FROM lo
"""


def loan_corr(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise-complete Pearson correlations between the numeric loan columns (55 pairs)."""
    return profile.corr_pairs(loans_once(spark, base), NUMERIC)


LOAN_CORR_SQL = f"WITH {LOANS_ONCE_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE \"{a}\" IS NOT NULL AND \"{b}\" IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE \"{a}\" IS NOT NULL AND \"{b}\" IS NOT NULL) >= 2 "
    f"AND var_samp(CASE WHEN \"{b}\" IS NOT NULL THEN \"{a}\" END) > 0 "
    f"AND var_samp(CASE WHEN \"{a}\" IS NOT NULL THEN \"{b}\" END) > 0 THEN corr(\"{a}\", \"{b}\") END AS r FROM lo"
    for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:])


def loan_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of DEBTINC per JOB."""
    return profile.box_stats(loans_once(spark, base), "DEBTINC", "JOB")


LOAN_BOX_STATS_SQL = f"""
WITH {LOANS_ONCE_SQL},
d AS (SELECT JOB, DEBTINC AS v FROM lo WHERE DEBTINC IS NOT NULL),
q AS (SELECT JOB, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM d GROUP BY JOB)
SELECT q.JOB, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN d ON q.JOB IS NOT DISTINCT FROM d.JOB
GROUP BY q.JOB, q.n, q.q1, q.median, q.q3
"""


def loan_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Ten equal-width bins of LOAN, split by BAD, zeros included."""
    return profile.histogram(loans_once(spark, base), "LOAN", "BAD", [0, 1], bins=10)


LOAN_HISTOGRAM_SQL = f"""
WITH {LOANS_ONCE_SQL},
b AS (SELECT min(LOAN) AS lo, max(LOAN) AS hi, (max(LOAN) - min(LOAN)) / 10 AS w FROM lo),
x AS (SELECT CASE WHEN b.w = 0 THEN 0 ELSE least(CAST(floor((LOAN - b.lo) / b.w) AS INTEGER), 9) END AS bin, BAD
      FROM lo, b WHERE LOAN IS NOT NULL),
c AS (SELECT bin, BAD, count(*) AS count FROM x GROUP BY ALL),
g AS (SELECT i AS bin, k AS BAD FROM range(10) t(i), (VALUES (0), (1)) v(k))
SELECT CAST(g.bin AS INTEGER) AS bin, CAST(g.BAD AS INTEGER) AS BAD, b.lo + g.bin * b.w AS bin_low,
       b.lo + (g.bin + 1) * b.w AS bin_high, CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin AND c.BAD = g.BAD
"""


def loan_density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of LOAN on a 100-point grid."""
    return profile.gaussian_kde(loans_once(spark, base), "LOAN", 100)


LOAN_DENSITY_SQL = f"""
WITH {LOANS_ONCE_SQL},
s AS (SELECT count(LOAN) AS n, stddev_samp(LOAN) AS sd, min(LOAN) AS lo, max(LOAN) AS hi FROM lo),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s WHERE sd > 0),
g AS (SELECT CAST(k AS INTEGER) AS k, lo + k * (hi - lo) / 99 AS x, n, bw FROM h, range(100) t(k))
SELECT g.k, g.x, sum(exp(-pow(g.x - lo.LOAN, 2) / (2 * g.bw * g.bw))) / (g.n * g.bw * sqrt(2 * pi())) AS density
FROM g, lo WHERE lo.LOAN IS NOT NULL GROUP BY g.k, g.x, g.n, g.bw
"""


def loan_target_corr(spark: SparkSession, base: str) -> DataFrame:
    """Per feature: n, mean, sd, Pearson r with BAD, its t statistic and two-sided p-value."""
    lo = loans_once(spark, base)
    structs = [F.struct(F.lit(c).alias("feature"),
                        F.count(F.when(F.col(c).isNotNull() & F.col("BAD").isNotNull(), 1)).alias("n"),
                        F.avg(F.when(F.col("BAD").isNotNull(), F.col(c))).alias("mean"),
                        F.stddev_samp(F.when(F.col("BAD").isNotNull(), F.col(c))).alias("std"),
                        F.corr(F.col(c), F.col("BAD").cast("double")).alias("r"),
                        F.var_samp(F.when(F.col(c).isNotNull(), F.col("BAD"))).alias("vy"))
               for c in FEATURES]
    longf = lo.agg(F.array(*structs).alias("a")).select(F.inline("a"))
    r = F.when((F.col("n") >= 3) & (F.col("std") > 0) & (F.col("vy") > 0) & ~F.isnan("r"), F.col("r"))
    t = F.when(F.abs(r) < 1, r * F.sqrt((F.col("n") - 2) / (1 - r * r)))

    @F.pandas_udf("double")
    def p_value(tt, df):
        return tt.combine(df, lambda a, b: t_two_sided_p(a, b) if a == a and a is not None else float("nan"))

    out = longf.select("feature", "n", "mean", "std", r.alias("r"), t.alias("t"))
    return out.select("feature", "n", "mean", "std", "r",
                      F.when(F.abs(F.col("r")) == 1, F.lit(None).cast("double"))
                      .when(F.col("r").isNull(), F.lit(None).cast("double")).otherwise(F.col("t")).alias("t"),
                      F.when(F.col("r").isNull(), F.lit(None).cast("double"))
                      .when(F.abs(F.col("r")) == 1, F.lit(0.0))
                      .otherwise(p_value(F.col("t"), (F.col("n") - 2).cast("double"))).alias("p"))


def loan_score_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC of each numeric feature used directly as a default score (ties count one half).

    Per feature the loans are first counted per (value, class); the rank sums then run over the
    distinct values only, so the window is as large as the number of distinct values, not of loans.
    """
    lo = loans_once(spark, base)
    longf = lo.select("BAD", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v"))
                                                  for c in FEATURES])).alias("kv")).select("BAD", "kv.*")
    longf = longf.where(F.col("v").isNotNull() & F.col("BAD").isin(0, 1))
    per_value = longf.groupBy("feature", "v").agg(F.count(F.when(F.col("BAD") == 1, 1)).alias("pos"),
                                                  F.count(F.when(F.col("BAD") == 0, 1)).alias("neg"))
    w = Window.partitionBy("feature").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    scored = per_value.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = scored.groupBy("feature").agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"))
    return agg.select("feature", F.col("n_pos").cast("bigint").alias("n_pos"),
                      F.col("n_neg").cast("bigint").alias("n_neg"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


LOAN_SCORE_AUC_SQL = f"WITH {LOANS_ONCE_SQL}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, (SELECT count(*) FROM lo WHERE "{c}" IS NOT NULL AND BAD = 1) AS n_pos,
       (SELECT count(*) FROM lo WHERE "{c}" IS NOT NULL AND BAD = 0) AS n_neg,
       (SELECT CASE WHEN count(*) > 0 THEN sum(CASE WHEN p."{c}" > n."{c}" THEN 1.0 WHEN p."{c}" = n."{c}" THEN 0.5 ELSE 0 END)
                    / count(*) END
        FROM lo p JOIN lo n ON p.BAD = 1 AND n.BAD = 0 AND p."{c}" IS NOT NULL AND n."{c}" IS NOT NULL) AS auc"""
    for c in FEATURES)


def loan_rule_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion matrix and metrics of the rule DEBTINC >= 45 predicts default."""
    lo = loans_once(spark, base)
    from quarry.operators.models import binary_metrics_row
    pred = F.when(F.col("DEBTINC") >= 45, 1).otherwise(0)
    return binary_metrics_row(lo.select(F.col("BAD").alias("label"), pred.alias("prediction")))


LOAN_RULE_METRICS_SQL = f"""
WITH {LOANS_ONCE_SQL},
p AS (SELECT BAD, CASE WHEN DEBTINC >= 45 THEN 1 ELSE 0 END AS pr FROM lo),
c AS (SELECT count(*) FILTER (WHERE pr = 1 AND BAD = 1) AS tp, count(*) FILTER (WHERE pr = 1 AND BAD = 0) AS fp,
             count(*) FILTER (WHERE pr = 0 AND BAD = 0) AS tn, count(*) FILTER (WHERE pr = 0 AND BAD = 1) AS fn FROM p),
m AS (SELECT *, tp + fp + tn + fn AS n,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c),
k AS (SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
             CASE WHEN n > 0 THEN ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / (n * n) ELSE 0 END AS pe FROM m)
SELECT tp, fp, tn, fn, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       CASE WHEN 1 - pe <> 0 THEN (accuracy - pe) / (1 - pe) ELSE 0 END AS kappa
FROM k
"""


def loan_threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of predicting default as DELINQ >= t for every integer t from 0 to max + 1, best t marked."""
    lo = loans_once(spark, base).where(F.col("DELINQ").isNotNull())
    # DELINQ >= t for an integer t is the same as ceil(DELINQ) >= t, so counts per ceil value suffice.
    per = lo.groupBy(F.ceil("DELINQ").cast("long").alias("c")).agg(
        F.count(F.when(F.col("BAD") == 1, 1)).alias("pos"), F.count(F.when(F.col("BAD") != 1, 1)).alias("neg"),
        F.count(F.when(F.col("BAD") == 0, 1)).alias("zero"))
    tot = per.agg(F.sum("pos").alias("P"), F.sum("zero").alias("Z"), F.sum(F.col("pos") + F.col("neg")).alias("N"),
                  F.max("c").alias("mx"))
    grid = tot.where(F.col("N") > 0).select("P", "Z", "N", F.explode(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("mx"), F.lit(-1)) + 1)).alias("t"))
    # correct(t) = positives with c >= t + zeros with c < t
    joined = grid.join(per, per.c >= grid.t, "left").groupBy("t", "P", "Z", "N").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("pos_ge"), F.coalesce(F.sum("zero"), F.lit(0)).alias("zero_ge"))
    acc = joined.select(F.col("t").cast("int").alias("t"),
                        ((F.col("pos_ge") + F.col("Z") - F.col("zero_ge")) / F.col("N")).alias("accuracy"))
    w = Window.orderBy(F.desc("accuracy"), F.asc("t"))
    return acc.withColumn("is_best", F.row_number().over(w) == 1)


LOAN_THRESHOLD_SWEEP_SQL = f"""
WITH {LOANS_ONCE_SQL},
d AS (SELECT * FROM lo WHERE DELINQ IS NOT NULL),
g AS (SELECT CAST(t AS INTEGER) AS t FROM range(0, CAST((SELECT ceil(max(DELINQ)) FROM d) AS BIGINT) + 2) r(t)),
a AS (SELECT g.t, avg(CASE WHEN (CASE WHEN d.DELINQ >= g.t THEN 1 ELSE 0 END) = d.BAD THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM g, d GROUP BY g.t)
SELECT t, accuracy, row_number() OVER (ORDER BY accuracy DESC, t) = 1 AS is_best FROM a
"""


def loan_iqr_filter(spark: SparkSession, base: str) -> DataFrame:
    """Drop loans outside the 1.5 IQR fences of each feature, quartiles recomputed after each column."""
    lo = loans_once(spark, base).select(*COLUMNS)
    return clean.iqr_filter(lo, FEATURES, 1.5, sequential=True)


# --- preparation -----------------------------------------------------------------------------------

def fit_preparation(train: DataFrame) -> dict:
    """Quartiles, medians and modes fitted on ``train``; applied by ``apply_preparation``."""
    quart = clean.column_quartiles(train, FEATURES)
    modes = clean.column_modes(train, CATEGORICAL)
    return {"quartiles": quart, "medians": {c: quart[c][1] for c in FEATURES}, "modes": modes}


def apply_preparation(df: DataFrame, stats: dict) -> DataFrame:
    out = clean.missing_flags(df, FLAGGED)
    out = clean.iqr_clip(out, FEATURES, 1.5, stats["quartiles"])
    out = clean.impute(out, {**stats["medians"], **stats["modes"]})
    return out.select(*COLUMNS, *[c + "_missing_values_flag" for c in FLAGGED])


def compute_loan_prepare(loans: DataFrame) -> DataFrame:
    lo = loans.dropDuplicates(["loan_id"]).select(*COLUMNS)
    return apply_preparation(lo, fit_preparation(lo))


def loan_prepare(spark: SparkSession, base: str) -> DataFrame:
    """Prepared loans (flags, clipped, filled), written as a table and read back."""
    target = fresh_path(spark, "loans_prepared")
    compute_loan_prepare(load(spark, base, "loans")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _prep_sql_expr(c: str) -> str:
    lo, hi = f"q1_{c} - 1.5 * (q3_{c} - q1_{c})", f"q3_{c} + 1.5 * (q3_{c} - q1_{c})"
    return f'CASE WHEN "{c}" IS NULL THEN med_{c} ELSE least(greatest("{c}", {lo}), {hi}) END AS "{c}"'


LOAN_PREPARE_SQL = f"""
WITH {LOANS_ONCE_SQL},
q AS (SELECT {", ".join(f'quantile_cont("{c}", 0.25) AS q1_{c}, quantile_cont("{c}", 0.75) AS q3_{c}, '
                        f'median("{c}") AS med_{c}' for c in FEATURES)} FROM lo),
m AS (SELECT (SELECT REASON FROM lo WHERE REASON IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode_REASON,
             (SELECT JOB FROM lo WHERE JOB IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode_JOB)
SELECT loan_id, BAD, {", ".join(_prep_sql_expr(c) for c in ["LOAN", "MORTDUE", "VALUE"])},
  coalesce(REASON, mode_REASON) AS REASON, coalesce(JOB, mode_JOB) AS JOB,
  {", ".join(_prep_sql_expr(c) for c in FEATURES[3:])},
  {", ".join(f'CAST("{c}" IS NULL AS INTEGER) AS "{c}_missing_values_flag"' for c in FLAGGED)}
FROM lo, q, m
"""


# --- split -----------------------------------------------------------------------------------------

def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.3, seed: int = 17) -> DataFrame:
    """Exactly round(test_fraction * n) rows of each class go to 'test', chosen by a hash of (key, seed).

    Rows are ordered within their class by (hash, key); the cut is found without ranking whole
    classes: approximate quantiles of the hash bracket the cut, rows below the bracket are counted and
    only the rows inside the bracket are ranked. The bracket is widened until it provably holds the cut.
    """
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 62))
    data = df.withColumn("_h", h)
    sizes = {r[label]: r["n"] for r in data.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    need = {c: int(math.floor(test_fraction * n + 0.5)) for c, n in sizes.items()}
    cuts = {}
    for cls, n in sizes.items():
        k = need[cls]
        sub = data.where(F.col(label).eqNullSafe(F.lit(cls)))
        if k == 0:
            cuts[cls] = (-1, -1)
            continue
        eps = 0.002
        while True:
            qlo, qhi = max(0.0, k / n - eps), min(1.0, k / n + eps)
            lo_v, hi_v = sub.agg(F.percentile_approx("_h", [qlo, qhi], 100000).alias("b")).first()["b"]
            lo_v = -1 if qlo == 0.0 else lo_v
            hi_v = (1 << 62) if qhi == 1.0 else hi_v
            below, inside = sub.agg(F.count(F.when(F.col("_h") <= lo_v, 1)).alias("a"),
                                    F.count(F.when((F.col("_h") > lo_v) & (F.col("_h") <= hi_v), 1)).alias("b")).first()
            if below < k <= below + inside:
                cuts[cls] = _kth_in_band(sub, key, lo_v, hi_v, k - below, inside)
                break
            eps *= 4
    cond = F.lit(False)
    for cls, (ch, ck) in cuts.items():
        if ch == -1:
            continue
        inside = (F.col("_h") < F.lit(ch)) | ((F.col("_h") == F.lit(ch)) & (F.col(key) <= F.lit(ck)))
        cond = cond | (F.col(label).eqNullSafe(F.lit(cls)) & inside)
    return data.withColumn("split", F.when(cond, "test").otherwise("train")).drop("_h")


BAND_ROWS = 200_000


def _kth_in_band(sub: DataFrame, key: str, lo_v: int, hi_v: int, r: int, size: int):
    """(hash, key) of the r-th row (1-based, by hash then key) among rows with lo_v < hash <= hi_v.

    While the band is large it is narrowed by approximate quantiles of the band itself, counting the
    rows skipped below; only a band of at most ``BAND_ROWS`` rows is ranked in one task.
    """
    while size > BAND_ROWS:
        band = sub.where((F.col("_h") > lo_v) & (F.col("_h") <= hi_v))
        q = r / size
        eps = 4.0 * BAND_ROWS / size / 10
        a, b = max(0.0, q - eps), min(1.0, q + eps)
        nlo, nhi = band.agg(F.percentile_approx("_h", [a, b], 1_000_000).alias("x")).first()["x"]
        nlo = lo_v if a == 0.0 else nlo
        nhi = hi_v if b == 1.0 else nhi
        below, inside = band.agg(F.count(F.when(F.col("_h") <= nlo, 1)).alias("a"),
                                 F.count(F.when((F.col("_h") > nlo) & (F.col("_h") <= nhi), 1)).alias("b")).first()
        if not (below < r <= below + inside) or inside >= size:
            break
        lo_v, hi_v, r, size = nlo, nhi, r - below, inside
    row = (sub.where((F.col("_h") > lo_v) & (F.col("_h") <= hi_v))
           .withColumn("_r", F.row_number().over(Window.orderBy("_h", key)))
           .where(F.col("_r") == r).select("_h", key).first())
    return row["_h"], row[key]


def loan_split(spark: SparkSession, base: str) -> DataFrame:
    """Repeatable stratified 70/30 split of loans by BAD."""
    return stratified_split(loans_once(spark, base), "loan_id", "BAD").select("loan_id", "BAD", "split")


# --- encoding, scaling and components --------------------------------------------------------------

def category_codes(df: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Dictionary of distinct non-null values sorted as text with zero-based codes, and its size."""
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    d = values.withColumn("code", (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))
    return d, values.count()


def compute_loan_encode(loans: DataFrame) -> DataFrame:
    lo = loans.dropDuplicates(["loan_id"])
    jobs, n_jobs = category_codes(lo, "JOB")
    reasons, _ = category_codes(lo, "REASON")
    out = (lo.select("loan_id", "REASON", "JOB")
           .join(jobs.withColumnRenamed("code", "job_code"), "JOB", "left")
           .join(reasons.withColumnRenamed("code", "reason_code"), "REASON", "left"))
    onehot = F.transform(F.sequence(F.lit(0), F.lit(n_jobs - 1)) if n_jobs > 0 else F.array().cast("array<int>"),
                         lambda i: F.when(i == F.col("job_code"), 1).otherwise(0))
    return out.select("loan_id", F.coalesce("reason_code", F.lit(-1)).alias("reason_code"),
                      F.coalesce("job_code", F.lit(-1)).alias("job_code"), onehot.alias("job_onehot"))


def loan_encode(spark: SparkSession, base: str) -> DataFrame:
    """Integer codes of REASON and JOB and one-hot JOB indicators."""
    return compute_loan_encode(load(spark, base, "loans"))


LOAN_ENCODE_SQL = f"""
WITH {LOANS_ONCE_SQL},
j AS (SELECT JOB, CAST(row_number() OVER (ORDER BY JOB) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT JOB FROM lo WHERE JOB IS NOT NULL)),
r AS (SELECT REASON, CAST(row_number() OVER (ORDER BY REASON) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT REASON FROM lo WHERE REASON IS NOT NULL)),
n AS (SELECT count(*) AS n FROM j)
SELECT lo.loan_id, coalesce(r.code, -1) AS reason_code, coalesce(j.code, -1) AS job_code,
       list_transform(range((SELECT n FROM n)), lambda i: CASE WHEN i = coalesce(j.code, -1) THEN 1 ELSE 0 END)::INTEGER[] AS job_onehot
FROM lo LEFT JOIN j USING (JOB) LEFT JOIN r USING (REASON)
"""


def compute_loan_scale(prepared: DataFrame) -> DataFrame:
    longf = prepared.select("loan_id", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                                          for c in FEATURES])).alias("kv")).select("loan_id", "kv.*")
    stats = longf.groupBy("feature").agg(
        F.avg("value").alias("m"), F.stddev_pop("value").alias("s"), F.min("value").alias("a"),
        F.max("value").alias("b")).join(exact_quantiles(prepared, FEATURES, [0.25, 0.5, 0.75]).select(F.col("column_name").alias("feature"), "q"), "feature")
    j = longf.join(F.broadcast(stats), "feature")  # one row per feature: bounded by the feature list
    return j.select("loan_id", "feature", "value",
                    F.when(F.col("s") != 0, (F.col("value") - F.col("m")) / F.col("s")).alias("z"),
                    F.when(F.col("b") != F.col("a"), (F.col("value") - F.col("a")) / (F.col("b") - F.col("a"))).alias("minmax"),
                    F.when(F.col("q")[2] != F.col("q")[0],
                           (F.col("value") - F.col("q")[1]) / (F.col("q")[2] - F.col("q")[0])).alias("robust"))


def loan_scale(spark: SparkSession, base: str) -> DataFrame:
    """Standard, min-max and robust scaling of each prepared numeric feature, one row per (loan, feature)."""
    return compute_loan_scale(compute_loan_prepare(load(spark, base, "loans")))


def compute_loan_pca(prepared: DataFrame) -> DataFrame:
    """Eigen-decomposition of the feature correlation matrix (the covariance of standardised features).

    Spark builds the matrix in one aggregate pass; the decomposition works on that small matrix only.
    """
    sd = prepared.agg(*[F.stddev_pop(c).alias(c) for c in FEATURES]).first()
    feats = [c for c in FEATURES if sd[c] is not None and sd[c] > 0]
    spark = prepared.sparkSession
    schema = "component int, explained_variance_ratio double, top_feature string, top_loading double"
    if not feats:
        return spark.createDataFrame([], schema)
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[i:]]
    row = prepared.agg(*[F.covar_pop(a, b).alias(f"{a}|{b}") for a, b in pairs]).first()
    k = len(feats)
    cov = np.zeros((k, k))
    for a, b in pairs:
        i, j = feats.index(a), feats.index(b)
        v = row[f"{a}|{b}"] / (sd[a] * sd[b])
        cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    total = float(vals.sum())
    rows = []
    for comp in range(k):
        load_abs = np.abs(vecs[:, comp])
        top = int(np.argmax(np.round(load_abs, 12)))
        rows.append((comp + 1, float(vals[comp] / total), feats[top], float(load_abs[top])))
    return spark.createDataFrame(rows, schema)


def loan_pca(spark: SparkSession, base: str) -> DataFrame:
    """Explained variance and dominant feature of each principal component of the standardised features."""
    return compute_loan_pca(compute_loan_prepare(load(spark, base, "loans")))


def loan_normality(spark: SparkSession, base: str) -> DataFrame:
    """Per numeric feature: moments, D'Agostino K2 with its p-value, and Q-Q points at 99 probabilities
    (sample quantile against the fitted normal's quantile)."""
    lo = loans_once(spark, base)
    probs = [i / 100 for i in range(1, 100)]
    structs = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"), F.avg(c).alias("mean"),
                        F.stddev_samp(c).alias("sd"), F.skewness(c).alias("skewness"), F.kurtosis(c).alias("kurtosis"))
               for c in FEATURES]
    longf = lo.agg(F.array(*structs).alias("a")).select(F.inline("a")).join(exact_quantiles(lo, FEATURES, probs).select("column_name", "q"), "column_name")
    z = F.array(*[F.lit(normal_quantile(p)) for p in probs])
    pv = F.array(*[F.lit(p) for p in probs])

    @F.pandas_udf("struct<k2 double, p_value double>")
    def k2_test(n, skew, kurt):
        import pandas as pd
        res = [dagostino_k2(int(a), b, c) if a == a and b == b and c == c else (float("nan"), float("nan"))
               for a, b, c in zip(n, skew, kurt)]
        return pd.DataFrame(res, columns=["k2", "p_value"])

    qq = F.transform(F.sequence(F.lit(0), F.lit(len(probs) - 1)),
                     lambda i: F.struct(F.element_at(pv, i + 1).alias("p"), F.element_at(F.col("q"), i + 1).alias("sample"),
                                        (F.col("mean") + F.col("sd") * F.element_at(z, i + 1)).alias("normal")))
    return longf.select("column_name", "n", "mean", "sd", "skewness", "kurtosis",
                        k2_test(F.col("n").cast("double"), F.col("skewness"), F.col("kurtosis")).alias("t"),
                        qq.alias("qq_points")).select("column_name", "n", "mean", "sd", "skewness", "kurtosis",
                                                      "t.k2", "t.p_value", "qq_points")


# --- explaining property values --------------------------------------------------------------------

VALUE_TERMS = ["LOAN", "MORTDUE", "YOJ", "DEROG", "DELINQ", "CLAGE", "NINQ", "CLNO", "DEBTINC"]
VALUE_MODEL = ("term string, coefficient double, std_error double, t double, p double, vif double, n bigint, adjusted_r2 double")


def explain_value(loans: DataFrame, residuals: str | None = None) -> DataFrame:
    """A linear model of the logarithm of the property value, one row per term that is neither collinear nor insignificant.

    The residual of every loan used is written to the folder ``residuals``. Fewer than 11 complete loans give no rows.
    """
    complete = loans.withColumn("y", F.when(F.col("VALUE") > 0, F.log("VALUE"))).select("loan_id", "y", *VALUE_TERMS).na.drop()
    moments = Moments(complete, VALUE_TERMS, "y")
    spark = loans.sparkSession
    if moments.n < 11:
        return spark.createDataFrame([], VALUE_MODEL)
    fit = drop_terms(moments, VALUE_TERMS)
    fitted = sum((F.lit(b) * F.col(c) for b, c in zip(fit.coefficient[1:], fit.terms)), F.lit(fit.coefficient[0]))
    if residuals:
        complete.select("loan_id", (F.col("y") - fitted).alias("residual")).write.parquet(residuals)
    rows = zip(["intercept", *fit.terms], fit.coefficient, fit.std_error, fit.t, fit.p, [None, *fit.vif])
    return spark.createDataFrame([(*r, moments.n, fit.adjusted_r2) for r in rows], VALUE_MODEL)


def property_value_regression(spark: SparkSession, base: str) -> DataFrame:
    """What explains a property's value: coefficients, tests and collinearity; residuals go to a side table."""
    return explain_value(loans_once(spark, base), fresh_path(spark, "value_residuals"))
