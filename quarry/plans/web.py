"""Web analytics: market and language of each session row from its landing page, and daily market totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load

# Market codes recognised in the first path segment of a landing page.
MARKET_CODES = ["es", "it", "nl"]
CUTOVER = dt.date(2023, 3, 27)
WEB_DATASET = "analytics_abc"
DEFAULT_MARKET = "es"

# First path segment after the host, ignoring scheme, "www.", query string and fragment.
FIRST_SEGMENT = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*/([^/?#]*)"


def first_segment(url: Column) -> Column:
    return F.lower(F.trim(F.regexp_extract(url, FIRST_SEGMENT, 1)))


def market_columns(df: DataFrame, cutover: dt.date = CUTOVER, codes=None, default: str = DEFAULT_MARKET) -> DataFrame:
    """Add ``market_code`` and ``language`` by the landing-page rule with its fallbacks."""
    codes = codes or MARKET_CODES
    seg = first_segment(F.col("landing_page"))
    parts = F.split(seg, "-", 2)
    first = parts.getItem(0)
    second = F.when(F.size(parts) > 1, parts.getItem(1))

    def is_code(c: Column) -> Column:
        return F.coalesce(c.isin(codes), F.lit(False))

    app_market = F.lower(F.element_at(F.split(F.col("app_market"), "/"), -1))
    market = (F.when(is_code(second), second).when(is_code(first), first).otherwise(app_market))
    language = (F.when(is_code(first), first).when(is_code(second), second)
                .otherwise(F.lower(F.col("app_language"))))
    eligible = (F.col("dataset") == F.lit(WEB_DATASET)) & (F.col("event_date") >= F.lit(cutover))
    return df.withColumns({
        "market_code": F.when(eligible, market).otherwise(F.lit(default)),
        "language": F.when(eligible, language).otherwise(F.lit(default)),
    })


def compute_session_market(sessions: DataFrame) -> DataFrame:
    return market_columns(sessions).select("event_date", "dataset", "landing_page", "ga_campaigns", "ga_sessions",
                                           "market_code", "language")


def session_market(spark: SparkSession, base: str) -> DataFrame:
    """Every web analytics row with its market and language."""
    return compute_session_market(load(spark, base, "web_sessions"))


def compute_market_daily_sessions(sessions: DataFrame) -> DataFrame:
    return (market_columns(sessions).groupBy("event_date", "market_code")
            .agg(F.sum("ga_sessions").cast("bigint").alias("sessions"),
                 F.sum("ga_transactions").cast("bigint").alias("transactions"),
                 F.sum("ga_transactions_revenue").alias("revenue")))


def market_daily_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Daily sessions, transactions and revenue per market."""
    return compute_market_daily_sessions(load(spark, base, "web_sessions"))


MARKET_SQL = r"""
seg AS (
  SELECT *, lower(trim(regexp_extract(landing_page, '^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*/([^/?#]*)', 1))) AS s
  FROM web_sessions),
parts AS (SELECT *, split_part(s, '-', 1) AS p1,
                 CASE WHEN strpos(s, '-') > 0 THEN substr(s, strpos(s, '-') + 1) END AS p2 FROM seg),
m AS (
  SELECT *,
    CASE WHEN dataset = 'analytics_abc' AND event_date >= DATE '2023-03-27' THEN
      CASE WHEN p2 IN ('es', 'it', 'nl') THEN p2 WHEN p1 IN ('es', 'it', 'nl') THEN p1
           ELSE lower(string_split(app_market, '/')[-1]) END
    ELSE 'es' END AS market_code,
    CASE WHEN dataset = 'analytics_abc' AND event_date >= DATE '2023-03-27' THEN
      CASE WHEN p1 IN ('es', 'it', 'nl') THEN p1 WHEN p2 IN ('es', 'it', 'nl') THEN p2
           ELSE lower(app_language) END
    ELSE 'es' END AS language
  FROM parts)"""

SESSION_MARKET_SQL = f"""
WITH {MARKET_SQL}
SELECT event_date, dataset, landing_page, ga_campaigns, ga_sessions, market_code, language FROM m
"""

MARKET_DAILY_SESSIONS_SQL = f"""
WITH {MARKET_SQL}
SELECT event_date, market_code, CAST(sum(ga_sessions) AS BIGINT) AS sessions,
       CAST(sum(ga_transactions) AS BIGINT) AS transactions, sum(ga_transactions_revenue) AS revenue
FROM m GROUP BY event_date, market_code
"""
