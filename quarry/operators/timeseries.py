"""Time-series operators on long (key, time, value) tables: resampling onto a calendar spine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_start(ts, freq: str):
    """Bucket label: 'D' day, 'W-MON' week ending Monday (right-labelled), 'W' week ending Sunday, 'M' month end."""
    d = F.to_date(ts)
    if freq == "D":
        return d
    if freq == "W-MON":
        return F.next_day(F.date_sub(d, 1), "Mon")
    if freq == "W":
        return F.next_day(F.date_sub(d, 1), "Sun")
    if freq == "M":
        return F.last_day(d)
    raise ValueError(freq)


def resample(df: DataFrame, ts: str, value: str, freq: str = "D", agg: str = "sum", keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate into calendar buckets; when time is the only key, empty buckets between the first and
    last bucket appear with 0 (the spine has one row per bucket, built from two numbers)."""
    fn = {"sum": F.sum, "mean": F.avg, "count": F.count, "max": F.max, "min": F.min}[agg]
    b = bucket_start(F.col(ts), freq)
    out = df.groupBy(*keys, b.alias("bucket")).agg(fn(value).alias(value))
    if keys:
        return out
    step = {"D": "INTERVAL 1 DAY", "W-MON": "INTERVAL 7 DAYS", "W": "INTERVAL 7 DAYS", "M": "INTERVAL 1 MONTH"}[freq]
    bounds = out.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi")).first()
    if bounds["lo"] is None:
        return out
    spark = df.sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr(step))).alias("bucket"))
    if freq == "M":
        spine = spine.select(F.last_day("bucket").alias("bucket"))
    return spine.join(out, "bucket", "left").select("bucket", F.coalesce(F.col(value), F.lit(0)).alias(value))
