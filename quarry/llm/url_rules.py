"""Allow and block rules for URLs, applied by a sort-merge range join.

A rule names a host and the beginning of a path and also holds for all subdomains. Written with its host's labels
in reverse, it is a prefix, and so an interval in sorted order. A URL is looked up once for each domain above it that
a rule can name. Rules and lookups are sorted together; a sweep keeps the rules that are open at each point on a stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table

#: Host, path and verdict of the rules for crawled pages.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
RULE_SCHEMA = "host string, path string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both are empty for null and where ``://`` is missing."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def _key(labels: Column, path: str) -> Column:
    """Labels from the top domain down, then the path; the first slash ends the host."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), F.col(path))


def matches(urls: DataFrame, rules: DataFrame, together: int = 10_000, most_parts: int = 4_000) -> DataFrame:
    """(host, path, rule, verdict) for the distinct (host, path) in ``urls`` that a rule fits; the longest rule wins.

    The sorted lookups are cut into parts of about ``together`` rows, and into no more than about ``most_parts``, at
    keys picked by hash. A rule is sent to all parts that its interval touches; only the few rules that enclose a cut
    go to more than one.
    """
    labels = F.reverse(F.split("host", "\\."))
    rules = rules.where("host IS NOT NULL AND verdict IS NOT NULL").withColumn("path", F.coalesce("path", F.lit("")))
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", _key(labels, "path"))
    deepest = rules.agg(F.max(F.size(labels))).first()[0] or 0
    above = F.transform(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(1, deepest)))), lambda n: F.slice("labels", 1, n))
    lookups = (urls.select("host", "path").distinct().withColumn("labels", labels)
               .select("host", "path", F.explode(above).alias("domain")).select("host", "path", _key(F.col("domain"), "path").alias("key")))
    every = max(together, lookups.count() // most_parts)
    cuts = np.array(sorted({r["key"] for r in lookups.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("key").collect()}), dtype=object)

    @F.pandas_udf("int")
    def part(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), "right"))

    # No text that starts with a rule's key sorts behind the key with the last code point after it.
    spread = F.sequence(part("key"), part(F.concat("key", F.lit("\U0010ffff"))))
    sorted_rows = (lookups.select(part("key").alias("part"), "key", "host", "path", F.lit(None).cast("string").alias("verdict"))
                   .union(rules.select(F.explode(spread), "key", "host", "path", "verdict"))
                   .repartition("part").sortWithinPartitions("part", "key", F.col("verdict").asc_nulls_last()))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "key", "host", "path", "verdict"]
        active: list[tuple[str, str, str]] = []
        now = None
        for batch in batches:
            found = []
            for number, key, host, path, verdict in zip(*(batch.column(c).to_pylist() for c in names)):
                if number != now:
                    active, now = [], number
                while active and not key.startswith(active[-1][0]):
                    active.pop()
                if verdict is not None:
                    active.append((key, host + path, verdict))
                elif active:
                    found.append((host, path, *active[-1][1:]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in range(4)], ["host", "path", "rule", "verdict"])

    # Lookups of one URL may meet rules of several domains; of equally long ones, that with the longer host wins.
    rank = F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)), "verdict")
    return (sorted_rows.mapInArrow(sweep, "host string, path string, rule string, verdict string")
            .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best")).select("host", "path", "best.*"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all subdomains if the URL's path starts
    with its path; the longest fitting rule decides, and where none fits ``rule`` is null and ``default`` holds. Rules
    without host or verdict are passed over, a null path counts as empty, and of rules for the same host and path the
    greater verdict stands, so "block" before "allow". Null URLs have an empty host and path. Repeated pages are all
    judged; other columns are not read; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    return urls.join(matches(urls, rules), ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the rules for crawled pages on every page."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, RULE_SCHEMA))
