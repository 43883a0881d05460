"""Writing tables so that reruns and restarts leave the same result.

Two patterns cover the load jobs:

* ``upsert_snapshot`` — a keyed table kept as numbered snapshots plus a ``_CURRENT`` pointer. A load
  merges the new rows into the current snapshot, writes the next snapshot and only then moves the
  pointer. A stop during the write leaves the pointer on the old, complete snapshot; the rerun writes
  the same next snapshot again.
* ``merge_partitions`` — an append-style table partitioned by a date. Only rows whose key is not stored
  yet are appended; stored files are never rewritten. A load that stops midway cannot lose earlier rows,
  and its rerun adds what is missing. Partitions the batch does not touch are never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import path_exists, read_text, write_text

POINTER = "_CURRENT"


def current_snapshot(spark: SparkSession, target: str) -> str | None:
    name = read_text(spark, f"{target}/{POINTER}")
    return f"{target}/{name.strip()}" if name else None


def read_current(spark: SparkSession, target: str, schema=None) -> DataFrame | None:
    path = current_snapshot(spark, target)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def upsert_snapshot(spark: SparkSession, target: str, rows: DataFrame, merge) -> DataFrame:
    """Merge ``rows`` into the keyed table at ``target``; ``merge(old_or_None, rows)`` returns the new table."""
    cur = current_snapshot(spark, target)
    old = spark.read.schema(rows.schema).parquet(cur) if cur else None
    merged = merge(old, rows)
    n = int(cur.rsplit("v", 1)[-1]) + 1 if cur else 1
    nxt = f"v{n:06d}"
    merged.write.mode("overwrite").parquet(f"{target}/{nxt}")
    write_text(spark, f"{target}/{POINTER}", nxt)
    return spark.read.parquet(f"{target}/{nxt}")


def merge_partitions(spark: SparkSession, target: str, rows: DataFrame, key: Sequence[str], part_col: str) -> None:
    """Add ``rows`` to the table at ``target`` partitioned by ``part_col``; a key already stored is not added again."""
    key = list(key)
    rows = rows.dropDuplicates(key)
    if path_exists(spark, target):
        stored = spark.read.schema(rows.schema).parquet(target).select(*dict.fromkeys([part_col, *key]))
        touched = rows.select(part_col).distinct()
        rows = rows.join(stored.join(touched, part_col, "left_semi").select(*key), key, "left_anti").select(*rows.columns)
    # One file for a small date, several for a date that holds much of the batch.
    rows.hint("rebalance", part_col).write.mode("append").partitionBy(part_col).parquet(target)


def write_quarantine(rows: DataFrame, target: str) -> None:
    """Keep the rejected ``rows`` of a load beside those of other loads, under ``<target>_quarantine``.

    The folder is named after the rows, so a load that runs again replaces its own rejects only.
    """
    mark = rows.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*rows.columns)).alias("digest")).first()
    if mark["n"]:
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}_quarantine/load={mark['digest'] % (1 << 64):016x}")
