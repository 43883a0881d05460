"""Exact deduplication as a stateful stream.

Rows enter a log on shared storage that gives each one a locator. A stream over the log keeps one state
entry per text digest on disk (RocksDB, no expiry): how many rows had it, and the smallest doc_id with the
locator of its text. Rows that hit a digest are then compared byte for byte with the text the entry
points to; rows that only share the digest form classes of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table
from quarry.session import fresh_path, written

#: State on disk, without space reserved ahead for each of the many small stores.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Copies compared with one copy of the kept text; larger groups get more copies of it.
BLOCK = 256


def normalised(text: str = "text") -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def first_rows(log: str, schema: str, spark: SparkSession, files_per_batch: int | None = None) -> DataFrame:
    """(digest, first, n): the first row, as (doc_id, row), and the number of rows of every digest in ``log``.

    The stream can stop and resume at any batch: each batch overwrites its own folder of changed entries.
    """
    state = fresh_path(spark, "digest-state")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Nulls sort last, so that a row without an id is kept only if no row of its class has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    entries = reader.parquet(log).groupBy("digest").agg(first, F.count("*").alias("n"))

    def changed(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/changed/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        (entries.writeStream.outputMode("update").foreachBatch(changed).trigger(availableNow=True)
         .option("checkpointLocation", f"{state}/checkpoint").start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return (spark.read.schema(entries.schema).parquet(f"{state}/changed/*")
            .groupBy("digest").agg(F.min("first").alias("first"), F.max("n").alias("n")))


def logged(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The rows of ``documents`` in a log on shared storage, in the struct ``doc``, with locator ``row`` and text digest."""
    row = F.monotonically_increasing_id().alias("row")
    return written(documents.select(row, F.col("doc_id").alias("doc_id"), digest(normalised()).alias("digest"), F.struct("*").alias("doc")), "document-log")


def classes(log: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """(row, doc_id, digest, keep_row, keep_id, group_size) of every row of a log made by ``logged``."""
    spark, found = log.sparkSession, []
    pending = log.select("row", "doc_id", "digest")
    path = log.inputFiles()[0].rsplit("/", 1)[0] if log.inputFiles() else None
    text = log.select("row", normalised("doc.text").alias("text"))
    while path:
        state = first_rows(path, pending.schema, spark, files_per_batch)
        entry = state.select("digest", F.col("first.row").alias("keep_row"), F.col("first.doc_id").alias("keep_id"), "n")
        seen = written(pending.join(entry, "digest"), "digest-hits")
        # Compare each hit with the text at its entry's locator; a large group meets several copies of that text.
        blocks = F.ceil(F.col("n") / BLOCK)
        kept = (seen.where("row = keep_row and n > 1").join(text, "row")
                .select(F.col("row").alias("keep_row"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), F.col("text").alias("kept_text")))
        hits = (seen.where("row != keep_row").withColumn("block", F.pmod(F.xxhash64("row"), blocks)).join(text, "row")
                .join(kept, ["keep_row", "block"]))
        other = written(hits.where("text != kept_text").select("row", "doc_id", "digest"), "digest-collisions")
        same = seen.join(other.select("row"), "row", "left_anti")
        if other.isEmpty():
            found.append(same.select("row", "doc_id", "digest", "keep_row", "keep_id", F.col("n").alias("group_size")))
            break
        size = same.groupBy("keep_row").agg(F.count("*").alias("group_size"))
        found.append(same.join(size, "keep_row").select("row", "doc_id", "digest", "keep_row", "keep_id", "group_size"))
        pending, path = other, other.inputFiles()[0].rsplit("/", 1)[0]
    if not found:
        return pending.select("*", F.col("row").alias("keep_row"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_copies(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without later copies of a text: of equal texts, the smallest doc_id stays.

    Texts are equal if they are identical once each run of white space is one space; null counts as empty.
    Of rows that share text and doc_id exactly one stays.
    """
    log = logged(documents)
    keep = classes(log).where("row = keep_row").select("row")
    return log.join(keep, "row", "left_semi").select("doc.*")


def exact_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of equal texts of every document and whether the document is the one kept."""
    log = logged(read_table(spark, folder, "documents").select("doc_id", "text"))
    return classes(log).select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))
