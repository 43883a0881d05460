"""Fluency of documents under a stupid-backoff bigram model, computed with joins.

A word scores by how often it follows the word before it in other documents, or, if it never does, by how often it
occurs in them. So the counts of a document's own words are taken off first: no text vouches for itself.

The exploded bigrams of all documents meet their counts in partitions by hash. Common ones would crowd a few partitions,
so their counts go to the texts instead, in a table of bounded size. Bigrams with a word that no other document has need
no count. The others travel in arrays, one per stretch of text and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import as_bytes, read_table, slices
from quarry.llm.words import shingles, words
from quarry.session import written

#: Words and bigrams at most whose counts are sent to all tasks, 16 bytes each.
SENT = 1 << 21
#: Bytes of text counted and scored at a time; a bigram that occurs so often in one stretch counts as common.
COUNTED, SCORED, OFTEN = 1 << 22, 1 << 20, 5
#: Words whose bigrams share a partition, on average.
TOGETHER = 1 << 21


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their counts."""
    keys = np.sort(keys)
    new = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    return keys[new], np.diff(np.append(new, len(keys)))


def _in_text(of: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where each (text, key) occurs first, and for every place how often its key occurs in its text."""
    order = np.lexsort((keys, of))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (of[order][1:] != of[order][:-1])
    size = np.diff(np.append(np.flatnonzero(new), len(order)))
    counts = np.zeros(len(order), np.int64)
    counts[order] = np.repeat(size, size)
    return order[new], counts


class Counts:
    """A table of counts by hash, sorted so that many hashes can be looked up at once; 0 where a hash is missing."""

    def __init__(self, table: DataFrame):
        found = table.toArrow()
        keys, counts = found.column("key").to_numpy().view(np.uint64), found.column("n").to_numpy()
        order = np.argsort(keys)
        self.keys, self.counts = np.append(keys[order], np.uint64((1 << 64) - 1)), np.append(counts[order], 0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


def _counted(texts: DataFrame, width: int, least: int = 1, only: Broadcast | None = None) -> DataFrame:
    """(key, n) of the runs of ``width`` words with ``least`` occurrences in a stretch of text, or of those in ``only``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches, "text", COUNTED):
            h, _, _, first = words(data, offsets)
            keys, n = _distinct(h if width == 1 else shingles(h, first, width)[0])
            keep = n >= least if only is None else only.value.of(keys) > 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[keep].view(np.int64)), pa.array(n[keep])], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def score_fluency(documents: DataFrame, backoff: float = 0.4, sent: int = SENT, often: int = OFTEN) -> DataFrame:
    """(doc_id, n_words, logprob, perplexity) of every row of ``documents``.

    A word after another scores count(pair) / count(first word), both in the other documents; if no other document has
    the pair, ``backoff`` times the share of the word among all words. The first word of a text scores its share. A word
    that no other document has counts as seen once. Words are runs of letters and digits, A-Z lower-cased. Null and
    empty texts have no words, log-probability 0 and no perplexity; repeated rows are texts of their own. Scores of
    single pairs are kept in single precision.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", as_bytes())
    send = texts.sparkSession.sparkContext.broadcast
    vocabulary = written(_counted(texts, 1), "word-counts")
    total = vocabulary.agg(F.sum("n")).first()[0] or 1
    again = vocabulary.where("n > 1")
    complete = again.count() <= sent
    common_words = send(Counts(again if complete else again.orderBy(F.desc("n")).limit(sent)))
    candidates = send(Counts(_counted(texts, 2, often).orderBy(F.desc("n")).limit(sent)))
    common_pairs = send(Counts(_counted(texts, 2, only=candidates)))
    buckets = max(64, total // TOGETHER)

    def cut(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Words and distinct pairs of some texts, and how often each word occurs in its text and in others (-1: unknown)."""
        h, _, _, first = words(data, offsets)
        of = np.searchsorted(first, np.arange(len(h)), "right") - 1
        own = _in_text(of, h)[1]
        others = common_words.value.of(h)
        others = np.where(others > 0, others - own, 0 if complete else -1)
        pair, at = shingles(h, first, 2)
        once, times = _in_text(of[at], pair)
        start = np.unique(first[:-1][np.diff(first) > 0])
        return h, first, of, own, others, start, pair[once], times[once], at[once]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is known of each text, and in arrays by bucket the pairs that other documents may have too."""
        for part, data, offsets in slices(batches, "text", SCORED):
            _, first, of, _, others, start, pair, tf, at = cut(part, data, offsets)
            share = np.log(np.maximum(others, 1) / total)
            start = start[others[start] >= 0]
            sums = np.bincount(of[start], share[start], len(part))
            keep = (others[at] >= 0) & (others[at + 1] >= 0)
            pair, tf, at = pair[keep], tf[keep], at[keep]
            before, fallback = others[at], share[at + 1] + np.log(backoff)
            count = common_pairs.value.of(pair)
            seen = np.maximum(count - tf, 0)
            sums += np.bincount(of[at], tf * np.where(seen > 0, np.log(np.maximum(seen, 1) / np.maximum(before, 1)), fallback), len(part))
            away = (count == 0) & (before > 0) & (others[at + 1] > 0)
            gain = (-np.log(np.maximum(before, 1)) - fallback)[away].astype(np.float32)
            row, pair, tf = part.column("row").to_numpy(), pair[away], tf[away]
            bucket = ((pair >> np.uint64(8)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            used, ends = _distinct(bucket)
            ends = pa.array(np.concatenate(([0], np.cumsum(ends))), pa.int32())
            arrays = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (row[of[at[away]]], pair.view(np.int64), tf.astype(np.int32), gain)]
            n = len(part)
            yield pa.RecordBatch.from_arrays([pa.array(row), part.column("row"), part.column("doc_id"), pa.array(np.diff(first)), pa.array(sums), *[pa.nulls(n, x.type) for x in arrays]], names)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.nulls(len(used), pa.int64()), pa.nulls(len(used), part.column("doc_id").type), pa.nulls(len(used), pa.int64()),
                                              pa.nulls(len(used), pa.float64()), *arrays], names)

    names = ["bucket", "row", "doc_id", "n_words", "known", "rows", "pairs", "tfs", "gains"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    sent_rows = texts.mapInArrow(score, f"bucket long, row long, doc_id {kind}, n_words long, known double, rows array<long>, pairs array<long>, tfs array<int>, gains array<float>").repartition("bucket")
    # Texts come through as they are; a window over (bucket, pair) needs no further shuffle. Texts count as pairs of their own.
    single = sent_rows.select("bucket", "row", "doc_id", "n_words", "known", F.posexplode_outer("pairs").alias("k", "pair"), "rows", "tfs", "gains").select(
        "bucket", F.coalesce("row", F.get("rows", "k")).alias("row"), "doc_id", "n_words", "known", F.coalesce("pair", "row").alias("pair"), F.get("tfs", "k").alias("tf"), F.get("gains", "k").alias("gain"))
    seen = F.sum("tf").over(Window.partitionBy("bucket", "pair")) - F.col("tf")
    found = single.withColumn("seen", seen).select("row", "doc_id", "n_words", F.coalesce("known", F.when(F.col("seen") > 0, F.col("tf") * (F.log("seen") + F.col("gain"))), F.lit(0.0)).alias("logprob"))
    if not complete:
        found = found.unionByName(_rare_scores(texts, cut, again, total, backoff), allowMissingColumns=True)
    return found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("logprob").alias("logprob")).select(
        "doc_id", "n_words", "logprob", F.when(F.col("n_words") > 0, F.exp(-F.col("logprob") / F.col("n_words"))).alias("perplexity"))


def _rare_scores(texts: DataFrame, cut: Callable, again: DataFrame, total: int, backoff: float) -> DataFrame:
    """(row, logprob) of the first words and pairs with a word whose count was not sent; the counts are joined instead."""
    names = ["row", "pair", "tf", "first", *(f"{side}_{c}" for side in ("before", "after") for c in ("others", "key", "own"))]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "text", SCORED):
            h, _, of, own, others, start, pair, tf, at = cut(part, data, offsets)
            row, start = part.column("row").to_numpy(), start[others[start] < 0]
            keep = (others[at] < 0) | (others[at + 1] < 0)
            pair, tf, at = pair[keep], tf[keep], at[keep]

            def word(place: np.ndarray) -> list[np.ndarray]:
                return [others[place], h[place].view(np.int64), own[place]]

            for columns in ([row[of[start]], row[of[start]], np.ones_like(start), np.ones_like(start), *[np.zeros_like(start)] * 3, *word(start)],
                            [row[of[at]], pair.view(np.int64), tf, np.zeros_like(at), *word(at), *word(at + 1)]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    found = texts.mapInArrow(explode, ", ".join(f"{n} long" for n in names))
    found = found.withColumn("seen", F.when(F.col("first") == 1, 0).otherwise(F.sum("tf").over(Window.partitionBy("first", "pair")) - F.col("tf")))
    # One count is needed: that of the first word if the pair is seen elsewhere, else that of the second.
    others, key, own = (F.when(F.col("seen") > 0, F.col(f"before_{c}")).otherwise(F.col(f"after_{c}")) for c in ("others", "key", "own"))
    counted = found.select("row", "tf", "first", "seen", others.alias("others"), key.alias("key"), own.alias("own")).join(again, "key", "left")
    n = F.when(F.col("others") >= 0, F.col("others")).otherwise(F.coalesce(F.col("n") - F.col("own"), F.lit(0)))
    unseen = F.when(F.col("first") == 1, 1.0).otherwise(backoff) * F.greatest(n, F.lit(1)) / total
    return counted.select("row", (F.col("tf") * F.log(F.when(F.col("seen") > 0, F.col("seen") / F.greatest(n, "seen")).otherwise(unseen))).alias("logprob"))


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability and perplexity of every document."""
    return score_fluency(read_table(spark, folder, "documents"))
