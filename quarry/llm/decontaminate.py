"""Benchmark passages in documents: a prefix-filtered set join of benchmark windows and documents.

A window is a run of consecutive words of a benchmark item. A document that holds it must hold its rarest
word shingle too, so windows and documents are joined on that one shingle. Each match fixes where the window
would start; matches that would run over either end of the document are dropped, the others are compared
word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import as_bytes, read_table, slices
from quarry.llm.words import shingles, words
from quarry.session import written

#: Bits of the filter that spares the join most shingles that no window has; its size does not depend on the data.
FILTER_BITS = 24
WIDTH = 3


def _span(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, a: int, b: int) -> str:
    return b" ".join(data[s:e].tobytes() for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())).lower().decode("utf-8", "replace")


def windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of every item: (item_id, n words, text, shingle hashes in order)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "text"):
            h, starts, ends, first = words(data, offsets)
            ids, out = part.column("item_id").to_pylist(), []
            for item, a, b in zip(ids, first[:-1].tolist(), first[1:].tolist()):
                n = min(size, b - a)
                for k in range(a, b - n + 1 if n else a):
                    s = shingles(h[k:k + n], np.array([0, n]), min(WIDTH, n))[0]
                    out.append((item, n, _span(data, starts, ends, k, k + n), s.view(np.int64).tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out) if out else [()] * 4, (pa.string(), pa.int32(), pa.string(), pa.list_(pa.int64())))], ["item_id", "n", "window", "tokens"])

    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), as_bytes())
    return rows.mapInArrow(cut, "item_id string, n int, window string, tokens array<long>").dropDuplicates(["item_id", "window"])


def _filter(tokens: DataFrame) -> np.ndarray:
    """Bitmap of the top ``FILTER_BITS`` bits of all ``token`` values; at most 2^(FILTER_BITS - 6) rows reach the driver."""
    slot = F.shiftrightunsigned("token", 64 - FILTER_BITS)
    rows = (tokens.groupBy(F.shiftright(slot, 6).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(token, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).collect())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for r in rows:
        bits[r["at"]] = r["bits"]
    return bits.view(np.uint64)


def _known(bits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    slot = tokens >> np.uint64(64 - FILTER_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def token_counts(documents: DataFrame, bits: np.ndarray, widths: list[int]) -> DataFrame:
    """How often each shingle that passes the filter occurs in all documents: (token, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches, "text"):
            h, _, _, first = words(data, offsets)
            found = [s[_known(bits, s)] for s in (shingles(h, first, w)[0] for w in widths)]
            token, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])

    return documents.select(as_bytes()).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("count"))


def candidates(documents: DataFrame, bits: np.ndarray, widths: list[int], size: int, row: Column | None = None) -> DataFrame:
    """One row per document: its words, and each shingle that passes the filter with the words around it."""
    kind = pa.list_(pa.struct([("token", pa.int64()), ("at", pa.int32()), ("begin", pa.int32()), ("context", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "text"):
            h, starts, ends, first = words(data, offsets)
            found: list[list] = [[] for _ in range(part.num_rows)]
            for w in widths:
                token, at = shingles(h, first, w)
                hit = _known(bits, token)
                token, at = token[hit], at[hit]
                of = np.searchsorted(first, at, "right") - 1
                for t, k, d in zip(token.view(np.int64).tolist(), at.tolist(), of.tolist()):
                    a, b = max(int(first[d]), k - size + w), min(int(first[d + 1]), k + size)
                    found[d].append({"token": t, "at": k - int(first[d]), "begin": a - int(first[d]), "context": _span(data, starts, ends, a, b)})
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), pa.array(np.diff(first)), pa.array(found, kind)],
                                             ["row", "doc_id", "n_words", "found"])

    number = F.monotonically_increasing_id() if row is None else row
    rows = documents.select(number.alias("row"), "doc_id", as_bytes())
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"row long, doc_id {doc_id}, n_words long, found array<struct<token:long,at:int,begin:int,context:string>>")


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = 13, share: int = 20, row: Column | None = None) -> DataFrame:
    """Words of each document that lie in a window of ``benchmark``: one row per row of ``documents``.

    A window has ``size`` words; an item of fewer words is one window. A document is ``contaminated`` if at
    least one word in ``share`` is hit. Null and empty texts have no words and are never hit; items without
    words have no window. Repeated items count once, repeated documents each get a row.
    ``row`` is a unique number of each row, by default a new one.
    """
    cut = written(windows(benchmark, size), "benchmark-windows")
    tokens = cut.select("item_id", "window", "n", F.posexplode("tokens").alias("offset", "token"))
    widths = sorted({min(WIDTH, r["n"]) for r in cut.select(F.least("n", F.lit(WIDTH)).alias("n")).distinct().collect()}) or [WIDTH]
    rarity = token_counts(documents, _filter(tokens), widths)
    # A window with a shingle that no document has cannot occur.
    prefix = written(tokens.join(rarity, "token", "left").groupBy("item_id", "window", "n")
                     .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "token")).alias("rarest"))
                     .where("rarest.count > 0").select("item_id", "window", "n", "rarest.offset", "rarest.token"), "rarest-shingles")
    docs = written(candidates(documents, _filter(prefix), widths, size, row), "shingle-matches")
    start = F.col("at") - F.col("offset")
    hits = (docs.select("row", "n_words", F.explode("found").alias("x")).select("row", "n_words", "x.*").join(prefix, "token")
            .where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
            .where(F.array_join(F.slice(F.split("context", " "), start - F.col("begin") + 1, F.col("n")), " ") == F.col("window"))
            .groupBy("row").agg(F.sort_array(F.collect_set(F.struct(start.alias("a"), (start + F.col("n")).alias("b")))).alias("spans"),
                                F.sort_array(F.collect_set("item_id")).alias("items")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, x: F.struct(
        (s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["end"]), F.lit(0))).alias("n"), F.greatest(s["end"], x["b"]).alias("end")))["n"]
    n_hit, items = F.coalesce(covered.cast("long"), F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return (docs.select("row", "doc_id", "n_words").join(hits, "row", "left")
            .select("row", "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
