"""Near-duplicate documents by SimHash: fingerprints linked by a self-join of binary tries.

Two fingerprints within ``max_bits`` differing bits agree wholly on all but ``max_bits`` of
``max_bits + 3`` bit blocks. Each fingerprint is therefore sent once per choice of agreeing blocks,
keyed by their value, and each task joins the trie of its fingerprints with itself: node pairs go down
together, add up the bits in which they differ and are dropped once they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import as_bytes, read_table
from quarry.operators.graph import connected_components
from quarry.session import written

SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority vote of the XXH64 bits of all word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], stops[:-1]))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), (stops[-n:] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for k in range(0, n, 4096):
        votes += np.unpackbits(hashes[k:k + 4096].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int = 3, row: Column | None = None) -> DataFrame:
    """(row, doc_id, fingerprint as a signed long) of every row of ``documents``; null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(np.array(marks, np.uint64).view(np.int64))],
                                             ["row", "doc_id", "fingerprint"])

    number = F.monotonically_increasing_id() if row is None else row
    rows = documents.select(number.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), as_bytes())
    return rows.mapInArrow(score, "row long, doc_id long, fingerprint long")


def _bits(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x).astype(np.int64)


def trie_pairs(keys: np.ndarray, free_bits: int, max_bits: int, stride: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of sorted ``keys`` that agree above ``free_bits`` and differ in at most ``max_bits`` below.

    A trie node is a range of the sorted keys with a common prefix. The frontier of node pairs goes down
    ``stride`` bits at a time; only pairs within the error budget are carried on.
    """
    def nodes(shift: int) -> tuple[np.ndarray, np.ndarray]:
        prefix = keys >> np.uint64(shift) if shift < 64 else np.zeros_like(keys)
        first = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1])))
        return prefix[first], first

    prefix, first = nodes(free_bits)
    size = np.diff(np.append(first, len(keys)))
    left = right = np.flatnonzero(size > 1)
    spent = np.zeros(len(left), np.int64)
    shift = free_bits
    while shift > 0:
        shift = max(0, shift - stride)
        child_prefix, child_first = nodes(shift)
        lo = np.searchsorted(child_first, first)
        n = np.diff(np.append(lo, len(child_first)))
        span = n[left] * n[right]
        pick = np.repeat(np.arange(len(left)), span)
        k = np.arange(len(pick)) - np.repeat(np.cumsum(span) - span, span)
        a, b = lo[left[pick]] + k // n[right[pick]], lo[right[pick]] + k % n[right[pick]]
        mask = np.uint64((1 << (free_bits - shift)) - 1)
        spent = _bits((child_prefix[a] ^ child_prefix[b]) & mask)
        keep = (a <= b) & (spent <= max_bits)
        left, right, first = a[keep], b[keep], child_first
    keep = left < right
    return left[keep], right[keep]


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (src, dst) that join all fingerprints within ``max_bits`` of each other.

    ``marks`` has one row per distinct ``fingerprint`` with its ``node`` id. Within a key, a spanning
    forest stands for the pairs: it reaches the same nodes with one link per node at most.
    """
    blocks = max_bits + 3
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    choices = list(combinations(range(blocks), 3))

    def rotated(choice: tuple[int, ...]):
        """The fingerprint with the chosen blocks moved to the top; the rest follows below."""
        out, at = F.lit(0).cast("long"), 64
        for k in [*choice, *(k for k in range(blocks) if k not in choice)]:
            width = cuts[k + 1] - cuts[k]
            at -= width
            part = F.shiftrightunsigned("fingerprint", 64 - cuts[k + 1]).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            out = out.bitwiseOR(F.shiftleft(part, at))
        return out

    free = [64 - sum(cuts[k + 1] - cuts[k] for k in c) for c in choices]
    copies = F.array(*[F.struct(F.lit(i).alias("choice"), rotated(c).alias("bits"),
                                F.shiftrightunsigned(rotated(c), free[i]).alias("key")) for i, c in enumerate(choices)])
    sent = (marks.select("node", F.explode(copies).alias("x")).select("node", "x.*")
            .repartition("choice", "key").sortWithinPartitions("choice", "key"))

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for choice, rows in frame.groupby("choice", sort=False):
            bits = rows["bits"].to_numpy().view(np.uint64)
            order = np.argsort(bits)
            a, b = trie_pairs(bits[order], free[choice], max_bits)
            node = rows["node"].to_numpy()[order]
            used, at = np.unique(np.concatenate((a, b)), return_inverse=True)
            root = _forest(len(used), at[:len(a)], at[len(a):])
            out.append(pd.DataFrame({"src": node[used], "dst": node[used[root]]})[root != np.arange(len(used))])
        return pd.concat(out)

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Joins batch by batch; the rows of the last key wait for the next batch."""
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame])
            open_key = (frame["choice"] == frame["choice"].iloc[-1]) & (frame["key"] == frame["key"].iloc[-1])
            rest, done = frame[open_key], frame[~open_key]
            if len(done):
                yield joined(done)
        if rest is not None and len(rest) > 1:
            yield joined(rest)

    return sent.mapInPandas(join, "src long, dst long")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2, row: Column | None = None) -> DataFrame:
    """(row, doc_id, fingerprint, component_id, kept) of every row of ``documents``.

    Documents share a component if they are reachable over fingerprints that differ in at most ``max_bits``
    bits. Its id is its smallest doc_id, or null if no member has one; exactly one row of it is ``kept``, the
    first with that id. Texts without words have fingerprint 0 and link like any other. ``row`` is a unique
    number of each row, by default a new one. An empty table gives an empty result.
    """
    marks = written(fingerprints(documents, shingle, row), "fingerprints")
    # Nulls sort last, so that a row without an id is kept only if no row of its component has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    nodes = written(marks.groupBy("fingerprint").agg(F.min("row").alias("node"), first), "distinct-fingerprints")
    label = connected_components(written(links(nodes, max_bits), "fingerprint-links"))
    found = (nodes.join(label, F.col("node") == F.col("id"), "left")
             .select(F.col("fingerprint").alias("mark"), F.coalesce("label", "node").alias("component"), "first"))
    heads = found.groupBy("component").agg(F.min("first").alias("head"))
    return (marks.join(found.join(heads, "component").select("mark", "head"), F.col("fingerprint") == F.col("mark"))
            .select("row", "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("head.doc_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("kept")))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents: 3-word shingles, fingerprints within 2 bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=2).select("doc_id", "fingerprint", "component_id")
