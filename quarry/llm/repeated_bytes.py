"""Long repeated passages, byte by byte, found by a distributed merge sort of text suffixes.

A passage of ``size`` bytes repeats if its bytes start anywhere earlier. To sort few suffixes, every passage is
stood for by its anchor: of all short strings in it, the one with the smallest hash. Equal passages have the
same anchor at the same place, and neighbouring passages mostly share theirs. Suffixes at anchors that occur
once are left out; the others leave each task as sorted, front-coded runs. The runs are merged by loser trees
that know how much of each suffix agrees with the last one written and never compare those bytes again.
Suffixes that meet at one anchor are then compared passage by passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import as_bytes, read_table, slices
from quarry.llm.words import mix, powers
from quarry.session import written

#: Bytes of an anchor; passages are at least so long.
ANCHOR = 32
#: Suffixes that one merge takes in on average.
MERGED = 200_000


def anchors(data: np.ndarray, offsets: np.ndarray, size: int, block: int = 1 << 20) -> tuple[np.ndarray, ...]:
    """Anchors of all passages: hash, position, first and last start of the passages that each stands for."""
    width, out = size - ANCHOR + 1, []
    for lo in range(0, max(0, len(data) - size + 1), block):
        part = data[lo:lo + block + size - 1]
        power, inverse = powers(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=total[1:])
        gram = mix((total[ANCHOR:] - total[:-ANCHOR]) * inverse[:len(part) - ANCHOR + 1])
        # The smallest hash wins, then the leftmost place.
        rank = (gram & np.uint64(~((1 << 21) - 1) & ((1 << 64) - 1))) | np.arange(len(gram), dtype=np.uint64)
        low, reach = rank, 1
        while reach * 2 <= width:
            low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
        if reach < width:
            low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:])
        at = (low & np.uint64((1 << 21) - 1)).astype(np.int64)
        start = np.arange(len(at)) + lo
        whole = np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, start + size - 1, "right")
        at, start = at[whole], start[whole]
        if len(at):
            new = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
            out.append((gram[at[new]], at[new] + lo, start[new], start[np.append(new[1:], len(at)) - 1]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def repeated_anchors(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, spots) with the anchors of each document that occur more than once in all texts.

    A spot packs the anchor's place with its distance to the first and last passage it stands for.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "text"):
            gram, at, first, last = anchors(data, offsets, size)
            of = np.searchsorted(offsets, at, "right") - 1
            spot = ((at - offsets[of]) << 20) | ((at - first) << 10) | (last - first)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(of)), pa.array(gram.view(np.int64)), pa.array(spot)], ["doc_id", "gram", "spot"])

    found = texts.select("doc_id", "text").mapInArrow(find, "doc_id long, gram long, spot long")
    # Counts are added up before the shuffle and rows are only filtered by them, so a frequent anchor fills no task.
    repeated = written(found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "repeated-grams")
    return found.join(repeated, "gram", "left_semi").groupBy("doc_id").agg(F.collect_list("spot").alias("spots"))


def _common(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, which agree on ``start`` bytes."""
    n = min(len(a), len(b))
    if a[start:n] == b[start:n]:
        return n
    x = int.from_bytes(a[start:n], "little") ^ int.from_bytes(b[start:n], "little")
    return start + ((x & -x).bit_length() - 1) // 8


FIELDS = ["common", "length", "rest", "left_length", "left", "doc_id", "digest", "at"]


_CODEC = pa.Codec("zstd")


def write_run(suffixes: list[tuple]) -> list[bytes]:
    """A sorted run of (suffix, left, doc_id, digest, at), each suffix without what it shares with the one before."""
    suffixes.sort()
    common = [0, *(_common(a[0], b[0], 0) for a, b in zip(suffixes, suffixes[1:]))]
    rest = [s[0][c:] for s, c in zip(suffixes, common)]
    return [np.array(common, np.uint16).tobytes(), np.array([len(r) for r in rest], np.uint16).tobytes(), _CODEC.compress(b"".join(rest), asbytes=True),
            np.array([len(s[1]) for s in suffixes], np.uint16).tobytes(), _CODEC.compress(b"".join(s[1] for s in suffixes), asbytes=True),
            *(np.array([s[k] for s in suffixes], np.int64).tobytes() for k in (2, 3, 4))]


def read_run(run: dict) -> Iterator[tuple]:
    """The entries of a run, each with the length it shares with the one before: (common, suffix, left, doc_id, digest, at)."""
    sizes = [np.frombuffer(run[k], np.uint16).tolist() for k in ("common", "length", "left_length")]
    places = [np.frombuffer(run[k], np.int64).tolist() for k in ("doc_id", "digest", "at")]
    rest, lefts = (_CODEC.decompress(run[k], sum(n), asbytes=True) for k, n in (("rest", sizes[1]), ("left", sizes[2])))
    suffix = b""
    ends = accumulate(sizes[1]), accumulate(sizes[2])
    for common, n, left, end, left_end, *place in zip(*sizes, *ends, *places):
        suffix = suffix[:common] + rest[end - n:end]
        yield common, suffix, lefts[left_end - left:left_end], *place


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """All entries in order, each with the length it shares with the entry before it.

    Inner nodes of the tree keep the loser of their match. The heads of all runs know how many bytes they share
    with the last entry written: the one that shares more comes first, and only equals are compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(r, None) for r in runs] + [None] * (size - len(runs))
    heads = [h and (0, *h[1:]) for h in heads]

    def match(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows what it shares with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if x[0] != y[0]:
            return (a, b) if x[0] > y[0] else (b, a)
        common = _common(x[1], y[1], x[0])
        win, lose = (a, b) if x[1][common:common + 1] <= y[1][common:common + 1] else (b, a)
        heads[lose] = (common, *heads[lose][1:])
        return win, lose

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + size) // 2
        while node:
            best, losers[node] = match(best, losers[node])
            node //= 2


def repeats(merged: Iterator[tuple], size: int) -> Iterator[tuple[int, int, int, int]]:
    """(doc_id, digest, start, end) of bytes in passages that start earlier, from suffixes in order.

    Only different surroundings of an anchor are kept in memory, not their copies.
    """
    first: dict[tuple[bytes, bytes], tuple] = {}

    def compare() -> Iterator[tuple]:
        if len(first) > 1:
            seen: set[bytes] = set()
            for (left, suffix), (doc_id, digest, at) in sorted(first.items(), key=lambda x: x[1]):
                text, start = left + suffix, at - len(left)
                for k in range(len(text) - size + 1):
                    passage = text[k:k + size]
                    if passage in seen:
                        yield doc_id, digest, start + k, start + k + size
                    else:
                        seen.add(passage)
        first.clear()

    for common, suffix, left, *place in merged:
        if common < ANCHOR:
            yield from compare()
        place, key = tuple(place), (left, suffix)
        earlier = first.get(key)
        if earlier is None or place < earlier:
            first[key] = place
        if earlier is not None:
            doc_id, digest, at = max(place, earlier)
            if place != earlier:
                yield doc_id, digest, at - len(left), at + len(suffix)
    yield from compare()


def _joined(found: Iterator[tuple]) -> Iterator[tuple]:
    """Neighbouring stretches of one text as one."""
    last = None
    for x in found:
        if last and last[:2] == x[:2] and last[2] <= x[2] <= last[3]:
            last = (*last[:3], max(last[3], x[3]))
        else:
            if last:
                yield last
            last = x
    if last:
        yield last


def repeated_spans(documents: DataFrame, size: int = 100) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every row: the maximal byte ranges covered by earlier passages, and the rest.

    Earlier is a smaller doc_id, or the same document further up; rows without a doc_id come last, rows that
    repeat a doc_id are ordered by a digest of their text, and copies of such a row count as one text. Null
    counts as empty. Passages are judged on the input, so overlapping repeats all count.
    """
    # Rows without an id get one from their text, so that they do not all share a key.
    late = F.col("digest").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    texts = (documents.select(F.col("doc_id").cast("long").alias("id"), as_bytes()).withColumn("digest", F.xxhash64("text"))
             .select(F.coalesce("id", late).alias("doc_id"), "id", "text", "digest"))
    marks = written(repeated_anchors(texts, size), "repeated-anchors")
    buckets = max(8, (marks.agg(F.sum(F.size("spots"))).first()[0] or 0) // MERGED + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list] = [[] for _ in range(buckets)]
        held = 0

        def flush() -> pa.RecordBatch:
            rows = [(k, *write_run(run)) for k, run in enumerate(runs) if run]
            for run in runs:
                run.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k == 0 else pa.binary()) for k, c in enumerate(zip(*rows))] if rows else
                                              [pa.array([], pa.int64()), *[pa.array([], pa.binary())] * len(FIELDS)], ["bucket", *FIELDS])

        for batch in batches:
            for doc_id, digest, text, spots in zip(*(batch.column(c) for c in ("doc_id", "digest", "text", "spots"))):
                text, place = text.as_py(), (doc_id.as_py(), digest.as_py())
                for spot in spots.as_py():
                    at, start = spot >> 20, (spot >> 20) - (spot >> 10 & 1023)
                    end = start + (spot & 1023) + size
                    # Rows that share a doc_id also get each other's anchors; those past the end are not theirs.
                    if end <= len(text):
                        suffix = text[at:end]
                        runs[int.from_bytes(sha256(suffix[:ANCHOR]).digest()[:6], "big") % buckets].append((suffix, text[start:at], *place, at))
                        held += 1
            if held > MERGED:
                yield flush()
                held = 0
        yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[dict] = []

        def result() -> pa.RecordBatch:
            found = list(_joined(repeats(merge_runs([read_run(r) for r in runs]), size)))
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(4)], ["doc_id", "digest", "start", "end"])

        for batch in batches:
            for row in batch.to_pylist():
                if runs and runs[0]["bucket"] != row["bucket"]:
                    yield result()
                    runs = []
                runs.append(row)
        if runs:
            yield result()

    binary = ", ".join(f"{f} binary" for f in FIELDS)
    found = (texts.join(marks, "doc_id").select("doc_id", "digest", "text", "spots").mapInArrow(send, f"bucket long, {binary}")
             .repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(merge, "doc_id long, digest long, start long, end long"))
    # Both joins of the texts are on doc_id alone and in one query, so that Spark shuffles the texts only once.
    spans = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(F.col("digest").alias("of"), "start", "end"))).alias("found"))
    mine = F.transform(F.filter("found", lambda x: x["of"] == F.col("digest")), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    merged = F.aggregate(mine, F.array().cast("array<struct<start:bigint,end:bigint>>"), lambda s, x: F.when(
        (F.size(s) > 0) & (F.element_at(s, -1)["end"] >= x["start"]),
        F.concat(F.slice(s, F.lit(1), F.size(s) - 1), F.array(F.struct(F.element_at(s, -1)["start"].alias("start"), F.greatest(F.element_at(s, -1)["end"], x["end"]).alias("end")))),
    ).otherwise(F.concat(s, F.array(x))))
    gaps = F.transform(F.sequence(F.lit(0), F.size("spans")), lambda k: F.struct(
        F.when(k == 0, F.lit(0)).otherwise(F.get("spans", k - 1)["end"]).alias("a"), F.coalesce(F.get("spans", k)["start"], F.length("text")).alias("b")))
    kept = F.aggregate(gaps, F.lit("").cast("binary"), lambda s, g: F.concat(s, F.substring("text", (g["a"] + 1).cast("int"), (g["b"] - g["a"]).cast("int"))))
    return (texts.join(spans, "doc_id", "left").withColumn("spans", F.coalesce(merged, F.array().cast("array<struct<start:bigint,end:bigint>>")))
            .select(F.col("id").alias("doc_id"), F.length("text").cast("long").alias("n_bytes"), "spans", kept.alias("kept")))


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat an earlier passage of 100 bytes, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
