"""Stretches of a text that repeat with a fixed period, found through a run-length grammar.

Recompression turns a text into a small grammar: blocks of one symbol and pairs of neighbours become new symbols,
in turn, until little is left. Equal passages are cut alike except at their ends, so the grammar tells in a few steps
how far two places agree. A run of period q holds a point of a grid with step 2q; each such point whose words agree
with those q further on is extended exactly, to both sides, by the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import as_bytes
from quarry.llm.words import mix

#: Words of a run at least, and how often its period fits in at least.
SHORTEST, REPEATS = 6, 4
#: Periods up to here are tried for many texts at once, longer ones text by text.
SHARED_PERIODS = 64


class Grammar:
    """A string of symbols and the levels above it, each with the phrases of the level below as its symbols."""

    def __init__(self, text: np.ndarray, stop: int):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, bool]] = []
        symbols, seed = text, 0
        while len(symbols) > stop:
            for blocks in (True, False):
                if blocks:
                    start = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
                    second = np.diff(np.append(start, len(symbols)))
                else:
                    seed += 1
                    right = mix(symbols.astype(np.uint64) * np.uint64(2 * seed + 1) + np.uint64(seed)) & np.uint64(1) > 0
                    pair, other = right[1:] & ~right[:-1], right[:-1] & ~right[1:]
                    pair = pair if pair.sum() >= other.sum() else other
                    start = np.flatnonzero(np.concatenate(([True], ~pair)))
                    second = np.where(np.append(pair, False)[start], np.append(symbols, 0)[start + 1] + 1, 0)
                phrase = np.zeros(len(symbols) + 1, np.int64)
                phrase[start[1:]] = 1
                phrase[-1] = 1
                self.levels.append((symbols, np.cumsum(phrase), np.append(start, len(symbols)), blocks))
                symbols = np.unique(symbols[start] * (second.max() + 1) + second, return_inverse=True)[1]
        self.top = symbols

    def agreement(self, i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from the gaps ``i`` and ``j`` on, to the right (``step`` 1) or to the left (-1).

        Both sides must meet a symbol that is unique in the string before its end.
        """
        back, first = int(step < 0), i
        i, j = i.copy(), j.copy()
        height = np.full(len(i), len(self.levels))
        live = np.arange(len(i))

        def advance(level: int, rows: np.ndarray) -> np.ndarray:
            """Moves ``rows`` over one equal symbol or the equal part of a block; returns which rows agreed."""
            symbols, phrase, start, blocks = self.levels[level] if level < len(self.levels) else (self.top, None, None, False)
            a, b = i[rows] - back, j[rows] - back
            same = symbols[a] == symbols[b]
            rows, a, b = rows[same], a[same], b[same]
            if blocks:
                n = np.minimum(*((x - start[phrase[x]] if back else start[phrase[x] + 1] - 1 - x) for x in (a, b))) + 1
            else:
                n = 1
            i[rows] += step * n
            j[rows] += step * n
            return same

        # Up, as long as both sides agree until they stand between two phrases.
        for level, (_, phrase, start, _) in enumerate(self.levels):
            rows, up = live, []
            while len(rows):
                a, b = phrase[i[rows]], phrase[j[rows]]
                between = (start[a] == i[rows]) & (start[b] == j[rows])
                i[rows[between]], j[rows[between]] = a[between], b[between]
                up.append(rows[between])
                rows = rows[~between]
                same = advance(level, rows)
                height[rows[~same]] = level
                rows = rows[same]
            live = np.concatenate(up) if up else live[:0]
        # Down again, over what the first unequal phrases have in common.
        for level in range(len(self.levels), -1, -1):
            rows = np.flatnonzero(height >= level)
            if level < len(self.levels):
                lower = rows[height[rows] > level]
                i[lower], j[lower] = self.levels[level][2][i[lower]], self.levels[level][2][j[lower]]
            while len(rows):
                rows = rows[advance(level, rows)]
        return step * (i - first)


def grid_points(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of the grid points that a run may hold; ``first`` bounds the texts in ``words``.

    A run of period q keeps it over 4q words or more, so some multiple of 2q in it is followed by 2q of its words.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def check(at: np.ndarray, period: np.ndarray | int) -> None:
        same = words[at] == words[at + period]
        at, period = at[same], period[same] if isinstance(period, np.ndarray) else np.full(int(same.sum()), period)
        same = (words[at + period] == words[at + 2 * period]) & (words[at + 1] == words[at + period + 1])
        found.append((at[same], period[same]))

    sizes = np.diff(first)
    longest = int(sizes.max(initial=0)) // REPEATS
    for q in range(1, min(longest, SHARED_PERIODS) + 1):
        check(np.arange(0, len(words) - 2 * q, 2 * q), q)
    for text in np.flatnonzero(sizes // REPEATS > SHARED_PERIODS):
        for k in range(0, int(sizes[text]) // SHARED_PERIODS, 2):
            period = np.arange(SHARED_PERIODS + 1, min(sizes[text] // REPEATS, (sizes[text] - 1) // (k + 2)) + 1)
            check(first[text] + k * period, period)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in order; ``first`` bounds the texts in the numbered ``words``."""
    at, period = grid_points(words, first)
    text = np.searchsorted(first, at, "right") - 1
    whole = at + 2 * period < first[text + 1]
    at, period, text = at[whole], period[whole], text[whole]
    if not len(at):
        return np.zeros((0, 4), np.int64)
    # Only texts with a candidate enter the grammar, each between two symbols of its own.
    used, text = np.unique(text, return_inverse=True)
    size = first[used + 1] - first[used]
    new = np.cumsum(size + 1) - size
    string = np.arange(int(new[-1] + size[-1]) + 1) + int(words.max()) + 1
    place = np.concatenate([np.arange(first[u], first[u + 1]) for u in used])
    string[place + np.repeat(new - first[used], size)] = words[place]
    grammar = Grammar(np.unique(string, return_inverse=True)[1], 4 * (len(used) + 1))
    at = at - first[used][text] + new[text]
    runs = np.zeros((0, 3), np.int64)
    low = 1
    while low <= period.max():
        # A point inside a run of a smaller period can only belong to that run again.
        order = runs[np.argsort(runs[:, 0], kind="stable")]
        reach = np.concatenate(([-1], np.maximum.accumulate(order[:, 1])))
        now = (period >= low) & (period < 2 * low)
        now &= reach[np.searchsorted(order[:, 0], at, "right")] <= at + 2 * period
        a, q = at[now], period[now]
        start = a - grammar.agreement(a, a + q, -1)
        end = a + q + grammar.agreement(a, a + q, 1)
        long = end - start >= np.maximum(SHORTEST, REPEATS * q)
        runs = np.concatenate((runs, np.unique(np.stack((start, end, q), 1)[long], axis=0)))
        low *= 2
    # The same stretch also has the multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(1)))[:len(runs)]]
    of = np.searchsorted(new, runs[:, 0], "right") - 1
    runs = np.stack((used[of], runs[:, 0] - new[of], runs[:, 1] - runs[:, 0], runs[:, 2]), 1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def periodic_runs(documents: DataFrame, together: int = 1 << 21) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``documents``, in any order.

    ``runs`` lists start, length and period, in words, of every stretch of at least six words that repeats its
    smallest period four times or more and that no neighbouring word extends. ``collapsed`` is the text without the
    repeats, its words joined by one space. Words end at white space. Null and empty texts have no runs and an empty
    rest; repeated rows and shared or missing ids are judged row by row; other columns are not read. About
    ``together`` bytes of text share one grammar; a longer text has its own.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        texts: list[list[bytes]] = []
        held = 0

        def result() -> pa.RecordBatch:
            number: dict[bytes, int] = {}
            words = np.fromiter((number.setdefault(w, len(number)) for text in texts for w in text), np.int64)
            first = np.cumsum([0, *map(len, texts)])
            runs = find_runs(words, first)
            cut = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            rest = [b" ".join(collapse(text, runs[a:b, 1:])) for text, a, b in zip(texts, cut, cut[1:])]
            fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(cut, pa.int32()), fields), pa.array(rest, pa.binary())],
                                              ["doc_id", "runs", "collapsed"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                texts.append((raw := text.as_py()).split())
                held += len(raw)
                if held > together:
                    yield result()
                    ids, texts, held = [], [], 0
        if ids:
            yield result()

    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), as_bytes()).mapInArrow(
        search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_summary(documents: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text, per document."""
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda s, x: F.when(x["length"] > s["length"], x).otherwise(s))
    listed = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    return periodic_runs(documents).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), digest(listed).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))

