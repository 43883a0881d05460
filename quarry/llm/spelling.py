"""Spelling variants: words of a corpus grouped under the more frequent word one edit away.

Every word's edits are probed against Bloom filters of the vocabulary, one range per word length. Only edits that a
filter lets through are joined to the vocabulary, which removes the filter's errors. Of two words one letter apart,
the longer one finds the other by a deletion, and at equal length the one with the smaller letter by a replacement,
so insertions need not be tried.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import as_bytes
from quarry.llm.words import mix, powers
from quarry.session import written

WORD = re.compile("[a-zÀ-ÿ]+")
#: Letters and bytes that one task works on at a time; words one filter takes in (16 bits each, 32 MB in all).
CHUNK, FILTERED = 1 << 20, 1 << 24


def vocabulary(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n, size, key) of the words with ``min_length`` letters and ``min_count`` occurrences; ``key`` is a hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def result() -> pa.RecordBatch:
            long = [(w, n) for w, n in seen.items() if len(w) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # Lower-casing bytes changes A-Z alone.
                seen.update(WORD.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(seen) > CHUNK:
                    yield result()
                    seen.clear()
        yield result()

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            keys, sizes = np.zeros(len(words), np.uint64), np.array([len(w) for w in words], np.int64)
            for rows, letters in _by_size(words, sizes):
                keys[rows] = mix(_sums(letters)[:, -1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), pa.array(keys.view(np.int64))], ["word", "n", "size", "key"])

    counts = documents.select(as_bytes()).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return counts.mapInArrow(key, "word string, n long, size long, key long")


def _by_size(words: list[str], sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length as rows of a matrix of code points, with their places in ``words``."""
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        step = max(1, CHUNK // (64 * int(size)))
        for part in np.split(rows, range(step, len(rows), step)):
            yield part, np.array([words[k] for k in part], f"U{size}").view(np.uint32).reshape(len(part), size).astype(np.uint64)


def _sums(letters: np.ndarray) -> np.ndarray:
    """Hash sums of all beginnings of the words; the last column stands for the whole words."""
    power = powers(letters.shape[1] + 1)[0]
    out = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(letters * power[1:letters.shape[1] + 1], axis=1, out=out[:, 1:])
    return out


def edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(place, new length, row, letter, key) of all deletions (letter 0) and replacements by a greater letter of ``alphabet``."""
    sums, size = _sums(letters), letters.shape[1]
    power, inverse = powers(size + 1)
    for k in range(size):
        # Deleting any letter of "ss" gives the same word; the last one stands for all.
        row = np.flatnonzero(letters[:, k] != letters[:, k + 1]) if k + 1 < size else np.arange(len(letters))
        yield k, size - 1, row, np.zeros(len(row), np.uint64), mix(sums[row, k] + (sums[row, -1] - sums[row, k + 1]) * inverse[1])
        row, letter = np.nonzero(alphabet[None, :] > letters[:, k, None])
        letter = alphabet[letter]
        yield k, size, row, letter, mix(sums[row, -1] + (letter - letters[row, k]) * power[k + 1])


def _place(key: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of a filter of ``cells`` 64-bit cells for each key, and the five bits that the key sets there."""
    bits = np.zeros(len(key), np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << ((key >> np.uint64(6 * k)) & np.uint64(63))
    return ((key >> np.uint64(32)) % np.maximum(cells, np.uint64(1))).astype(np.int64), bits


def passes(counts: dict[int, int], most: int) -> list[dict[int, tuple[int, int]]]:
    """Word lengths dealt to passes of about ``most`` words: {length: (part, parts)}; a length beyond that goes in parts."""
    out: list[dict[int, tuple[int, int]]] = [{}]
    room = most
    for size, n in sorted(counts.items()):
        parts = -(-n // most)
        for part in range(parts):
            if n // parts > room or size in out[-1]:
                out.append({})
                room = most
            out[-1][size] = (part, parts)
            room -= n // parts
    return out


def near_words(words: DataFrame, filtered: int = FILTERED) -> DataFrame:
    """Pairs (a, an, b, bn) of vocabulary words that differ by one inserted, deleted or replaced letter, each once.

    The filters sent to all tasks hold at most about ``filtered`` words, two bytes each; a larger vocabulary goes
    through in several passes, so their size does not grow with the corpus.
    """
    spark = words.sparkSession
    counts = {r["size"]: r["n"] for r in words.groupBy("size").agg(F.count("*").alias("n")).collect()}
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect() if r[0]), np.uint64)
    candidates = None
    for sizes in passes(counts, filtered):
        if not sizes:
            break
        longest = max(sizes) + 2
        part, parts, cells = (np.zeros(longest, np.uint64) for _ in range(3))
        for size, (k, n) in sizes.items():
            part[size], parts[size], cells[size] = k, n, -(-counts[size] // (4 * n))
        first = np.concatenate(([0], np.cumsum(cells))).astype(np.int64)

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                key, size = batch.column("key").to_numpy().view(np.uint64), batch.column("size").to_numpy()
                inside = size < longest
                key, size = key[inside], size[inside]
                mine = (parts[size] > 0) & (key % np.maximum(parts[size], np.uint64(1)) == part[size])
                cell, bits = _place(key[mine], cells[size[mine]])
                yield pa.RecordBatch.from_arrays([pa.array(cell + first[size[mine]]), pa.array(bits.view(np.int64))], ["cell", "bits"])

        filled = words.select("key", "size").mapInArrow(fill, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        table = np.zeros(int(first[-1]), np.uint64)
        table[filled["cell"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(table)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, keys, size = batch.column("word").to_pylist(), batch.column("key").to_numpy(), batch.column("size").to_numpy()
                near = np.flatnonzero(size < longest + 1)
                near = near[(parts[np.minimum(size[near], longest - 1)] > 0) | (parts[size[near] - 1] > 0)]
                hits: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
                for rows, letters in _by_size([texts[k] for k in near], size[near]):
                    for k, target, row, letter, key in edits(letters, alphabet):
                        if target >= longest or not parts[target]:
                            continue
                        cell, bits = _place(key, cells[target])
                        hit = ((shared.value[cell + first[target]] & bits) == bits) & (key % parts[target] == part[target])
                        hits.append((keys[near[rows[row[hit]]]], key[hit].view(np.int64), np.full(int(hit.sum()), k), letter[hit].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*hits)], ["source", "target", "at", "letter"])

        found = written(words.select("word", "key", "size").mapInArrow(probe, "source long, target long, at long, letter long"), "probed-edits")
        shared.unpersist()
        candidates = found if candidates is None else candidates.union(found)
    if candidates is None:
        return words.select(*(F.col(c).alias(d) for c, d in (("word", "a"), ("n", "an"), ("word", "b"), ("n", "bn")))).limit(0)
    # The join on hashes leaves few rows; the edit itself is then made and compared, so equal hashes do no harm.
    edited = F.expr("concat(substring(a, 1, int(at)), if(letter = 0, '', char(int(letter))), substring(a, int(at) + 2))")
    return (candidates.join(words.select(F.col("key").alias("target"), F.col("word").alias("b"), F.col("n").alias("bn")), "target")
            .join(words.select(F.col("key").alias("source"), F.col("word").alias("a"), F.col("n").alias("an")), "source")
            .where(edited == F.col("b")).select("a", "an", "b", "bn"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): the last word reached over forms, which must not run in circles.

    Every round doubles the steps taken, so long chains need few rounds.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = written(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def variant_groups(documents: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``min_length`` letters that occurs ``min_count`` times.

    Words are runs of Latin letters (up to U+00FF), A-Z lower-cased. A word's form is the most frequent word one edit
    away (ties: the first in code-point order) if that is at least ``ratio`` times as frequent. ``root`` follows forms
    to the last one and is the word itself if it has none. Null and empty texts have no words; repeated rows count
    each time; other columns are not read; an empty table gives no rows.
    """
    words = written(vocabulary(documents, min_length, min_count), "vocabulary")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("bn").alias("near_n")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("an").alias("near_n")))).alias("x")).select("x.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    chosen = (F.col("best.less") * -1 >= ratio * F.col("n"))
    rated = written(words.join(best, "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(chosen, -F.col("best.less")).alias("form_n")), "rated-words")
    return rated.join(roots(rated.where("form IS NOT NULL")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
