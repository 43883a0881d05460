"""Toxicity scores of texts whose offensive words may be disguised.

A disguised word ("1d10t", "i.d.i.o.t", "iiidiot") is read as a noisy channel: every character opens the
letters it may stand for, and a Viterbi search under a character language model picks the likeliest word in
that lattice. In letters set apart ("y o u i d i o t") it also places the word breaks. Restored and plain words are then matched with word beginnings learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.tables import read_table

#: Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
         "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
_LEADING, _TRAILING = re.compile(r"^[^\w@$]+"), re.compile(r"(?<!\W)\W+$")
_DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[0-9@$!|+€*]|.*([^\W\d_])\1\1|(?:\w[.\-_*~]+){2,}\w$)", re.S)
_STRETCHED = re.compile(r"(.)\1\1")
#: Letters set apart by one blank or punctuation mark each.
_SPACED = re.compile(r"(?<!\w)[\w@$!|](?:[^\w\n@$!|][\w@$!|]){2,}(?!\w)")
#: Punctuation that neither stands for a letter nor hides between letters.
_BETWEEN = re.compile(r"[^\w@$!|+€*.~-]+")
PREFIXES = range(3, 8)
#: Lengths of the character n-grams of the language model.
ORDERS = (1, 2, 3, 4)


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels never train a model: a fixed third by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated character n-grams of words; ``^`` opens and ``$`` closes a word."""

    counts: dict[str, float]
    total: float

    def logp(self, before: str, c: str) -> float:
        p = (self.counts.get(c, 0) + 0.1) / (self.total + 10)
        for context in (before[-k:] for k in ORDERS[:-1]):
            n = self.counts.get(context + "·", 0)
            p = (self.counts.get(context + c, 0) + 2 * p) / (n + 2)
        return math.log(p)

    def restore(self, token: str, beam: int = 64, breaks: bool = False) -> list[str]:
        """The likeliest word behind ``token``, or the likeliest words if it may have ``breaks``."""
        lattice = []
        for run in re.finditer(r"(.)\1*", token, re.S):
            c, n = run[1], len(run[0])
            options = SIGNS.get(c) or (c if c.isalpha() else "")
            if options:
                spelled = [o * k for o in options for k in range(min(n, 2), 0, -1)] if n != 2 else [o * 2 for o in options]
                if breaks:
                    spelled += [f"{o} {o}" for o in options if n > 1]
                    spelled += [f"{o} " for o in spelled]
                lattice.append(spelled)
        # Each state links back to the one before, so that long tokens take time in proportion to their length.
        best: dict[str, tuple[float, tuple]] = {"^": (0.0, ())}
        for options in [*lattice, ["$"]]:
            new: dict[str, tuple[float, tuple]] = {}
            for end, (p, path) in best.items():
                for option in options:
                    q, context = p, end
                    for c in option:
                        q += self.logp(context, "$" if c == " " else c)
                        context = "^" if c == " " else (context + c)[-ORDERS[-2]:]
                    if context not in new or q > new[context][0]:
                        new[context] = (q, (path, option))
            best = dict(sorted(new.items(), key=lambda x: -x[1][0])[:beam])
        path, found = max(best.values(), key=lambda x: x[0])[1][0], []
        while path:
            path, option = path
            found.append(option)
        return "".join(reversed(found)).split()


def character_model(words: DataFrame, disguised: dict[str, int]) -> CharacterModel:
    """Trained on the rows (word, n). The counts are bounded by the alphabet to the power of the longest n-gram.

    Words that people disguise are mostly those in ``disguised``, so these get as much weight as all others.
    """
    def grams(w: str) -> list[str]:
        w = f"^{w}$"
        return [w[i:i + k] for k in ORDERS for i in range(len(w) - k + 1)]

    spelled = words.where("length(word) > 0").select("n", F.concat(F.lit("^"), "word", F.lit("$")).alias("w"))

    def parts(k: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length("w") - (k - 1), F.lit(1))), lambda i: F.substring("w", i, F.lit(k)))

    rows = spelled.select("n", F.explode(F.flatten(F.array(*map(parts, ORDERS)))).alias("gram")).groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").collect()
    plain = {r["gram"]: r["n"] for r in rows}
    special = Counter()
    for word, n in disguised.items():
        for gram in grams(word):
            special[gram] += n
    boost = plain.get("^", 1) / max(1, special["^"])
    counts: dict[str, float] = defaultdict(float)
    for part, weight in ((plain, 1.0), (special, boost)):
        for gram, n in part.items():
            counts[gram] += n * weight
            counts[gram[:-1] + "·"] += n * weight
    return CharacterModel(dict(counts), counts["·"])


def trimmed(token: str) -> str:
    """A token without the punctuation around it."""
    return _TRAILING.sub("", _LEADING.sub("", token))


def plain_words(text: str) -> set[str]:
    return {w for t in set(text.lower().split()) if (w := trimmed(t)).isalpha()}


def marks(word: str) -> list[str]:
    """Beginnings of a word, and the whole word with an end mark."""
    return [*(word[:k] for k in PREFIXES if len(word) >= k), word + "$"]


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: the share of toxic documents among those with a word that has this beginning."""

    characters: CharacterModel
    weights: dict[str, float]
    base: float

    def readings(self, token: str) -> Iterator[str]:
        """The words that a token of the text may hold."""
        if _SPACED.fullmatch(token):
            yield from self.characters.restore(token, breaks=True)
            return
        for part in _BETWEEN.split(token):
            part = trimmed(part)
            # Signs such as "." and "!" may belong to a disguise or stand between words.
            for word in {part, *re.split(r"[\W_]+", part)}:
                if len(word) < 3:
                    continue
                if word.isalpha() and not _STRETCHED.search(word):
                    yield word
                elif _DISGUISED.match(word):
                    yield from self.characters.restore(word)

    def evidence(self, token: str) -> set[str]:
        """The marks of the lexicon that the words of a token carry, at most one for each word."""
        found = ([m for m in marks(word) if m in self.weights] for word in self.readings(token))
        return {max(m, key=self.weights.__getitem__) for m in found if m}

    def score(self, text: str, known: dict[str, set[str]]) -> float:
        """Chance that ``text`` is toxic. ``known`` remembers the tokens seen before."""
        text, found = text.lower(), set()
        for token in {*text.split(), *(m[0] for m in _SPACED.finditer(text))}:
            carried = known.get(token)
            if carried is None:
                if len(known) > 500_000:
                    known.clear()
                carried = known[token] = self.evidence(token)
            found |= carried
        return 1 - (1 - self.base) * math.prod(1 - self.weights[m] for m in found)


def train(documents: DataFrame, labels: DataFrame, least: int = 5) -> ToxicityModel:
    """Learn from all labelled documents outside the held-out third.

    A word beginning enters the lexicon if ``least`` toxic documents have it, each after another word, and
    documents with it are toxic nine times in ten. Words that merely come along in copies of a toxic document
    always follow the same word and stay out.
    """
    known = (labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    # Two passes read the labelled texts, which are shuffled only once. There may be as many labels as documents, so they are not broadcast.
    sample = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known.hint("merge"), "doc_id").select("text", "toxic").persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                n[int(toxic > 0)].update({m for w in plain_words(text) for m in marks(w)})
            both = list(n[0].keys() | n[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(both, pa.string()), *(pa.array([n[k][m] for m in both], pa.int64()) for k in (0, 1))],
                                             ["mark", "clean", "toxic"])

    seen = (sample.mapInArrow(count, "mark string, clean long, toxic long")
            .groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 1").persist())
    likely = {r["mark"]: r for r in seen.where((F.col("toxic") >= least) & (F.col("toxic") >= 9 * F.col("clean"))).collect()}

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for text in batch.column("text").to_pylist():
                tokens = text.lower().split()
                for before, token in zip(["", *tokens], tokens):
                    pairs.update((m, before) for m in marks(trimmed(token)) if m in likely)
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], ["mark", "before"])

    after = (sample.where("toxic > 0").select("text").mapInArrow(contexts, "mark string, before string").distinct()
             .groupBy("mark").agg(F.count("*").alias("n")).where(F.col("n") >= least).collect())
    sample.unpersist()
    found = {r["mark"]: likely[r["mark"]]["toxic"] for r in after if 2 * r["n"] >= likely[r["mark"]]["toxic"]}
    # Of beginnings that the same documents have, the longest says the most.
    weights = {m: n / (n + likely[m]["clean"] + 1) for m, n in found.items()
               if not any(len(o) > len(m) and o.startswith(m) and k == n for o, k in found.items())}
    words = seen.where("mark like '%$'").select(F.expr("substring(mark, 1, length(mark) - 1)").alias("word"), (F.col("clean") + F.col("toxic")).alias("n"))
    spelling = character_model(words, {m[:-1]: n for m, n in found.items() if m.endswith("$")})
    seen.unpersist()
    n = known.agg(F.count("*").alias("all"), F.count_if(F.col("toxic") > 0).alias("toxic")).first()
    return ToxicityModel(spelling, weights, 0.1 * (n["toxic"] + 0.5) / (n["all"] + 1))


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``documents`` with the chance of each whole text to be toxic; null and empty texts get the base rate."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[str]] = {}
        for batch in batches:
            scores = [shared.value.score(t or "", known) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, column])

    return documents.mapInArrow(score, T.StructType([*documents.schema, T.StructField(column, T.DoubleType())]))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, train(documents, read_table(spark, folder, "labels")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
