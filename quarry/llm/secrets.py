"""Secrets in text: known formats, and strings that look random to a pair of character Markov models.

One model knows random strings, the other ordinary identifiers; both are counted from labelled samples. A
string is reported when the first explains it far better than the second. All work is done by Spark's own
text and array functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table

#: Known formats: kind, pattern, and the group whose length must reach the minimum.
FORMATS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SIGN = "[A-Za-z0-9+/_=-]"
#: Strings that may be random: whole runs of at least 20 signs.
CANDIDATE = f"(?<!{_SIGN}){_SIGN}{{20,}}+"


def spans(text: Column, pattern: str, kind: str, order: int, group: int = 0, least: int = 0) -> Column:
    """All matches as an array of (start, order, end, kind, value), in code points from 0, end exclusive."""
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), value.alias("value"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["whole"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(done["found"], F.array(found))).otherwise(done["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), step)["found"]
    return F.when(text.rlike(pattern), found).otherwise(empty)


def known_formats(text: Column) -> Column:
    return F.concat(*[spans(text, p, kind, k, group, least) for k, (kind, p, group, least) in enumerate(FORMATS)])


@dataclass(frozen=True)
class RandomnessModel:
    """``ratio``: log of P(next | sign) in random strings over that in identifiers, for every pair of signs."""

    ratio: list[float]

    def score(self, value: Column) -> Column:
        n, table = len(ALPHABET), F.lit(self.ratio)

        def at(i: Column) -> Column:
            return F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))

        return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda s, i: s + F.get(table, (at(i) - 1) * n + at(i + 1) - 1))


def train(samples: DataFrame) -> RandomnessModel:
    """Models of the labelled ``samples`` (value, random); signs outside the alphabet are left out.

    A sign seldom seen falls back on how often the next one occurs at all. Without samples both models are
    uniform and nothing is reported.
    """
    clean = samples.select("random", F.regexp_replace("value", "[^A-Za-z0-9+/_=-]", "").alias("v")).where(F.length("v") >= 2)
    pairs = clean.select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("v") - 1), lambda i: F.substring("v", i, F.lit(2)))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}

    often = {}
    for random in (True, False):
        n = {b: 1 + sum(counts.get((random, a + b), 0) for a in ALPHABET) for b in ALPHABET}
        often[random] = {b: k / sum(n.values()) for b, k in n.items()}

    def chance(random: bool, a: str) -> dict[str, float]:
        n = {b: counts.get((random, a + b), 0) + 5 * often[random][b] for b in ALPHABET}
        return {b: k / sum(n.values()) for b, k in n.items()}

    def ratio(a: str, b: str, yes: float, no: float) -> float:
        # Repeated signs and runs of punctuation are rules, borders and fillers, never a hint of a random string.
        filler = a == b or not (a.isalnum() or b.isalnum())
        return min(0.0, math.log(yes / no)) if filler else math.log(yes / no)

    rows = [(a, chance(True, a), chance(False, a)) for a in ALPHABET]
    return RandomnessModel([ratio(a, b, yes[b], no[b]) for a, yes, no in rows for b in ALPHABET])


def labelled_samples(documents: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Samples from at most ``max_documents`` documents: values of known formats are random.

    Identifiers are long words, also with signs between them, and neighbouring words joined as in code, since
    texts hold few names such as ``parseInputStream``.
    """
    chosen = documents.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    text = documents.join(F.broadcast(chosen), "doc_id").select("text").where("text is not null")
    random = text.select(F.explode(known_formats(F.col("text"))["value"]).alias("value")).withColumn("random", F.lit(True))
    words = text.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![\w+/=-])[A-Za-z_/+=-]{12,}(?![\w+/=-])"), F.lit(0))).alias("value"))
    phrases = text.select(F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{2,}(?: [A-Za-z]{2,}){2}\b"), F.lit(0))).alias("phrase"))
    camel = F.translate(F.initcap("phrase"), " ", "")
    joined = phrases.select(F.explode(F.array(camel, *[F.translate("phrase", " ", sign) for sign in ("", "_", "/")])).alias("value"))
    return random.unionByName(words.unionByName(joined).withColumn("random", F.lit(False)))


def find_secrets(documents: DataFrame, model: RandomnessModel, threshold: float = 10.0) -> DataFrame:
    """(doc_id, spans) of every row: known formats, and strings at least ``exp(threshold)`` times likelier as random.

    Spans have (start, order, end, kind, value) and are sorted by start, then kind. A string that overlaps a
    known format is not reported as random. Null and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", known_formats(text).alias("known"), spans(text, CANDIDATE, "random", len(FORMATS)).alias("runs"))
    new = F.filter("runs", lambda x: (model.score(x["value"]) >= threshold)
                   & ~F.exists("known", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
    return found.select("doc_id", F.sort_array(F.concat("known", new)).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by format, all spans, and a digest of those in known formats."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, train(labelled_samples(documents)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in FORMATS]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("spans", lambda x: x["kind"] != "random")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
