"""Periodic runs, URL rules and spelling variants against brute-force versions on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from quarry.llm import periodic_runs, spelling, url_rules

DOCUMENTS = "doc_id long, text string, runs string, word string, n long"


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch with a smallest period that fits in four times, found by trying all periods."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at + q - start >= max(6, 4 * q):
                found.setdefault((start, at + q), q)
            at += 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def repetitive(rng: random.Random) -> list[str]:
    words = [str(rng.randrange(rng.choice([1, 2, 3, 9]))) for _ in range(rng.choice([0, 1, 5, 6, 7, 25, 80, 500, 1100]))]
    for _ in range(rng.randrange(4) if len(words) > 12 else 0):
        start, period = rng.randrange(len(words)), rng.randint(1, len(words) // 4)
        for k in range(start + period, min(len(words), start + rng.randint(6, len(words)))):
            words[k] = words[k - period]
    return words


def test_runs_match_all_periods_tried():
    rng = random.Random(5)
    for _ in range(60):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 9))]
        words = np.array([int(w) for t in texts for w in t], np.int64)
        got = periodic_runs.find_runs(words, np.cumsum([0, *map(len, texts)]))
        assert [tuple(r) for r in got.tolist()] == [(k, *run) for k, t in enumerate(texts) for run in all_runs(t)]


def test_long_texts_of_one_word_stay_cheap():
    words = np.concatenate((np.zeros(200_000, np.int64), np.tile(np.arange(1, 40), 2000)))
    assert periodic_runs.find_runs(words, np.array([0, len(words)])).tolist() == [[0, 0, 200_000, 1], [0, 200_000, 78_000, 39]]


def test_runs_of_documents(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "É  é\tÉ é É é É é x", *(" ".join(repetitive(rng)) for _ in range(40))]
    rows = [(k if k % 7 else None, t, "mine", "x", 1) for k, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = all_runs(words)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        want.append((doc_id, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.periodic_runs(docs, together=500).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
    summary = {r["doc_id"]: r for r in periodic_runs.run_summary(docs).collect()}
    assert (summary[4]["n_runs"], summary[4]["start"], summary[4]["length"], summary[4]["period"], summary[4]["exponent_milli"]) == (1, 0, 6, 1, 6000)
    assert summary[3]["n_runs"] == 0 and summary[3]["length"] is None


def test_url_rules_match_a_scan_of_all_rules(spark):
    rng = random.Random(2)
    hosts = ["net", "a.net", "b.a.net", "x.b.a.net", "xa.net", "A.NET", "org", "a-b.org", "", "..", "net.", "é.org"]
    paths = ["", "/", "/en", "/en/", "/en/a", "/en/ab/c", "/fr/", "/\U0010ffff", "/é/x"]
    rules = [(rng.choice(hosts).lower(), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(40)]
    rules += [(None, "/", "block"), ("org", None, "block"), ("org", "/fr/", None)]
    urls = [None, "", "net/en/", "https://", *(f"{s}://{h}{p}{e}" for s in ("http", "") for h in hosts for p in paths for e in ("", "?a=://b/en/", "#/en/"))]
    pages = spark.createDataFrame([(k, u, "mine", "x") for k, u in enumerate(urls * 2)], "page_id long, url string, host string, verdict string").repartition(4)

    def judge(url: str | None) -> tuple:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].replace("A.NET", "a.net"), m[2]) if m else ("", "")
        fits = [(len(h + (p or "")), len(h), v, h + (p or "")) for h, p, v in rules if h is not None and v and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
        best = max(fits, default=(0, 0, "allow", None))
        return host, path, best[3], best[2]

    table = spark.createDataFrame(rules, url_rules.RULE_SCHEMA)
    want = {(k, *judge(u)) for k, u in enumerate(urls * 2)}
    assert {tuple(r) for r in url_rules.judge_urls(pages, table).collect()} == want
    # Many small parts, so that open rules must reach across cuts.
    split = pages.select("page_id", *(c.alias(n) for c, n in zip(url_rules.host_and_path(pages["url"]), ("host", "path"))))
    few = {tuple(r) for r in url_rules.matches(split, table, together=3).collect()}
    assert few == {w[1:] for w in want if w[3] is not None}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(pages, table.limit(0), default="block").collect()} == {"block"}


def test_spelling_variants_match_all_edits_tried(spark):
    rng = random.Random(4)
    stems = ["colour", "color", "colours", "señor", "senor", "moon", "mooon", "letter", "leter", "lettter", "ab", "zzzzz", "Straßen", "strasen", "x" * 300, "x" * 301]
    texts: list = [None, "", "123 - ..", "×÷×÷× ×÷×÷× ×÷×÷×"]
    for _ in range(60):
        words = [rng.choice(stems) for _ in range(rng.randint(1, 30))]
        words[0] = words[0][:-1] + rng.choice("aeéz")
        texts.append(rng.choice([" ", "-", "1"]).join(w.upper() if w.isascii() and rng.random() < 0.2 else w for w in words))
    docs = spark.createDataFrame([(k, t, "mine", "x", 1) for k, t in enumerate(texts)], DOCUMENTS).repartition(3)
    fold = {k: k + 32 for k in range(65, 91)}
    counts = {w: n for w, n in Counter(w.translate(fold) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")).items() if n >= 3 and len(w) >= 5}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    forms, want = {}, set()
    for w, n in counts.items():
        close = [v for v in counts if abs(len(v) - len(w)) < 2 and near(v, w)]
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None, len(close)
    for w, (form, close) in forms.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        want.add((w, form, root, counts[w], close, counts.get(form)))
    assert {tuple(r) for r in spelling.variant_groups(docs).collect()} == want
    # Filters for few words at a time find the same pairs.
    words = spelling.vocabulary(docs, 5, 3)
    pairs = {frozenset((r["a"], r["b"])) for r in spelling.near_words(words, filtered=3).collect()}
    assert pairs == {frozenset((a, b)) for a in counts for b in counts if a < b and abs(len(a) - len(b)) < 2 and near(a, b)}
    assert spelling.variant_groups(docs.limit(0)).count() == 0
