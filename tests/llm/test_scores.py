"""Scoring, extraction and mixing operators on small invented rows and on held-out labels."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import backoff_lm, main_text, mixing, secrets, toxicity


def test_every_label_counts(spark):
    """Texts made up for this test: one in a thousand of 45,000 labelled documents holds an invented insult."""
    docs = spark.range(45_000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000 == 0).cast("int").alias("toxic"),
                                      F.when(F.col("id") % 1000 == 0, F.concat("id", F.lit("th grumblefoot"))).otherwise("plain words").alias("text"))
    n = docs.where(~toxicity.held_out() & (F.col("toxic") == 1)).count()
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert model.weights == {"grumblefoot$": n / (n + 1)}


def test_labelled_texts_are_read_once(spark):
    """Texts made up for this test."""
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    rows = spark.range(60).select(F.col("id").alias("doc_id"), F.concat("id", F.lit("th grumblefoot")).alias("text"), F.lit(1).alias("toxic"))
    docs = rows.select("doc_id", "text").where(~toxicity.held_out())
    model = toxicity.train(docs.mapInPandas(counted, docs.schema), rows.drop("text"))
    assert "grumblefoot$" in model.weights and read.value == docs.count()


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train(docs, labels)
    scored = toxicity.score_toxicity(docs, model, "score").join(labels, "doc_id").where(toxicity.held_out())
    n = Counter({(r["toxic"], r["hit"]): r["count"] for r in scored.groupBy("toxic", (F.col("score") >= 0.7).alias("hit")).count().collect()})
    assert n[1, True] >= 0.85 * (n[1, True] + n[1, False])
    assert n[0, True] <= 0.03 * (n[0, True] + n[0, False])
    # Disguised forms of words in the labelled texts, made up for this test.
    for text in ("you 1d10t", "an i.d.i.o.t!", "idiiiiot", "l0$er", "so l o s e r"):
        assert model.score(text, {}) > 0.7, text
    # Insults without blanks around them, stretched ones and letters set apart, all made up for this test.
    for text in ("you are a l o s e r", "y o u l o s e r", '"l o s e r"', "one/two/three/four/five/six/seven/idiot/eight/nine",
                 '{"id":17,"tags":["first","second"],"text":"idiot","likes":3}', "id" + "i" * 60 + "ot"):
        assert model.score(text, {}) > 0.7, text
    odd = spark.createDataFrame([(1, None, 5), (1, "", 6), (None, "plain", 7)], "doc_id long, text string, held long")
    assert [r["toxicity"] < 0.7 for r in toxicity.score_toxicity(odd, model).collect()] == [True] * 3


@pytest.mark.parametrize("sent,often", [(1 << 20, 5), (1 << 20, 99), (4, 2)])
def test_fluency_matches_counts(spark, sent, often):
    """Counts of common words and pairs sent to the texts, and of rare ones joined, give what plain counting gives."""
    rng = random.Random(9)
    texts = {1: "a b c a b", 2: "a b d", 3: None, 4: "Zz", 5: "a b c a b", 6: "", 7: "- -"}
    texts |= {k: " ".join(rng.choices("a b c d e f g h i j k lone" .split() + [f"w{k}"], [20, 9, 5, 3, 2, 1, 1, 1, 1, 1, 1, 1, 1], k=rng.randint(1, 60))) for k in range(10, 40)}
    words = {i: re.findall("[a-z0-9]+", (t or "").lower()) for i, t in texts.items()}
    one, two = (Counter(g for w in words.values() for g in zip(*[w[k:] for k in range(n)])) for n in (1, 2))
    docs = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()], "doc_id long, text string, row string").repartition(3)
    got = {r["doc_id"]: r for r in backoff_lm.score_fluency(docs, sent=sent, often=often).collect()}
    assert len(got) == len(texts)
    for i, w in words.items():
        own, own_words, want = Counter(zip(w, w[1:])), Counter(w), 0.0
        share = {a: max(one[a,] - n, 1) / sum(one.values()) for a, n in own_words.items()}
        if w:
            want += math.log(share[w[0]])
        for (a, b), tf in own.items():
            seen = two[a, b] - tf
            want += tf * math.log(seen / max(one[a,] - own_words[a], seen) if seen else 0.4 * share[b])
        assert math.isclose(got[i]["logprob"], want, rel_tol=1e-6), i
        assert got[i]["n_words"] == len(w)
        assert (got[i]["perplexity"] is None) == (not w)
    assert backoff_lm.score_fluency(docs.limit(0)).count() == 0


def test_secret_spans_in_code_points(spark):
    # All credentials here are made up for this test.
    key, digest, noise = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "Zk3xQ9vLm2Rt7YpWc8NbD4"
    text = f"é token = 'abcdefgh1' {key} password: short {digest} {noise} internationalization-helper-2"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rng = random.Random(4)
    strings = [("".join(rng.choices(secrets.ALPHABET[:62], k=24)), True) for _ in range(300)]
    samples = spark.createDataFrame(strings + [("internationalization-helper", False)] * 100, "value string, random boolean")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secrets.find_secrets(docs, secrets.train(samples)).collect()}
    known = [("assign", "token = 'abcdefgh1"), ("access", key), ("hex", digest), ("random", noise)]
    assert found == {1: [(kind, text.index(v), text.index(v) + len(v)) for kind, v in known], 2: [], 3: []}


def test_random_strings_need_no_digit(spark, sf001):
    model = secrets.train(secrets.labelled_samples(spark.read.parquet(f"{sf001}/documents.parquet")))
    # Keys made up for this test, and ordinary strings of the same length.
    keys = ["ZkVxQqvLmWRtjYpWcHNbDs", "xQzJwKfVbTqGhXnRpLcMdYvS"]
    names = ["parseInputStreamFromBuffer", "org/apache/spark/sql/execution", "max_number_of_open_files", "=" * 30, "+-----" * 5 + "+", "x" * 30]
    docs = spark.createDataFrame([(1, " ".join(keys)), (2, " ".join(names))], "doc_id long, text string")
    assert {r["doc_id"]: len(r["spans"]) for r in secrets.find_secrets(docs, model).collect()} == {1: 2, 2: 0}


def test_page_parts():
    page = main_text.read_page("<head><title>T</title></head><body><nav>menu<p>more</nav><div class='cookie-notice'>Accept</div><article><header><h1>Head</h1>"
                               "<span>by me</span></header><p>One &amp; two<br>three<aside>side</aside><p>Four<div id=comments><p>nope</div></article><footer>end")
    assert page == main_text.Page(["Head", "One & two three", "Four"], [0, 0, 0])
    # Headings, rules and open paragraphs stay, whatever they are called.
    for html, lines in (("<article><h2 id='search'>Search algorithms</h2><p>Body</p></article>", ["Search algorithms", "Body"]),
                        ("<article><p>One<hr class='share'><p>Two</article>", ["One", "Two"]),
                        ("<article><p class='notice'>Old<p>Two<p>Three", ["Old", "Two", "Three"])):
        assert main_text.read_page(html).lines == lines


def test_pages_with_many_open_tags_take_linear_time():
    def seconds(n: int) -> float:
        start = time.perf_counter()
        main_text.read_page("<article>" + "<a href=x " * n)
        return time.perf_counter() - start

    assert seconds(100_000) < 1


def test_article_marks_protect_quoted_lines_but_not_template_boxes(spark):
    html = "<body><p>Welcome<article><h1>{0}</h1><p>As everyone knows.<div><p>Read more stories<p>All about us</div><div><p>Read more stories<p>{0} box</div></article><p>Advert {0}</body>"
    pages = spark.createDataFrame([(i, f"http://a.b/{i}", html.format(f"Story {i}")) for i in range(4)], "page_id long, url string, html string")
    want = {i: f"Story {i}\n\nAs everyone knows.\n\nRead more stories\n\nStory {i} box" for i in range(4)}
    assert {r["page_id"]: r["text"] for r in main_text.extract(pages).collect()} == want
    assert main_text.extract(pages.limit(0)).count() == 0


def test_shared_template_lines_go(spark):
    html = "<body><p>Welcome to us<p>{}<p>Write to us</body>"
    pages = spark.createDataFrame([(1, "http://a.b/x/1", html.format("First story")), (2, "https://a.b/x/2?q", html.format("Second story")), (3, "http://c.d/", html.format("Alone")),
                                   (4, None, None), (5, "http://a.b/x/3", html.format("Third story"))], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract(pages).collect()}
    assert got == {1: "First story", 2: "Second story", 3: "Welcome to us\n\nAlone\n\nWrite to us", 4: "", 5: "Third story"}


def test_copies_and_cuts_do_not_keep_the_template(spark):
    html = "<body><p>Welcome to us<p>{}<p>Write to us</body>"
    stories = ["One", "One", "One", "Two", "Two"]
    pages = spark.createDataFrame([(i, f"http://a.b/{i}", html.format(s)) for i, s in enumerate(stories)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_text.extract(pages).collect()} == dict(enumerate(stories))
    # Many cuts: some part holds only the last page of the host.
    for n in range(20, 32):
        pages = spark.range(n).select(F.col("id").alias("page_id"), F.format_string("http://a.b/%02d", "id").alias("url"), F.format_string(html.replace("{}", "Story %d"), "id").alias("html"))
        assert {r["page_id"]: r["text"] for r in main_text.extract(pages, splits=n // 2).collect()} == {i: f"Story {i}" for i in range(n)}


def test_raked_margins_and_draw(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, "en" if i % 4 else "de", "word " * (i % 9)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    mixed = mixing.mix(docs, mixing.layout_topic(), alpha=0.5, share=0.3).cache()
    assert mixed.count() == len(rows)
    expected = F.sum(F.col("n_tokens") * F.col("probability"))
    total = mixed.agg(F.sum("n_tokens"), expected).first()
    assert math.isclose(total[1], 0.3 * total[0], rel_tol=1e-3)
    by_lang = {r[0]: (r[1], r[2]) for r in mixed.groupBy("lang").agg(F.sum("n_tokens"), expected).collect()}
    ratio = math.sqrt(by_lang["de"][0] / by_lang["en"][0])
    assert math.isclose(by_lang["de"][1] / by_lang["en"][1], ratio, rel_tol=0.02)
    drawn = mixed.where("sampled").agg(F.sum("n_tokens")).first()[0]
    assert abs(drawn / total[0] - 0.3) < 0.04
    assert mixing.mix(docs.limit(0), mixing.layout_topic()).count() == 0


def test_given_targets_are_met_or_reported(spark):
    rows = [(i, f"s{i % 3}", "en" if i % 4 else None, "word " * (i % 9 + 1), "kept") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, topic string")
    targets = {"source": {"s0": 0.6, "s1": 0.3, "s2": 0.1}, "lang": {"en": 0.5, None: 0.5}}
    mixed = mixing.mix(docs, mixing.layout_topic(), share=0.1, targets=targets).cache()
    assert mixed.columns == [*docs.columns, "n_tokens", "topic_", "probability", "sampled"]
    assert {r[0] for r in mixed.select("topic").distinct().collect()} == {"kept"}
    weight = F.sum(F.col("n_tokens") * F.col("probability"))
    total = mixed.agg(weight).first()[0]
    for margin, shares in targets.items():
        assert {r[0]: round(r[1] / total, 2) for r in mixed.groupBy(margin).agg(weight).collect()} == shares
    with pytest.warns(UserWarning, match="cannot all be met"):
        # Made-up shares that no weights can give: the only source has no language of its own.
        mixing.mix(docs.where("source = 's0' AND lang = 'en'"), mixing.layout_topic(), targets={"lang": {None: 1.0}})


def test_long_tokens_of_punctuation_take_linear_time():
    start = time.perf_counter()
    assert toxicity.plain_words("a" + "-" * 200_000 + "b --plain!! -@") == {"plain"}
    assert time.perf_counter() - start < 1
