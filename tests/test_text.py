import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from quarry.plans import text

CASES = [
    (text.doc_tokens, text.DOC_TOKENS_SQL),
    (text.term_frequency, text.TERM_FREQUENCY_SQL),
    (text.ngram_counts, text.NGRAM_COUNTS_SQL),
    (text.tfidf, text.TFIDF_SQL),
    (text.token_sequences, text.TOKEN_SEQUENCES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base, sql))


def test_tokenizer_cases(spark):
    # Invented sentences covering case, accents, digits, apostrophes and stop words.
    df = spark.createDataFrame([(1, "The Café's 2nd-floor ÉLAN, a x 42!"), (2, None)], "doc_id long, text string")
    rows = text.compute_doc_tokens(df).orderBy("position").collect()
    assert [r.token for r in rows] == ["café", "2nd", "floor", "élan", "42"]


def test_cluster_terms_law(spark, sf001):
    docs = text.documents(spark, sf001)
    out = text.compute_cluster_terms(docs, k=4, top=5).collect()
    assert len(out) == 20
    for r in out:
        assert r.weight > 0


def test_forms_of_a_word_share_a_stem(spark):
    forms = ["run runs running", "make makes making", "box boxes boxed", "class classes", "city cities", "try tries tried trying", "use used using",
             "happy happily happiness", "agree agrees agreed", "need needs needed", "bus buses", "bring brings", "fall falling"]
    df = spark.createDataFrame(list(enumerate(forms)), "doc_id long, text string")
    stems = {}
    for r in text.compute_normalise_terms(df).collect():
        stems.setdefault(r.doc_id, set()).add(r.stem)
    assert all(len(s) == 1 for s in stems.values()), stems
    assert len(set.union(*stems.values())) == len(forms)


def shuffles_by_key(frame, tmp_path) -> int:
    """How often the query plan of ``frame`` deals rows to tasks by a key."""
    frame.write.mode("overwrite").parquet(str(tmp_path / "out"))
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_ngrams_are_counted_where_the_text_is(spark, tmp_path):
    docs = spark.createDataFrame([(1, "red fox red fox"), (2, None), (3, "x"), (4, "Blue")], "doc_id long, text string")
    out = text.compute_ngram_counts(docs)
    assert {tuple(r) for r in out.collect()} == {
        (1, "red", 1, 2), (1, "fox", 1, 2), (1, "red fox", 2, 2), (1, "fox red", 2, 1), (4, "blue", 1, 1)}
    assert shuffles_by_key(out, tmp_path) == 0
    twice = text.compute_ngram_counts(docs.union(docs.where("doc_id = 1")))
    assert {tuple(r) for r in twice.where("doc_id = 1").collect()} == {
        (1, "red", 1, 4), (1, "fox", 1, 4), (1, "red fox", 2, 4), (1, "fox red", 2, 2)}


def test_tfidf_of_rare_words_equals_that_of_common_ones(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i % k}" for k in (2, 3, 5, 7, 11))) for i in range(40)], "doc_id long, text string")
    want = {(r.doc_id, r.token): r for r in text.compute_tfidf(docs).collect()}
    got = {(r.doc_id, r.token): r for r in text.compute_tfidf(docs, common=3).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:4] == want[k][:4] and abs(got[k].weight - want[k].weight) < 1e-12 for k in want)


def test_term_vectors_keep_one_length(spark):
    rows = [(1, "often", 2, 0.6), (1, "rare", 1, 0.8), (2, "often", 2, 1.0)]
    weights = spark.createDataFrame(rows, "doc_id long, token string, df long, weight double")
    docs = spark.createDataFrame([(1,), (2,), (3,)], "doc_id long")
    got = {r.doc_id: r.features for r in text.term_vectors(docs, weights, own=1).collect()}
    assert {len(v) for v in got.values()} == {text.PLACES}
    assert got[1][0] == 0.6 and sorted(got[1].values) == [0.6, 0.8]
    assert list(got[2].indices) == [0] and not len(got[3].indices)


def test_rare_words_share_vectors(spark):
    docs = spark.createDataFrame([(1, ["a1", "a1", "b1", "c1", "d1"])], "doc_id long, tokens array<string>")
    tokens = text.shared_rare_words(docs, docs, own=1, shared=1).first().tokens
    assert tokens == ["a1", "a1", "#0", "#0", "#0"]
