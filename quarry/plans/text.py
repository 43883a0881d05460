"""Text mining over the documents table: tokens, frequencies, n-grams, TF-IDF, token id sequences,
classifiers, document clusters, embeddings and term normalisation.

Tokens are built with Spark's regular-expression and higher-order functions; joins against the
vocabulary are salted, because a handful of very common words appear in almost every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Word2Vec
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import STOP_WORDS, bigrams, distinct_counts, once, sentences, suffix_stem, word_tokens
from quarry.operators.models import hash_split, split_metrics
from quarry.operators.rank import global_rank
from quarry.session import cut_lineage, fresh_path, written
from quarry.sources.tables import load

SALT = 16

#: Most frequent terms that are sent to every task.
COMMON_TERMS = 100_000

#: Words that have a learned vector of their own, and the vectors that all others share.
OWN_WORDS, SHARED_VECTORS = 100_000, 10_000

#: Length of a document's vector in a text model. The most frequent terms have a place of their own, all others share the rest.
PLACES, OWN_PLACES = 1 << 17, 100_000


def token_arrays(docs: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    return docs.select("doc_id", word_tokens(F.col("text"), stop_words).alias("tokens"))


def documents(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "documents").select("doc_id", "text")


def salted_join(big: DataFrame, small: DataFrame, key: str, salt: int = SALT) -> DataFrame:
    """Equi-join on ``key`` where a few keys are very hot: the big side spreads each key over ``salt``
    buckets by a hash of its row, the small side is replicated into every bucket."""
    b = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt)))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    return b.join(s, [key, "_salt"]).drop("_salt")


# --- tokens and counts -----------------------------------------------------------------------------

def compute_doc_tokens(docs: DataFrame) -> DataFrame:
    return token_arrays(docs).select("doc_id", F.posexplode("tokens").alias("position", "token")) \
        .select("doc_id", F.col("position").cast("int"), "token")


def doc_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per kept token occurrence with its position in the document."""
    return compute_doc_tokens(documents(spark, base))


TOKENS_SQL = r"""
tk AS (SELECT doc_id, list_filter(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+'),
                                  lambda t: length(t) >= 2 AND t NOT IN ('the', 'a', 'an', 'and', 'or', 'of', 'to', 'in',
                                  'on', 'is', 'are', 'was', 'for', 'with', 'that', 'this', 'it', 'as', 'at', 'by', 'be')) AS toks
       FROM documents),
t AS (SELECT doc_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token FROM tk)"""

DOC_TOKENS_SQL = f"WITH {TOKENS_SQL}\nSELECT doc_id, position, token FROM t"


def compute_term_frequency(docs: DataFrame, k: int = 50) -> DataFrame:
    t = compute_doc_tokens(docs)
    counts = t.groupBy("token").agg(F.count(F.lit(1)).alias("count"), F.count_distinct("doc_id").alias("docs"))
    top = counts.orderBy(F.desc("count"), F.asc("token")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("count"), F.asc("token"))).cast("int").alias("rank"),
                      "token", "count", "docs")


def term_frequency(spark: SparkSession, base: str) -> DataFrame:
    """The 50 most common tokens with their counts and document counts."""
    return compute_term_frequency(documents(spark, base))


TERM_FREQUENCY_SQL = f"""
WITH {TOKENS_SQL},
c AS (SELECT token, count(*) AS count, count(DISTINCT doc_id) AS docs FROM t GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY count DESC, token COLLATE "C") AS INTEGER) AS rank, token, count, docs
FROM c ORDER BY count DESC, token COLLATE "C" LIMIT 50
"""


def item_counts(docs: DataFrame, items: Callable[[Column], Column]) -> DataFrame:
    """(doc_id, counts): the different strings among the ``items`` of each document's tokens, as an array of (item, n).

    They are counted where the text is, so only documents that come in several rows are shuffled.
    """
    def counted(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", distinct_counts(once(word_tokens(F.col("text")), items)).alias("counts"))

    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("doc_id").alias("_id"))
    if repeated.isEmpty():
        return counted(docs)
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    merged = (counted(docs.join(repeated, same, "left_semi")).select("doc_id", F.inline("counts"))
              .groupBy("doc_id", "item").agg(F.sum("n").alias("n"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("item", "n")).alias("counts")))
    return counted(docs.join(repeated, same, "left_anti")).union(merged)


def compute_ngram_counts(docs: DataFrame) -> DataFrame:
    grams = item_counts(docs, lambda tokens: F.concat(tokens, bigrams(tokens)))
    # Words hold no space, so it tells a sequence from a word.
    return grams.select("doc_id", F.inline("counts").alias("ngram", "count")).select(
        "doc_id", "ngram", F.when(F.contains("ngram", F.lit(" ")), 2).otherwise(1).alias("n"), "count")


def ngram_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per document, counts of its words and two-word sequences."""
    return compute_ngram_counts(documents(spark, base))


NGRAM_COUNTS_SQL = f"""
WITH {TOKENS_SQL},
b AS (SELECT a.doc_id, a.token || ' ' || b.token AS ngram FROM t a JOIN t b ON a.doc_id = b.doc_id AND b.position = a.position + 1)
SELECT doc_id, token AS ngram, 1 AS n, count(*) AS count FROM t GROUP BY 1, 2
UNION ALL
SELECT doc_id, ngram, 2, count(*) FROM b GROUP BY 1, 2
"""


# --- TF-IDF ----------------------------------------------------------------------------------------

def compute_tfidf(docs: DataFrame, fitted: DataFrame | None = None, common: int = COMMON_TERMS) -> DataFrame:
    """(doc_id, token, tf, df, weight) of each word in each document.

    Document frequencies come from ``fitted``, a part of ``docs`` (default: all); words that it lacks are left out. The
    ``common`` words of most documents are sent to every task, so that only rows of rarer words are shuffled for them.
    """
    n_docs = (docs if fitted is None else fitted).count()
    terms = written(item_counts(docs, lambda tokens: tokens), "document-terms")
    known = terms if fitted is None else terms.join(fitted.select("doc_id"), "doc_id", "left_semi")
    df = written(known.select(F.explode("counts.item").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("df")), "document-frequencies")
    top = F.broadcast(df.orderBy(F.desc("df"), F.asc("token")).limit(common))

    def rows(of: DataFrame, *more: str) -> DataFrame:
        return of.select("doc_id", *more, F.inline("counts").alias("token", "tf"))

    raw = F.col("tf") * (F.log((1 + F.lit(n_docs)) / (1 + F.col("df"))) + 1)
    columns = ["doc_id", "token", "tf", "df"]
    rare = rows(terms).join(top, "token", "left_anti").join(df, "token").select(columns)
    norm = (rows(terms).join(top, "token").select(columns).union(rare)
            .groupBy("doc_id").agg(F.sqrt(F.sum(raw * raw)).alias("norm")).hint("shuffle_hash"))
    # The norm joins whole documents, before their words become rows.
    often = rows(terms.join(norm, "doc_id"), "norm").join(top, "token").select(*columns, "norm")
    return often.union(rare.join(norm, "doc_id").select(*columns, "norm")).select(*columns, (raw / F.col("norm")).alias("weight"))


def tfidf(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF of each word in each document, L2-normalised per document."""
    return compute_tfidf(documents(spark, base))


TFIDF_SQL = f"""
WITH {TOKENS_SQL},
tf AS (SELECT doc_id, token, count(*) AS tf FROM t GROUP BY 1, 2),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(*) AS n FROM documents),
r AS (SELECT tf.doc_id, tf.token, tf.tf, df.df, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw FROM tf JOIN df USING (token), n)
SELECT doc_id, token, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM r
"""


# --- token id sequences ----------------------------------------------------------------------------

def compute_token_sequences(docs: DataFrame, length: int = 100) -> DataFrame:
    t = compute_doc_tokens(docs)
    counts = t.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    vocab = global_rank(counts, [F.desc("count"), F.asc("token")], "id").select("token", F.col("id").cast("int"))
    head = t.where(F.col("position") < length)
    ided = salted_join(head, vocab, "token")
    seqs = ided.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("position", "id"))).alias("s"))
    ids = F.transform("s", lambda x: x["id"])
    padded = F.concat(ids, F.array_repeat(F.lit(0), F.lit(length) - F.size(ids)))
    out = seqs.select("doc_id", padded.alias("ids"))
    all_docs = docs.select("doc_id")
    return all_docs.join(out, "doc_id", "left").select(
        "doc_id", F.coalesce("ids", F.array_repeat(F.lit(0), length)).alias("ids"))


def token_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each document as its first 100 frequency-ranked token ids, right-padded with 0."""
    return compute_token_sequences(documents(spark, base))


TOKEN_SEQUENCES_SQL = f"""
WITH {TOKENS_SQL},
v AS (SELECT token, CAST(row_number() OVER (ORDER BY count(*) DESC, token COLLATE "C") AS INTEGER) AS id FROM t GROUP BY token),
s AS (SELECT t.doc_id, list(v.id ORDER BY t.position) AS ids FROM t JOIN v USING (token) WHERE t.position < 100 GROUP BY t.doc_id)
SELECT d.doc_id, list_concat(coalesce(s.ids, []), list_transform(range(100 - len(coalesce(s.ids, []))), lambda x: 0))::INTEGER[] AS ids
FROM documents d LEFT JOIN s USING (doc_id)
"""


# --- vectors and models ----------------------------------------------------------------------------

def term_vectors(docs: DataFrame, weights: DataFrame, own: int = OWN_PLACES) -> DataFrame:
    """``docs`` with the ``weights`` (doc_id, token, df, weight) of their words as sparse vectors ``features``.

    The ``own`` words of most documents have a place each. All rarer ones are dealt by hash to the places left, where
    their weights add up, so vectors and models have at most ``PLACES`` numbers however many words there are.
    """
    frequent = weights.groupBy("token").agg(F.first("df").alias("df")).orderBy(F.desc("df"), F.asc("token")).limit(own)
    places = cut_lineage(frequent.select("token", (F.row_number().over(Window.orderBy(F.desc("df"), F.asc("token"))) - 1).cast("bigint").alias("place")))
    found = places.count()
    length = PLACES if found == own else max(1, found)
    shared = own + F.pmod(F.xxhash64("token"), F.lit(PLACES - own))
    terms = (weights.join(F.broadcast(places), "token", "left").select("doc_id", F.coalesce("place", shared).alias("place"), "weight")
             .groupBy("doc_id").agg(F.collect_list(F.struct("place", "weight")).alias("terms")))

    @F.udf(VectorUDT())
    def sparse(terms):
        sums = {}
        for place, weight in terms or []:
            sums[place] = sums.get(place, 0.0) + weight
        return Vectors.sparse(length, sums)

    return docs.join(terms, "doc_id", "left").withColumn("features", sparse("terms")).drop("terms")


def labelled_documents(spark: SparkSession, base: str) -> DataFrame:
    labels = load(spark, base, "labels")
    once = labels.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.first("quality").alias("quality")) \
        .where(F.col("n") == 1).drop("n")
    return documents(spark, base).join(once, "doc_id").where(F.col("quality").isNotNull())


def compute_text_classifier(spark: SparkSession, labelled: DataFrame, model_dir: str | None = None) -> DataFrame:
    data = hash_split(labelled, ["doc_id"], 0.2, 5).withColumn("label", F.col("quality").cast("double"))
    data = written(data.select("doc_id", "text", "split", "label"), "labelled-texts")
    weights = written(compute_tfidf(data, data.where(F.col("split") == "train")), "term-weights")
    all_v = cut_lineage(term_vectors(data.drop("text"), weights))
    train_v = all_v.where(F.col("split") == "train")
    models = {
        "naive_bayes": NaiveBayes(modelType="multinomial", featuresCol="features", labelCol="label"),
        "logistic_regression": LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30),
        "linear_svm": LinearSVC(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30),
    }
    outs = []
    for name, est in models.items():
        model = est.fit(train_v)
        if model_dir:
            model.write().overwrite().save(f"{model_dir}/{name}")
        scored = model.transform(all_v)
        m = split_metrics(scored, "split", "label", "prediction", 1.0, ("accuracy", "precision", "recall", "f1"))
        outs.append(m.select(F.lit(name).alias("model"), "split", "metric", "value"))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def text_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Document quality from TF-IDF with naive Bayes, logistic regression and a linear SVM."""
    return compute_text_classifier(spark, labelled_documents(spark, base), fresh_path(spark, "text_models"))


def compute_cluster_terms(docs: DataFrame, k: int = 8, top: int = 10, seed: int = 3) -> DataFrame:
    weights = written(compute_tfidf(docs), "term-weights")
    vecs = cut_lineage(term_vectors(weights.select("doc_id").distinct(), weights))
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=20).fit(vecs)
    assign = model.transform(vecs).select("doc_id", F.col("prediction").cast("int").alias("cluster"))
    sizes = assign.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    sums = weights.join(assign, "doc_id").groupBy("cluster", "token").agg(F.sum("weight").alias("s"))
    mean = sums.join(sizes, "cluster").select("cluster", F.col("token").alias("term"), (F.col("s") / F.col("n")).alias("weight"))
    w = Window.partitionBy("cluster").orderBy(F.desc("weight"), F.asc("term"))
    return mean.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top) \
        .select("cluster", "rank", "term", "weight")


def cluster_terms(spark: SparkSession, base: str) -> DataFrame:
    """k-means (k = 8) on TF-IDF vectors and the ten heaviest centroid terms per cluster."""
    return compute_cluster_terms(documents(spark, base))


def shared_rare_words(docs: DataFrame, fitted: DataFrame, own: int = OWN_WORDS, shared: int = SHARED_VECTORS) -> DataFrame:
    """``docs`` with all but the ``own`` most frequent words of ``fitted`` replaced in ``tokens`` by one of ``shared`` stand-ins.

    A model that learns a vector for each word then needs no more memory for a larger vocabulary, and still learns from
    every word in its place.
    """
    counts = fitted.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    kept = docs.sparkSession.sparkContext.broadcast({r["token"] for r in counts.orderBy(F.desc("n"), F.asc("token")).limit(own).collect()})

    @F.pandas_udf("array<string>")
    def stand_in(tokens: pd.Series) -> pd.Series:
        # Words hold no sign, so a stand-in equals none of them.
        return tokens.map(lambda words: [w if w in kept.value else f"#{zlib.crc32(w.encode()) % shared}" for w in words])

    return docs.withColumn("tokens", stand_in("tokens"))


def compute_doc_embeddings(spark: SparkSession, labelled: DataFrame, dim: int = 40) -> DataFrame:
    """Mean word vectors (Word2Vec, dimension 40) per document, fed to a logistic regression of quality."""
    data = hash_split(token_arrays(labelled).join(labelled.select("doc_id", "quality"), "doc_id"), ["doc_id"], 0.2, 5)
    data = cut_lineage(data.withColumn("label", F.col("quality").cast("double")))
    data = cut_lineage(shared_rare_words(data, data.where(F.col("split") == "train")))
    train = data.where(F.col("split") == "train")
    parts = max(1, spark.sparkContext.defaultParallelism)
    w2v = Word2Vec(vectorSize=dim, minCount=1, inputCol="tokens", outputCol="features", seed=13, maxIter=1,
                   numPartitions=parts)
    pipe = Pipeline(stages=[w2v, LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)])
    model = pipe.fit(train)
    scored = model.transform(data)
    return split_metrics(scored, "split", "label", "prediction", 1.0, ("accuracy", "precision", "recall", "f1", "rows"))


def doc_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Quality classifier on 40-dimensional mean word vectors: holdout metrics per split."""
    return compute_doc_embeddings(spark, labelled_documents(spark, base))


def compute_normalise_terms(docs: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """Stem each distinct token once by suffix rules (or take its lemma from ``lexicon``) and join back."""
    t = compute_doc_tokens(docs)
    vocab = t.select("token").distinct().withColumn("stem", suffix_stem(F.col("token")))
    if lexicon is not None:
        vocab = vocab.join(lexicon.select("token", "lemma"), "token", "left")
    else:
        vocab = vocab.withColumn("lemma", F.lit(None).cast("string"))
    vocab = vocab.withColumn("normal", F.coalesce("lemma", "stem"))
    return salted_join(t, vocab, "token").select("doc_id", "position", "token", "stem", "lemma", "normal")


def normalise_terms(spark: SparkSession, base: str) -> DataFrame:
    """Each token with its suffix stem (and its lemma when a lexicon is supplied)."""
    return compute_normalise_terms(documents(spark, base))


def doc_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Every document cut into its sentences, in order."""
    return load(spark, base, "documents").select("doc_id", F.posexplode(sentences("text")).alias("position", "sentence"))
