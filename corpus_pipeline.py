"""The corpus pipeline: raw documents in, a clean and balanced training mix out.

Every stage takes all that the stage before it kept, and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, exact_dedup, mixing, simhash, toxicity
from quarry.llm.tables import located, read_table, unused, without
from quarry.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under 0.7."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    score = unused(docs, "toxicity_score")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < 0.7).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    rows = located(docs)
    return without(rows, simhash.near_duplicates(rows.select("row", "doc.doc_id", "doc.text"), shingle=3, max_bits=2, row=F.col("row")).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold less than one word in twenty from benchmark passages."""
    rows = located(docs)
    found = decontaminate.contamination(rows.select("row", "doc.doc_id", "doc.text"), read_table(spark, sf_dir, "benchmark"), row=F.col("row"))
    return without(rows, found.where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose tokens meet the target shares of source, language and topic."""
    sampled = unused(docs, "sampled")
    return mixing.mix(docs, mixing.layout_topic()).where(sampled).drop(sampled)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
