"""Mixing sources to target weights: iterative proportional fitting over source, language and topic.

Token counts are raked on the small table of (source, language, topic) cells until its margins meet their
targets. Each document is then drawn with the probability that its cell needs, so that the expected tokens of
the sample have the target margins.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_table, unused
from quarry.session import written

MARGINS = ("source", "lang", "topic")


def layout_topic(text: str = "text") -> Column:
    """A coarse topic by the signs in the whole text: tables, data (many digits), noisy text or prose."""
    def share(signs: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, signs, ""))) / F.length(text)

    return (F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty").when(share("|\t") > 0.02, "table")
            .when(share("0123456789") > 0.05, "data").when(share("#$%&*!") > 0.05, "noisy").otherwise("prose"))


def tempered(cells: DataFrame, margin: str, alpha: float) -> DataFrame:
    """Target shares of a margin: its token shares to the power of ``alpha``; below 1 this lifts the small values."""
    n = cells.groupBy(margin).agg(F.pow(F.sum("n_tokens").cast("double"), F.lit(alpha)).alias("n"))
    return n.crossJoin(F.broadcast(n.agg(F.sum("n").alias("all")))).select(margin, (F.col("n") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, max_sweeps: int = 60) -> DataFrame:
    """``cells`` with ``weight``: shares that keep the pattern of ``n_tokens`` and meet the ``targets``.

    Each target has the rows (value of the margin, share). Cells whose value has no target get no weight.
    Targets that contradict each other cannot all be met: after ``max_sweeps`` the last margin in ``targets``
    holds, the others are as close as the sweeps brought them, and a warning tells by how much they miss.
    """
    for margin, target in targets.items():
        target = target.select(F.col(margin).alias("value"), F.col("share").alias(f"to_{margin}"))
        cells = cells.join(target, F.col(margin).eqNullSafe(F.col("value")), "left").drop("value").fillna(0.0, [f"to_{margin}"])
    cells = cells.withColumn("weight", F.col("n_tokens").cast("double"))
    for _ in range(0, max_sweeps, 4):
        for _ in range(4):
            for margin in targets:
                now = F.sum("weight").over(Window.partitionBy(margin))
                cells = cells.withColumn("weight", F.coalesce(F.try_divide(F.col("weight") * F.col(f"to_{margin}"), now), F.lit(0.0)))
        cells = written(cells, "raked-cells")
        gaps = [cells.groupBy(m).agg(F.abs(F.sum("weight") - F.first(f"to_{m}")).alias("gap")).select("gap") for m in targets]
        gap = reduce(DataFrame.union, gaps).agg(F.max("gap")).first()[0] or 0.0
        if gap < tolerance:
            break
    else:
        warnings.warn(f"the target shares cannot all be met: one margin is off by {gap:.3f}", stacklevel=2)
    return cells.drop(*[f"to_{m}" for m in targets])


def probabilities(cells: DataFrame, share: float) -> DataFrame:
    """``cells`` with the chance of its documents to be drawn, so that ``share`` of all tokens is expected.

    Cells that would need more than all of their documents are taken whole; the others make up for them.
    """
    full, scale = None, share * (cells.agg(F.sum("n_tokens")).first()[0] or 0)
    need = F.try_divide(F.col("weight"), F.col("n_tokens"))
    while True:
        whole = need * scale >= 1
        n = cells.agg(F.sum("n_tokens").alias("all"), F.sum(F.when(whole, F.col("n_tokens"))).alias("full"),
                      F.sum(F.when(~whole, F.col("weight"))).alias("rest"), F.count_if(whole).alias("n")).first()
        if n["n"] == full or not n["rest"]:
            break
        full, scale = n["n"], max(0.0, share * n["all"] - (n["full"] or 0)) / n["rest"]
    return cells.withColumn("probability", F.least(F.coalesce(need * scale, F.lit(1.0)), F.lit(1.0)))


def mix(documents: DataFrame, topic: Column, alpha: float = 0.7, share: float = 0.5, seed: int = 7, targets: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """``documents`` with their ``n_tokens``, ``topic``, ``probability`` and whether they are ``sampled``.

    ``targets`` gives the wanted share of tokens for values of ``source``, ``lang`` or ``topic``; values left out get none.
    Without a target, the margins of source and language are tempered with ``alpha`` and the topics keep their shares.
    Null sources and languages are values like any other. Documents without words weigh one token. The draw depends
    on id and text alone: repeated rows share their fate, and the same input gives the same sample. Where ``documents``
    has a column of the same name, that one stays and the new one gets an underscore behind its name.
    """
    spark = documents.sparkSession
    extra = [unused(documents, c) for c in ("n_tokens", "topic", "probability", "sampled")]
    n_tokens = F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(1)), F.lit(1)).cast("long")
    base = documents.select(F.struct("*").alias("doc"), "doc_id", "text", "source", "lang", n_tokens.alias("n_tokens"), topic.alias("topic"))
    cells = written(base.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n_tokens")), "mixing-cells")
    wanted = {m: spark.createDataFrame([(v, float(s)) for v, s in t.items()], f"{m} string, share double") for m, t in (targets or {}).items()}
    margins = {m: wanted.get(m) or tempered(cells, m, 1.0 if m == "topic" else alpha) for m in MARGINS}
    drawn = written(probabilities(rake(cells, margins), share), "drawn-cells").select(*[F.col(m).alias(f"cell_{m}") for m in MARGINS], "probability")
    same = reduce(Column.__and__, [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS])
    luck = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    new = ["n_tokens", "topic", "probability", luck < F.col("probability")]
    return base.join(drawn, same).select("doc.*", *[(F.col(c) if isinstance(c, str) else c).alias(name) for c, name in zip(new, extra)])


def mixed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of every document to enter the training mix, and the draw."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return mix(documents, layout_topic()).drop("text")
