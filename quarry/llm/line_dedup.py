"""Lines that repeat earlier lines up to one word, found by a deletion-neighbourhood join.

Two lines are within one word edit if they become equal once each loses at most one word, at the same place
if both do. So every line emits the hashes of its variants with one word deleted, and lines meet on equal
hashes. To spare most variants, lines are first matched with one third of their words left open: only lines
that agree on the other two thirds emit variants, and only for the words of the open third.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table
from quarry.session import written

#: Parts of a line, one of which is left open.
PARTS = 3
PLACE = ("doc_id", "line_no")


def worded_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, n words, line, id) of every line with words; white space counts as one space."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    words = F.filter(F.split(F.translate("line", "\t\v\f\r", "    "), " "), lambda w: w != "")
    text = lines.select("doc_id", "line_no", words.alias("words")).where(F.size("words") > 0).select(
        "doc_id", "line_no", F.size("words").alias("n"), F.array_join("words", " ").alias("line"))
    return text.withColumn("id", F.xxhash64("line"))


def _cut(m: Column, q: int) -> Column:
    return F.floor(m * q / PARTS).cast("int")


def near_lines(lines: DataFrame, min_words: int = 8) -> DataFrame:
    """(id, before): the earliest line, if any, that a line of ``min_words`` or more is within one word edit of.

    ``before`` is the place of that line's first occurrence and always comes before the line's own.
    """
    long = lines.where(F.col("n") >= min_words)

    def around(head: Column, tail: Column, line: str = "line") -> tuple[Column, Column]:
        """The first ``head`` and the last ``tail`` words of the line."""
        return F.call_function("substring_index", F.col(line), F.lit(" "), head), F.call_function("substring_index", F.col(line), F.lit(" "), -tail)

    def open_part(m: Column, q: int) -> Column:
        """Key of a line when the edit lies in part ``q`` of the longer line, which has ``m`` words."""
        rest = F.xxhash64(*around(_cut(m, q), m - _cut(m, q + 1)))
        return F.struct(m.alias("m"), F.lit(q).alias("q"), rest.alias("rest"))

    keys = long.select("id", F.explode(F.array(*[open_part(F.col("n") + more, q) for more in (0, 1) for q in range(PARTS)])).alias("k")).select("id", "k.*")
    shared = keys.groupBy("m", "q", "rest").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").drop("a", "b")
    open_lines = written(keys.join(shared, ["m", "q", "rest"], "left_semi").distinct(), "open-lines")

    place = F.struct(*PLACE)
    texts = written(long.join(open_lines.select("id").distinct(), "id", "left_semi").groupBy("id")
                    .agg(F.min(F.struct(place.alias("place"), "n", "line")).alias("x")).select("id", "x.*"), "similar-lines")

    def without(i: Column, line: str = "line", n: str = "n") -> Column:
        """The line of ``n`` words without word ``i``; the whole line for 0."""
        return F.when(i == 0, F.col(line)).otherwise(F.concat_ws(" ", *[F.nullif(part, F.lit("")) for part in around(i - 1, F.col(n) - i, line)]))

    def bound(more: int) -> Column:
        return F.element_at(F.array(*[_cut(F.col("m"), q + more) for q in range(PARTS)]), F.col("q") + 1)

    # The longer line of a pair loses a word of the open part, the shorter one stays whole. The hash of the other
    # parts stands for them, so that a variant costs no more than the open part.
    n_open = F.col("n") - F.col("m") + bound(1) - bound(0)
    head = F.call_function("substring_index", F.col("line"), F.lit(" "), bound(0) + n_open)
    opened = (texts.join(open_lines, "id").select("id", "place", "m", "q", "rest", bound(0).alias("skipped"), n_open.alias("n_open"), (F.col("n") == F.col("m")).alias("longer"),
                                                  F.call_function("substring_index", head, F.lit(" "), -n_open).alias("open")))
    spots = F.when(F.col("longer"), F.sequence(F.lit(1), F.col("n_open"))).otherwise(F.array(F.lit(0)))
    variants = written(opened.select("*", F.explode(spots).alias("k"))
                       .select("id", "place", "m", F.when(F.col("k") > 0, F.col("skipped") + F.col("k")).otherwise(0).alias("spot"),
                               F.xxhash64("q", "rest", without(F.col("k"), "open", "n_open")).alias("variant")), "line-variants")
    # The earliest line of each variant and deleted word stands for all: every other one is within one edit of it.
    first = variants.groupBy("m", "variant", "spot").agg(F.min(F.struct("place", "id", "spot")).alias("first"))
    shorter = first.where("spot = 0").select("m", "variant", F.col("first").alias("before"))
    longer = first.where("spot > 0").groupBy("m", "variant").agg(F.min("first").alias("before"))
    mine = variants.select("id", "place", "m", "variant", "spot")
    links = (mine.where("spot > 0").join(first.select("m", "variant", "spot", F.col("first").alias("before")), ["m", "variant", "spot"])
             .select("id", "place", "spot", "before")
             .unionByName(mine.where("spot > 0").join(shorter, ["m", "variant"]).select("id", "place", "spot", "before"))
             .unionByName(mine.where("spot = 0").join(longer, ["m", "variant"]).select("id", "place", "spot", "before"))
             .where("before.place < place").select("id", "spot", "before.*").toDF("id", "spot", "before", "other", "other_spot"))
    # Equal hashes are checked on the words themselves.
    own = links.join(texts.select("id", "n", "line"), "id").select("id", "before", "other", "other_spot", without(F.col("spot")).alias("left"))
    both = own.join(texts.select(F.col("id").alias("other"), "n", "line"), "other").where(F.col("left") == without(F.col("other_spot")))
    return both.groupBy("id").agg(F.min("before").alias("before"))


def repeated_lines(documents: DataFrame, min_words: int = 8) -> DataFrame:
    """(doc_id, line_no, near) of every line to delete because an earlier line says the same.

    Earlier means a smaller doc_id, or a line further up. A line goes if it equals an earlier line, or if it has
    ``min_words`` or more and its first occurrence is within one word edit of an earlier line (``near``). Lines
    without words are never deleted; null texts have no lines. Equal lines are known by a 64-bit hash.
    """
    lines = written(worded_lines(documents.select("doc_id", "text")), "lines")
    first = lines.groupBy("id").agg(F.min(F.struct(*PLACE)).alias("first"))
    seen = first.join(near_lines(lines, min_words), "id", "left").select("id", "first", F.col("before").isNotNull().alias("near"))
    return lines.select(*PLACE, "id").join(seen, "id").where(F.col("near") | (F.struct(*PLACE) != F.col("first"))).select(*PLACE, "near")


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document with repeated lines: how many lines repeat earlier ones, exactly or nearly, and which."""
    found = repeated_lines(read_table(spark, folder, "documents"))
    return found.groupBy("doc_id").agg(F.count("*").alias("n_removed"), F.count_if("near").alias("n_near"), F.sort_array(F.collect_set("line_no")).alias("lines"))
