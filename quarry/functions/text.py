"""Text column functions: word tokens, n-grams and suffix stemming, all as built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default stop words removed from word tokens.
STOP_WORDS = ["the", "a", "an", "and", "or", "of", "to", "in", "on", "is", "are", "was", "for", "with", "that",
              "this", "it", "as", "at", "by", "be"]

# A token is a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def word_tokens(text: Column, stop_words: Sequence[str] = STOP_WORDS, min_len: int = 2) -> Column:
    """Lower-cased tokens with 2+ characters that are not stop words, in text order (empty for null)."""
    raw = F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.lower)
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    kept = F.filter(raw, lambda t: (F.length(t) >= min_len) & ~F.array_contains(stops, t))
    return F.coalesce(kept, F.array().cast("array<string>"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it, also for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def bigrams(tokens: Column) -> Column:
    """Consecutive token pairs joined by one space."""
    return once(tokens, lambda all_: F.transform(F.slice(all_, F.lit(2), F.greatest(F.size(all_) - 1, F.lit(0))),
                                                 lambda t, i: F.concat(F.get(all_, i), F.lit(" "), t)))


def distinct_counts(items: Column) -> Column:
    """The different strings of an array with their numbers, as an array of (item, n) in ascending order."""
    def starts(ordered: Column) -> Column:
        return F.filter(F.transform(ordered, lambda x, i: F.when((i == 0) | (x != F.get(ordered, i - 1)), i)), lambda i: i.isNotNull())

    def counts(ordered: Column, first: Column) -> Column:
        return F.transform(first, lambda at, k: F.struct(
            F.get(ordered, at).alias("item"), (F.coalesce(F.get(first, k + 1), F.size(ordered)) - at).cast("bigint").alias("n")))

    return once(F.sort_array(items), lambda ordered: once(starts(ordered), lambda first: counts(ordered, first)))


# Suffix rules applied one after the other: (pattern, replacement).
SUFFIX_RULES = [
    (r"(\p{L}{2})ie[sd]$", "$1y"),                  # cities, tried
    (r"(\p{L}{2}[^siu])s$", "$1"),                  # boxes, not class, bus or basis
    (r"(\p{L}{2})i(?:ly|ness)$", "$1y"),            # happily
    (r"(\p{L}{3})(?:ly|ness)$", "$1"),              # quickly
    (r"([aeiouy].*ee)d$", "$1"),                    # agreed
    (r"^(.*[aeiouy].*)(?:(?<!e)ed|ing)$", "$1"),    # jumped, running; not red, need or bring
    (r"([^aeioulsz])\1$", "$1"),                    # runn
    (r"([aeiouy].*)e$", "$1"),                      # make
]


def suffix_stem(token: Column, rules=SUFFIX_RULES) -> Column:
    """A stem that the forms of a regular English word share; it need not be a word itself."""
    for pattern, replacement in rules:
        token = F.regexp_replace(token, pattern, replacement)
    return token


#: Words before a full stop that ends no sentence.
ABBREVIATIONS = ("mr", "mrs", "ms", "dr", "prof", "st", "vs", "e.g", "i.e")


def sentences(text: str, abbreviations: Sequence[str] = ABBREVIATIONS) -> Column:
    """The sentences of a text column in order, white space trimmed.

    A sentence ends after closing marks (. ! ? …) and any quotes or brackets directly behind them, where white space or
    the end of the text follows. A single full stop behind an abbreviation ends nothing unless the text ends there.
    """
    short = "|".join(a.replace(".", r"\.") for a in abbreviations)
    marks, closers = "[.!?…]", "[\"'”’»)\\]]*"
    stop = rf"(?<!{marks})(?<!(?<![\p{{L}}.])(?i:{short}))\.(?!{marks})" if short else r"\."
    more = rf"(?:{marks}{{2,}}|[!?…])"
    pattern = rf"(?sU).*?(?:(?={marks})(?<!{marks})(?:{stop}|{more}){closers}(?=\s|\z)|\z)"
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    return F.filter(F.transform(found, lambda s: F.regexp_replace(s, r"(?U)^\s+|(?<!\s)\s+\z", "")), lambda s: s != "")
