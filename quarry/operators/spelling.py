"""Suggestions for words that a dictionary lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bare_word(text: Column | str) -> Column:
    """``text`` from its first letter or mark to its last, in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(text, r"(?s)[\p{L}\p{M}](?:.*[\p{L}\p{M}])?", 0))


def _variants(word: str) -> Column:
    """Hashes of a word and of all that is left of it without one of its characters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))),
    )
    return F.explode(F.array_distinct(F.array_append(shorter, F.xxhash64(word)))).alias("variant")


def suggest_spellings(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """For each word that ``dictionary`` lacks, the word in it that was probably meant.

    ``counts`` has distinct ``word`` values with their ``count``, ``dictionary`` distinct
    ``word`` values. Returns ``word, count, suggestion, suggestion_count``. The suggestion
    is one inserted, deleted or replaced character away, and of such words the most
    frequent one in ``counts``, then the smaller one; it is null if there is none.

    Two words so near share a variant: one of the words, or both, without a character. So
    they meet in an equi-join, and no word is compared with the whole dictionary. Words
    more than a character longer than any in the dictionary are not taken apart.
    """
    known = dictionary.join(counts, "word", "left").select(
        F.col("word").alias("suggestion"), F.coalesce("count", F.lit(0)).alias("suggestion_count")
    )
    unknown = counts.join(dictionary, "word", "left_anti")
    longest = dictionary.agg(F.max(F.length("word"))).scalar()
    best = (
        unknown.where(F.length("word") <= longest + 1)
        .select("word", _variants("word"))
        .join(known.select("*", _variants("suggestion")), "variant")
        .where(F.levenshtein("word", "suggestion", 1) == 1)
        .groupBy("word")
        .agg(F.min(F.struct((-F.col("suggestion_count")).alias("rarity"), "suggestion", "suggestion_count")).alias("best"))
    )
    return unknown.join(best, "word", "left").select("word", "count", "best.suggestion", "best.suggestion_count")
