"""Word counting over corpus line tables.

Counts are grouped aggregations, so Spark combines them map-side before the
shuffle: a hot word costs one partial row per task, not one row per occurrence.
Top-k lists are taken with ordered limits or rank-limited windows, which Spark
also pre-limits per task before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import tokens


def in_parts(lines: DataFrame, part_bytes: int = 16 << 20, block_lines: int = 10_000) -> DataFrame:
    """``lines`` dealt out anew, about ``part_bytes`` of text to a task.

    A task that counts the words of each file apart keeps most of its text in memory. A stored
    table can come in far larger pieces. Lines that follow each other stay together in blocks.
    """
    n_bytes = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    return lines.repartition(n_bytes // part_bytes + 1, "path", F.floor(F.col("line_no") / block_lines))


def tokenize(lines: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``pos`` (1-based) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens("line")).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence with the ``keep`` columns and ``word`` (no positions)."""
    return lines.select(*keep, F.explode(tokens("line")).alias("word"))


def count_words(occurrences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Frequencies ``(*by, word, count)`` of a table of word occurrences."""
    return occurrences.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def merge_word_counts(*tables: DataFrame) -> DataFrame:
    """Add the counts of equal words over several ``(word, count)`` tables."""
    if not tables:
        raise ValueError("merge_word_counts needs at least one table")
    merged = tables[0].select("word", "count")
    for t in tables[1:]:
        merged = merged.unionByName(t.select("word", "count"))
    return merged.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def checksum(counts: DataFrame) -> DataFrame:
    """One row: ``checksum`` (sum of code-point length times count), ``n_tokens``, ``n_words``."""
    return counts.agg(
        F.coalesce(F.sum(F.length("word").cast("bigint") * F.col("count")), F.lit(0)).cast("bigint").alias("checksum"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
    )


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words; ties broken by word so the result is reproducible."""
    _check_k(k)
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def top_words_by(counts: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words within each value of ``by``.

    A rank filter over a window lets Spark keep at most ``k`` rows per group in each
    task before the shuffle, so a group holding most of the words is not sorted in
    one task.
    """
    _check_k(k)
    w = Window.partitionBy(by).orderBy(F.desc("count"), F.asc("word"))
    return counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def keywords(counts: DataFrame, n_files: Column, k: int = 10) -> DataFrame:
    """The ``k`` words that characterise each file: ``path, rank, word, count, n_files, score``.

    ``counts`` has one row per path and word, and is read twice; ``n_files`` is the number of
    files. A word scores by its count in the file times the logarithm of the share of
    files that have it, turned over: words of all files score 0 and are left out. Ties
    go to the smaller word.
    """
    _check_k(k)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") < n_files)
    best_first = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (
        counts.join(spread, "word")
        .withColumn("score", F.round(F.col("count") * F.log(n_files / F.col("n_files")), 6))
        .where("score > 0")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("path", "rank", "word", "count", "n_files", "score")
    )


def word_pairs(lines: DataFrame, block_lines: int = 10_000) -> DataFrame:
    """Each token of a file with the next one, as ``first_word`` and ``second_word``.

    Pairs also span line ends and blank lines. For these only the outer tokens of the
    lines are put in order, in blocks of ``block_lines`` lines, and then only the outer
    tokens of the blocks, so no task orders the lines of a whole file.
    """
    found = lines.select("path", "line_no", tokens("line").alias("words")).where("size(words) > 0")
    in_lines = found.select(
        F.explode(
            F.arrays_zip(
                F.slice("words", 1, F.size("words") - 1).alias("first_word"),
                F.slice("words", 2, F.size("words")).alias("second_word"),
            )
        ).alias("pair")
    ).select("pair.*")
    ends = found.select(
        "path",
        F.floor(F.col("line_no") / block_lines).alias("block"),
        "line_no",
        F.get("words", F.lit(0)).alias("opening"),
        F.element_at("words", -1).alias("closing"),
    )
    blocks = ends.groupBy("path", "block").agg(
        F.min_by("opening", "line_no").alias("opening"), F.max_by("closing", "line_no").alias("closing")
    )

    def across(parts: DataFrame, order: Window) -> DataFrame:
        return parts.select(F.col("closing").alias("first_word"), F.lead("opening").over(order).alias("second_word")).where(
            "second_word is not null"
        )

    between_lines = across(ends, Window.partitionBy("path", "block").orderBy("line_no"))
    return in_lines.union(between_lines).union(across(blocks, Window.partitionBy("path").orderBy("block")))


def collocations(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` word pairs that stand together far more often than chance: ``rank, first_word, second_word, count, score``.

    ``counts`` has one row per pair and is read several times. The score is the
    log-likelihood ratio of the pair's two-by-two table: it stays sound for rare words,
    unlike ratios of frequencies. Only pairs more frequent than by chance qualify.
    """
    _check_k(k)
    starts = counts.groupBy("first_word").agg(F.sum("count").alias("n_first"))
    ends = counts.groupBy("second_word").agg(F.sum("count").alias("n_second"))
    n = counts.agg(F.sum("count").cast("double")).scalar()
    both, a, b = (F.col(c).cast("double") for c in ("count", "n_first", "n_second"))

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    score = 2 * (
        part(both, a * b / n)
        + part(a - both, a * (n - b) / n)
        + part(b - both, (n - a) * b / n)
        + part(n - a - b + both, (n - a) * (n - b) / n)
    )
    best_first = [F.desc("score"), F.asc("first_word"), F.asc("second_word")]
    top = (
        counts.join(starts, "first_word")
        .join(ends, "second_word")
        .where(both > a * b / n)
        .select("first_word", "second_word", "count", F.round(score, 3).alias("score"))
        .orderBy(*best_first)
        .limit(k)
    )
    # At most k rows remain to be numbered.
    return top.select(F.row_number().over(Window.orderBy(*best_first)).alias("rank"), *top.columns)


def _check_k(k: int) -> None:
    if int(k) < 0:
        raise ValueError(f"k must be non-negative, got {k}")
