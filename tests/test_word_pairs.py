"""Neighbouring words and spelling suggestions against plain Python."""

import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.spelling import bare_word, suggest_spellings
from quarry.operators.words import in_parts, word_pairs


def test_pairs_span_lines_and_blocks_but_not_files(spark):
    rng = random.Random(4)
    lines = [(f"{k % 3}.txt", k // 3 + 1, " ".join(rng.choices("abé", k=rng.choice([0, 0, 1, 2, 5])))) for k in range(90)]
    expected = Counter()
    for path in {p for p, *_ in lines}:
        words = " ".join(line for p, _, line in sorted(lines) if p == path).split()
        expected.update(zip(words, words[1:]))
    got = word_pairs(spark.createDataFrame(lines, "path string, line_no long, line string").repartition(4), block_lines=4)
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_suggestions_match_comparing_all_words(spark):
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("abé😀", k=rng.randint(1, 5))) for _ in range(160)} | {"x" * 3000})
    counts = {w: rng.randint(1, 4) for w in words[::2]}
    dictionary = [w for k, w in enumerate(words) if k % 3 == 0 and len(w) < 9]

    def edits(w):
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        return {a + c + b[j:] for a, b in cuts for c in ["", *"abé😀"] for j in (0, 1)} - {w}

    expected = set()
    for w in set(counts) - set(dictionary):
        near = [(-counts.get(d, 0), d) for d in dictionary if d in edits(w)]
        n, best = min(near, default=(None, None))
        expected.add((w, counts[w], best, None if n is None else -n))
    got = suggest_spellings(
        spark.createDataFrame(list(counts.items()), "word string, count long"),
        spark.createDataFrame([(w,) for w in dictionary], "word string"),
    )
    assert {tuple(r) for r in got.collect()} == expected
    nothing = spark.createDataFrame([], "word string")
    assert suggest_spellings(spark.createDataFrame([("a", 1)], "word string, count long"), nothing).collect() == [("a", 1, None, None)]


def test_bare_words(spark):
    texts = spark.createDataFrame([("(Don't!)",), ("--",), (" New York 2 ",), ("É",), ("",)], "text string")
    assert [r[0] for r in texts.select(bare_word("text")).collect()] == ["don't", "", "new york", "é", ""]


def test_lines_of_one_piece_are_dealt_to_several_tasks(spark):
    lines = spark.range(0, 40_000, 1, 1).selectExpr("'a.txt' AS path", "id AS line_no", "concat('word ', id) AS line")
    parts = in_parts(lines, part_bytes=50_000, block_lines=1_000)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) <= 10_000
    assert parts.exceptAll(lines).isEmpty()
    assert in_parts(lines.limit(0)).isEmpty()
