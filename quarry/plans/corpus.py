"""Corpus jobs: word counts, checksums, top words and corpus sizes over a tree of text files.

Every job reads the corpus line table of ``tables_dir`` (only '.txt' files),
tokenizes lines on the JVM and aggregates with map-side combining.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import TOKEN_PATTERN, WHITESPACE_CLASS
from quarry.operators import words as W
from quarry.operators.spelling import bare_word, suggest_spellings
from quarry.sources.corpus import read_corpus_lines, whole_files
from quarry.sources.keys import read_keys
from quarry.sources.tables import checkpointed
from quarry.sources.text_files import read_text_lines

# DuckDB statements that state the same results over the raw tables, used to check the jobs.
CORPUS_LINES_SQL = (
    "SELECT path, line_no, line, split_part(path, '/', 1) AS dataset "
    "FROM corpus_lines WHERE ends_with(path, '.txt')"
)
CORPUS_TOKENS_SQL = (
    f"SELECT path, dataset, unnest(regexp_extract_all(line, '{TOKEN_PATTERN}')) AS word FROM ({CORPUS_LINES_SQL})"
)
WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({CORPUS_TOKENS_SQL}) GROUP BY word"
WORD_COUNT_BY_DATASET_SQL = (
    f"SELECT dataset, word, count(*)::BIGINT AS count FROM ({CORPUS_TOKENS_SQL}) GROUP BY dataset, word"
)
DOCUMENT_WORD_COUNTS_SQL = f"SELECT path, word, count(*)::BIGINT AS count FROM ({CORPUS_TOKENS_SQL}) GROUP BY path, word"
WORD_CHECKSUM_SQL = (
    "SELECT coalesce(sum(length(word) * count), 0)::BIGINT AS checksum, "
    "coalesce(sum(count), 0)::BIGINT AS n_tokens, count(*)::BIGINT AS n_words "
    f"FROM ({WORD_COUNT_SQL})"
)
TOP_WORDS_SQL = f"SELECT word, count FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 10"
TOP_WORDS_BY_DATASET_SQL = (
    f"SELECT dataset, word, count FROM ({WORD_COUNT_BY_DATASET_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY count DESC, word) <= 10"
)
DISTINCT_WORDS_EXACT_SQL = (
    f"SELECT dataset, count(word)::BIGINT AS true_n FROM (SELECT DISTINCT dataset FROM ({CORPUS_LINES_SQL})) "
    f"LEFT JOIN ({WORD_COUNT_BY_DATASET_SQL}) USING (dataset) GROUP BY dataset"
)
CORPUS_FILE_COUNT_SQL = (
    f"SELECT dataset, count(DISTINCT path)::BIGINT AS n_files FROM ({CORPUS_LINES_SQL}) GROUP BY dataset"
)
CORPUS_SIZE_STATS_SQL = (
    "SELECT l.dataset, l.n_files, l.n_lines, l.n_tokens, coalesce(v.true_n, 0)::BIGINT AS n_words, l.n_chars FROM ("
    "SELECT dataset, count(DISTINCT path)::BIGINT AS n_files, count(*)::BIGINT AS n_lines, "
    f"sum(len(regexp_extract_all(line, '{TOKEN_PATTERN}')))::BIGINT AS n_tokens, "
    f"sum(length(regexp_replace(line, '{WHITESPACE_CLASS}', '', 'g')))::BIGINT AS n_chars "
    f"FROM ({CORPUS_LINES_SQL}) GROUP BY dataset) l LEFT JOIN ({DISTINCT_WORDS_EXACT_SQL}) v USING (dataset)"
)
TOKENIZE_WORDS_SQL = (
    "SELECT path, line_no, CAST(generate_subscripts(t, 1) AS INT) AS pos, unnest(t) AS word FROM ("
    f"SELECT path, line_no, regexp_extract_all(line, '{TOKEN_PATTERN}') AS t FROM ({CORPUS_LINES_SQL}))"
)
SCAN_TEXT_CORPUS_SQL = (
    "SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS text, count(*)::BIGINT AS n_lines "
    f"FROM ({CORPUS_LINES_SQL}) GROUP BY path"
)
WORD_LENGTH_DISTRIBUTION_SQL = (
    "SELECT dataset, CAST(length(word) AS INT) AS length, sum(count)::BIGINT AS n_tokens, count(*)::BIGINT AS n_words "
    f"FROM ({WORD_COUNT_BY_DATASET_SQL}) GROUP BY dataset, length(word)"
)
FILE_KEYWORDS_SQL = f"""
WITH counts AS ({DOCUMENT_WORD_COUNTS_SQL}),
spread AS (SELECT word, count(*) AS n_files FROM counts GROUP BY word),
scored AS (
  SELECT path, word, count, n_files,
    round(count * ln((SELECT count(DISTINCT path) FROM ({CORPUS_LINES_SQL})) / n_files), 6) AS score
  FROM counts JOIN spread USING (word)
)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank, word, count, n_files, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
WORD_COLLOCATIONS_SQL = f"""
WITH words AS (
  SELECT path, line_no, unnest(found) AS word, generate_subscripts(found, 1) AS pos
  FROM (SELECT path, line_no, regexp_extract_all(line, '{TOKEN_PATTERN}') AS found FROM ({CORPUS_LINES_SQL}))
),
pairs AS (
  SELECT word AS a, lead(word) OVER (PARTITION BY path ORDER BY line_no, pos) AS b FROM words QUALIFY b IS NOT NULL
),
counts AS (
  SELECT a, b, count(*) AS o, sum(count(*)) OVER (PARTITION BY a)::DOUBLE AS na,
    sum(count(*)) OVER (PARTITION BY b)::DOUBLE AS nb, sum(count(*)) OVER ()::DOUBLE AS n
  FROM pairs GROUP BY a, b
),
scored AS (
  SELECT a, b, o, round(2 * (o * ln(o / (na * nb / n))
    + CASE WHEN na > o THEN (na - o) * ln((na - o) / (na * (n - nb) / n)) ELSE 0 END
    + CASE WHEN nb > o THEN (nb - o) * ln((nb - o) / ((n - na) * nb / n)) ELSE 0 END
    + CASE WHEN n - na - nb + o > 0 THEN (n - na - nb + o) * ln((n - na - nb + o) / ((n - na) * (n - nb) / n)) ELSE 0 END
  ), 3) AS score
  FROM counts WHERE o > na * nb / n
)
SELECT row_number() OVER (ORDER BY score DESC, a, b)::INT AS rank, a AS first_word, b AS second_word, o AS count, score
FROM scored ORDER BY rank LIMIT 100
"""
CORPUS_INGEST_SQL = f"SELECT path, line_no, line FROM ({CORPUS_LINES_SQL})"
WORD_COUNT_REPORT_SQL = (
    "SELECT word, count, "
    f"(SELECT count(DISTINCT path) FROM ({CORPUS_LINES_SQL}))::BIGINT AS n_files, "
    f"(SELECT checksum FROM ({WORD_CHECKSUM_SQL})) AS checksum "
    f"FROM ({TOP_WORDS_SQL})"
)


def scan_text_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per corpus file: ``path``, whole ``text`` (lines joined by LF) and ``n_lines``."""
    return whole_files(read_corpus_lines(spark, tables_dir))


def corpus_file_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct corpus files per dataset."""
    lines = read_corpus_lines(spark, tables_dir)
    return lines.groupBy("dataset").agg(F.count_distinct("path").alias("n_files"))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: ``path, line_no, pos, word``."""
    return W.tokenize(read_corpus_lines(spark, tables_dir))


def document_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies within each corpus file."""
    lines = W.in_parts(read_corpus_lines(spark, tables_dir))
    return W.count_words(W.words(lines, keep=("path",)), by=("path",))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus-wide word frequencies."""
    return W.count_words(W.words(read_corpus_lines(spark, tables_dir)))


def word_count_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of each dataset separately."""
    lines = read_corpus_lines(spark, tables_dir)
    return W.count_words(W.words(lines, keep=("dataset",)), by=("dataset",))


def merge_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dataset frequency tables merged by adding counts; equals the corpus-wide count."""
    # The per-dataset table is the union of one frequency table per dataset.
    per_dataset = word_count_by_dataset(spark, tables_dir)
    return W.merge_word_counts(per_dataset)


def word_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: checksum, token occurrences and distinct words."""
    return W.checksum(word_count(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words."""
    return W.top_words(word_count(spark, tables_dir), k)


def top_words_by_dataset(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each dataset."""
    return W.top_words_by(word_count_by_dataset(spark, tables_dir), "dataset", k).select(
        "dataset", "word", "count"
    )


def word_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and token length in code points: token occurrences and distinct tokens."""
    counts = word_count_by_dataset(spark, tables_dir)
    return counts.groupBy("dataset", F.length("word").alias("length")).agg(
        F.sum("count").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_words")
    )


def distinct_words_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct tokens of each dataset that has a corpus file; 0 without tokens."""
    counts = word_count_by_dataset(spark, tables_dir).groupBy("dataset").agg(F.count(F.lit(1)).alias("true_n"))
    return corpus_datasets(spark, tables_dir).join(counts, "dataset", "left").fillna(0, ["true_n"])


def corpus_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The datasets that have a corpus file."""
    return read_corpus_lines(spark, tables_dir).select("dataset").distinct()


def corpus_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: files, lines, token occurrences, distinct tokens and non-whitespace characters.

    Lines are tokenized once: token, distinct-token and character totals all come
    from the per-dataset word counts (characters = length × count), while files
    and lines are counted on the line table without tokenizing.
    """
    lines = read_corpus_lines(spark, tables_dir)
    line_stats = lines.groupBy("dataset").agg(
        F.count_distinct("path").alias("n_files"), F.count(F.lit(1)).alias("n_lines")
    )
    word_stats = (
        W.count_words(W.words(lines, keep=("dataset",)), by=("dataset",))
        .groupBy("dataset")
        .agg(
            F.sum("count").cast("bigint").alias("n_tokens"),
            F.count(F.lit(1)).alias("n_words"),
            F.sum(F.length("word").cast("bigint") * F.col("count")).cast("bigint").alias("n_chars"),
        )
    )
    return line_stats.join(word_stats, "dataset", "left").select(
        "dataset",
        "n_files",
        "n_lines",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_tokens", "n_words", "n_chars")],
    )


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each corpus file that are frequent in it and rare in the others."""
    counts = checkpointed(document_word_counts(spark, tables_dir))
    n_files = read_corpus_lines(spark, tables_dir).agg(F.count_distinct("path")).scalar()
    return W.keywords(counts, n_files, k)


def word_collocations(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` word pairs of the corpus that stand side by side far more often than chance."""
    pairs = W.word_pairs(read_corpus_lines(spark, tables_dir))
    return W.collocations(checkpointed(pairs.groupBy("first_word", "second_word").count()), k)


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus words that the key list lacks, with the key that each was probably meant to be."""
    tokens = word_count(spark, tables_dir).select(bare_word("word").alias("word"), "count").where("word != ''")
    counts = checkpointed(tokens.groupBy("word").agg(F.sum("count").alias("count")))
    keys = read_keys(spark, tables_dir).select(bare_word("key").alias("word")).where("word != ''").distinct()
    return suggest_spellings(counts, checkpointed(keys))


@dataclass
class WordCountReport:
    """Outputs of the word-count job: the top words with file count and checksum on each row."""

    rows: DataFrame
    counts: DataFrame


def word_count_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` words with their counts; every row repeats ``n_files`` and ``checksum``."""
    return word_count_job(spark, tables_dir, k).rows


def word_count_job(spark: SparkSession, tables_dir: str, k: int = 10) -> WordCountReport:
    """Run the word-count job; fails early if the corpus location does not exist."""
    return _report(read_corpus_lines(spark, tables_dir), k)


def text_tree_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The word-count report computed straight from a folder tree of '.txt' files.

    Files are read line by line (see :func:`read_text_lines`); a missing folder
    fails before any work is planned.
    """
    return _report(read_text_lines(spark, root), k).rows


def _report(lines: DataFrame, k: int) -> WordCountReport:
    counts = W.count_words(W.words(lines))
    n_files = lines.agg(F.count_distinct("path")).scalar()
    total = W.checksum(counts).select("checksum").scalar()
    rows = W.top_words(counts, k).select(
        "word", "count", n_files.alias("n_files"), total.alias("checksum")
    )
    return WordCountReport(rows=rows, counts=counts)
