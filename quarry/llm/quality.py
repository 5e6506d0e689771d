"""Quality rules: text measures per document and lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import free_name
from quarry.llm.text_arrays import RollingHash, TextSlice, find_words, lower_ascii, text_slices
from quarry.sources.tables import checkpointed, table_path

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Words at each end of a line by which an edited copy of it is still known.
END_WORDS = 8
SYMBOLS = b"#*$%&|<>"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _first_of_kind(owner: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its owner has no equal item before it, and how often it has it."""
    order = np.lexsort((np.arange(len(owner)), *keys, owner))
    new = np.ones(len(owner), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in (owner, *keys)], axis=0)
    first, times = np.empty(len(owner), bool), np.empty(len(owner), np.int64)
    first[order] = new
    starts = np.flatnonzero(new)
    times[order] = np.repeat(np.diff(np.append(starts, len(owner))), np.diff(np.append(starts, len(owner))))
    return first, times


def measure(text: TextSlice, rolling: RollingHash, over_words: RollingHash) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """The measures of each document, and its lines that have a word.

    The lines come as owner, place among all lines of the document, hash, hashes of the
    first and the last words, and number of words. Hashes are made of words in lower case, so spacing and capitals do not matter.
    """
    data, offsets = text.data, text.offsets
    n_docs = len(offsets) - 1
    words = find_words(text)
    n_words = np.diff(words.bounds)
    owner = np.repeat(np.arange(n_docs), n_words)

    def per_document(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    spaces = (data == 32) | ((data >= 9) & (data <= 13))
    word_chars = per_document(~spaces & ((data & 0xC0) != 0x80))
    n_symbols = per_document(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))

    line_starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    line_of_word = np.searchsorted(line_starts, words.starts, "right") - 1
    lines, first_word = np.unique(line_of_word, return_index=True)
    last_word = np.append(first_word, len(line_of_word))[1:]
    line_owner = owner[first_word]
    line_ends = np.append(line_starts, len(data))[lines + 1]
    line_ends = np.minimum(line_ends - (data[line_ends - 1] == 10), offsets[line_owner + 1])

    rolling.load(data)
    lengths = (line_ends - line_starts[lines]).astype(np.uint64)
    first, _ = _first_of_kind(line_owner, rolling.ranges(line_starts[lines], line_ends), lengths)
    n_dup_lines = np.bincount(line_owner[~first], minlength=n_docs)

    over_words.load(rolling.ranges(words.starts, words.ends))
    covered = np.zeros(len(owner) + 1, np.int64)
    if len(owner) >= REPEAT_WINDOW:
        whole = np.flatnonzero(owner[REPEAT_WINDOW - 1 :] == owner[: len(owner) - REPEAT_WINDOW + 1])
        _, times = _first_of_kind(owner[whole], over_words.windows(REPEAT_WINDOW)[whole])
        np.add.at(covered, whole[times > 1], 1)
        np.add.at(covered, whole[times > 1] + REPEAT_WINDOW, -1)
    n_repeat_words = np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=n_docs)

    over_words.load(rolling.load(lower_ascii(data)).ranges(words.starts, words.ends))
    normalised = over_words.ranges(first_word, last_word)
    head = over_words.ranges(first_word, np.minimum(first_word + END_WORDS, last_word))
    tail = over_words.ranges(np.maximum(last_word - END_WORDS, first_word), last_word)
    measures = np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words])
    place = lines - np.searchsorted(line_starts, offsets[line_owner])
    return measures, (line_owner, place, normalised, head, tail, last_word - first_word)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rolling, over_words = RollingHash(), RollingHash()
    for batch in batches:
        for text in text_slices(batch.column("text")):
            measures, (owner, place, line, head, tail, words) = measure(text, rolling, over_words)
            ends = np.searchsorted(owner, np.arange(text.last - text.first + 1)).astype(np.int32)
            rows = batch.slice(text.first, text.last - text.first)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("host"),
                    rows.column("text_hash"),
                    *map(pa.array, measures),
                    *(pa.ListArray.from_arrays(ends, x.view(np.int64)) for x in (line, head, tail)),
                    *(pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (words, place)),
                ],
                names=["doc_id", "host", "text_hash", *MEASURES, "line", "head", "tail", "words", "place"],
            )


def _judged(docs: DataFrame, host: str, min_documents: int, min_left_share: float) -> DataFrame:
    """The columns of ``quality_verdicts``, and hashes of the host and the text."""
    measured = checkpointed(
        docs.select("doc_id", F.xxhash64(host).alias("host"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
            _measured,
            "doc_id long, host long, text_hash long, "
            + ", ".join(f"{m} long" for m in MEASURES)
            + ", line array<long>, head array<long>, tail array<long>, words array<int>, place array<int>",
        )
    )
    texts = measured.dropDuplicates(["host", "text_hash"])
    common_ends = (
        texts.select("host", F.explode(F.array_union("head", "tail")).alias("end"))
        .groupBy("host", "end")
        .agg(F.count("*").alias("n_texts"))
        .where(F.col("n_texts") >= min_documents)
        .select("host", "end")
    )
    lines = texts.select(
        "host", "text_hash", "n_words", F.explode(F.arrays_zip("line", "head", "tail", "words", "place")).alias("l")
    )
    ends = F.explode(F.array_distinct(F.array("l.head", "l.tail"))).alias("end")
    common = checkpointed(
        lines.select("host", "text_hash", "n_words", "l.place", "l.line", "l.words", ends)
        .join(common_ends, ["host", "end"])
        .groupBy("host", "text_hash", "place")
        .agg(*(F.first(c).alias(c) for c in ("n_words", "line", "words")))
    )
    with_own_text = (
        common.groupBy("host", "text_hash")
        .agg(F.first("n_words").alias("n_words"), F.sum("words").alias("common_words"))
        .where(F.col("n_words") - F.col("common_words") >= min_left_share * F.col("n_words"))
    )
    boilerplate = (
        common.join(with_own_text, ["host", "text_hash"], "left_semi")
        .select("host", "text_hash", "line")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("n_texts"))
        .where(F.col("n_texts") >= min_documents)
        .select("host", "line")
    )
    removed = (
        common.join(boilerplate, ["host", "line"])
        .groupBy("host", "text_hash")
        .agg(F.sum("words").alias("n_line_words_removed"), F.sort_array(F.collect_list("place")).alias("removed_lines"))
    )
    left = F.col("n_words") - F.col("n_line_words_removed")
    depleted = (F.col("n_line_words_removed") > 0) & (
        (left < MIN_WORDS) | (left < min_left_share * F.col("n_words"))
    )
    return (
        measured.join(removed, ["host", "text_hash"], "left")
        .withColumn("n_line_words_removed", F.coalesce("n_line_words_removed", F.lit(0)))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
    )


def quality_verdicts(
    docs: DataFrame,
    host: str = "source",
    min_documents: int = 10,
    min_left_share: float = 0.3,
) -> DataFrame:
    """Measures and a verdict for each row of ``docs``.

    A line is boilerplate if at least ``min_documents`` different texts of a host have it
    beside text of their own. The number is the same for hosts of any size, so a notice on
    a small part of a large host counts too. A text has its own if at least
    ``min_left_share`` of its words lie in lines that fewer texts have, also edited. So
    copies of a document, edited or not, never make its lines boilerplate, however many
    there are.

    A document is rejected if it has under 20 words, if over 30 percent of its words lie
    in 8-word windows that it repeats (``base_failed``), or if under 20 words or under
    ``min_left_share`` of its words are left without its boilerplate lines.

    Returns ``doc_id``, the measures, ``base_failed``, ``n_line_words_removed``, ``kept``
    and ``removed_lines``, the places of the boilerplate lines among the lines of the text,
    from 0. A null text has no words, and so fails; rows without a host form one host;
    repeated rows get equal results.
    """
    judged = _judged(docs, host, min_documents, min_left_share)
    return judged.select("doc_id", *MEASURES, "base_failed", "n_line_words_removed", "kept", "removed_lines")


def clean_documents(docs: DataFrame, host: str = "source", min_documents: int = 10, min_left_share: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, without their boilerplate lines."""
    of_host, of_text, lines = (free_name(docs, c) for c in ("of_host", "of_text", "removed_lines"))
    kept = (
        _judged(docs, host, min_documents, min_left_share)
        .where("kept")
        .select(F.col("host").alias(of_host), F.col("text_hash").alias(of_text), F.col("removed_lines").alias(lines))
        .dropDuplicates([of_host, of_text])
    )
    names = docs.columns
    place = names.index("text")
    given = docs.join(kept, (F.xxhash64(host) == F.col(of_host)) & (F.xxhash64("text") == F.col(of_text)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, texts = batch.columns[:-1], batch.column(place).to_pylist()
            for k, removed in enumerate(map(set, batch.column(len(columns)).to_pylist())):
                if removed:
                    texts[k] = "\n".join(line for j, line in enumerate(texts[k].split("\n")) if j not in removed)
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return given.select(*names, lines).mapInArrow(cut, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts for all of ``documents``, with its sources as hosts."""
    return quality_verdicts(spark.read.parquet(table_path(tables_dir, "documents")))
