"""Fill-in-the-middle documents, cut at token boundaries that a wavelet matrix locates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import TextSlice, text_slices
from quarry.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

#: Classes of the bytes of a text: a letter after a letter, the first letter of a run,
#: a byte within a character, and the first byte of any other character.
LETTER, FIRST_LETTER, CONTINUATION, OTHER = range(4)


class WaveletMatrix:
    """Counts of a class among the first items of a sequence, for any class and place.

    One row of bits per bit of the class, each stably sorted by the bits above it, with
    the running sum of its ones. A rank follows a place down the rows.
    """

    def __init__(self, classes: np.ndarray, bits: int) -> None:
        self.rows = []
        for shift in reversed(range(bits)):
            ones = (classes >> shift & 1).astype(bool)
            before = np.zeros(len(classes) + 1, np.int32 if len(classes) < 1 << 31 else np.int64)
            np.cumsum(ones, out=before[1:])
            self.rows.append((shift, before))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` items have the class ``value``."""
        first, last = np.zeros_like(places), places
        for shift, before in self.rows:
            if value >> shift & 1:
                zeros = len(before) - 1 - before[-1]
                first, last = zeros + before[first], zeros + before[last]
            else:
                first, last = first - before[first], last - before[last]
        return last - first


def byte_classes(text: TextSlice) -> np.ndarray:
    """The class of each byte; a run of letters never crosses documents."""
    lower = text.data | 32
    letters = (lower >= 97) & (lower <= 122)
    after_letter = np.concatenate([[False], letters[:-1]])
    after_letter[text.offsets[:-1][text.offsets[:-1] < len(letters)]] = False
    other = np.where((text.data & 0xC0) == 0x80, CONTINUATION, OTHER)
    return np.where(letters, np.where(after_letter, LETTER, FIRST_LETTER), other).astype(np.uint8)


class Boundaries:
    """Tokens and characters of the documents of a slice, counted by ranks."""

    def __init__(self, text: TextSlice) -> None:
        self.starts, self.ends = text.offsets[:-1], text.offsets[1:]
        self.matrix = WaveletMatrix(byte_classes(text), bits=2)

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """Tokens of the slice that start before ``places``: letter runs and other characters."""
        return self.matrix.rank(FIRST_LETTER, places) + self.matrix.rank(OTHER, places)

    def characters(self, places: np.ndarray) -> np.ndarray:
        return places - self.matrix.rank(CONTINUATION, places)

    def after_tokens(self, counts: np.ndarray) -> np.ndarray:
        """Where the first ``counts`` tokens of each document end, by bisection on ranks."""
        low, high = self.starts.copy(), self.ends.copy()
        wanted = self.tokens(self.starts) + counts
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.tokens(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in text_slices(batch.column("text")):
            rows = batch.slice(text.first, text.last - text.first)
            draws = np.stack([rows.column(f"h{k}").to_numpy() for k in (1, 2, 3, 4)])
            cuts = Boundaries(text)
            n = cuts.tokens(cuts.ends) - cuts.tokens(cuts.starts)
            first = cuts.after_tokens(np.minimum(draws[0] % (n + 1), draws[1] % (n + 1)))
            second = cuts.after_tokens(np.maximum(draws[0] % (n + 1), draws[1] % (n + 1)))
            chars = np.diff(cuts.characters(np.stack([cuts.starts, first, second])), axis=0)

            data, outputs, forms = text.data.tobytes(), [], []
            plain = (draws[2] % 100 >= 100 - PLAIN_PERCENT) | (cuts.starts == cuts.ends)
            suffix_first = draws[3] % 100 < SUFFIX_FIRST_PERCENT
            marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
            for k, (a, b, c, d) in enumerate(zip(*(x.tolist() for x in (cuts.starts, first, second, cuts.ends)))):
                whole = data[a:d]
                if plain[k] or any(m in whole for m in marks):
                    plain[k] = True
                    outputs.append(whole)
                    forms.append("plain")
                elif suffix_first[k]:
                    outputs.append(b"".join([marks[1], data[c:d], marks[0], data[a:b], marks[2], data[b:c]]))
                    forms.append("spm")
                else:
                    outputs.append(b"".join([marks[0], data[a:b], marks[1], data[c:d], marks[2], data[b:c]]))
                    forms.append("psm")
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(n.astype(np.int64)),
                    pa.array(forms),
                    *(pa.array(x.astype(np.int64), mask=plain) for x in chars),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Rearrange documents so that a model learns to fill in their middle.

    A text is a row of tokens, each a run of ASCII letters or one other character. Two
    cuts between tokens, drawn from ``seed`` and the doc_id, give prefix, middle and
    suffix; these are written as ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or, for a
    fifth of them, as ``<S>suffix<P>prefix<M>middle`` (``spm``). A tenth of the documents
    keep their text (``plain``), as do empty texts and texts with one of the three marks.

    Returns ``doc_id``, ``n`` tokens, ``form``, ``prefix_chars`` and ``middle_chars`` (null
    if plain), and ``output``. A null text is empty. Rows with the same doc_id, or without
    one, are cut by the same draws. Nothing is shuffled, and each text is used whole.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    return docs.select("doc_id", "text", *draws).mapInArrow(
        _rearranged, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each of ``documents`` was rearranged, with checksums of its output and of the text rebuilt from it."""
    filled = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")))
    return filled.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
