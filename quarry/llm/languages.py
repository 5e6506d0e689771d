"""Language of documents by hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import TextSlice, text_slices
from quarry.sources.tables import table_path

DIMENSIONS = 1024
NGRAM = 3
#: Distinct n-grams whose vectors are in memory at once.
NGRAM_BLOCK = 4096


class Letters:
    """Lower-case forms and random vectors of letters, made as letters are first seen."""

    def __init__(self, dimensions: int) -> None:
        self.dimensions = dimensions
        self.forms = np.full(0x110000, -1, np.int32)
        self.index = {0: 0}
        self.vectors = self._random(0)[None]

    def _random(self, letter: int) -> np.ndarray:
        return np.random.default_rng([7, letter]).choice(np.array([-1, 1], np.int8), self.dimensions)

    def numbers(self, points: np.ndarray) -> np.ndarray:
        """Numbers of the letters of code points; 0 for anything that is no letter."""
        seen = np.zeros(0x110000, bool)
        seen[points] = True
        new = [self.vectors]
        for point in np.flatnonzero(seen & (self.forms < 0)):
            form = ord(chr(point).lower()[0]) if chr(point).isalpha() else 0
            if form not in self.index:
                self.index[form] = len(self.index)
                new.append(self._random(form)[None])
            self.forms[point] = self.index[form]
        if len(new) > 1:
            self.vectors = np.concatenate(new)
        return self.forms[points]


def profiles(text: TextSlice, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
    """The bundle of each document's n-gram vectors, and its number of letters.

    An n-gram binds the vectors of its letters, each rotated by its place, by
    multiplication, and weighs by the logarithm of its count, so that a phrase repeated
    over and over does not outweigh the rest. What is no letter counts as a gap, and a
    run of gaps as one.
    """
    starts = text.offsets[:-1] + np.arange(len(text.offsets) - 1)
    joined = np.insert(text.data, text.offsets[:-1], 10)
    numbers = letters.numbers(np.frombuffer(joined.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32))
    points_before = np.cumsum(np.append(0, (joined & 0xC0) != 0x80))[np.append(starts, len(joined))]
    owner = np.repeat(np.arange(len(starts)), np.diff(points_before))
    n_letters = np.bincount(owner[numbers > 0], minlength=len(starts))

    told = np.ones(len(numbers), bool)
    told[1:] = (numbers[1:] > 0) | (numbers[:-1] > 0) | (owner[1:] != owner[:-1])
    numbers, owner = numbers[told].astype(np.int64), owner[told]
    codes = np.zeros(max(0, len(numbers) - NGRAM + 1), np.int64)
    for k in range(NGRAM):
        codes = codes * len(letters.vectors) + numbers[k : k + len(codes)]
    inside = owner[: len(codes)] == owner[NGRAM - 1 :] if len(codes) else np.zeros(0, bool)
    grams, place = np.unique(codes[inside], return_inverse=True)
    owner = owner[: len(codes)][inside]

    bundles = np.zeros((len(starts), letters.dimensions), np.float32)
    by_gram = np.argsort(place, kind="stable")
    place, owner = place[by_gram], owner[by_gram]
    for first in range(0, len(grams), NGRAM_BLOCK):
        block = grams[first : first + NGRAM_BLOCK]
        vectors = np.ones((len(block), letters.dimensions), np.int8)
        for k in range(NGRAM):
            vectors *= np.roll(letters.vectors, k, axis=1)[block % len(letters.vectors)]
            block = block // len(letters.vectors)
        a, b = np.searchsorted(place, [first, first + NGRAM_BLOCK])
        cells = owner[a:b] * len(vectors) + place[a:b] - first
        counts = np.bincount(cells, minlength=len(starts) * len(vectors)).reshape(len(starts), -1)
        bundles += np.log1p(counts, dtype=np.float32) @ vectors.astype(np.float32)
    return bundles, n_letters


def _normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _language_sums(dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = Letters(dimensions), {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            for text in text_slices(batch.column(0)):
                bundles = _normalised(profiles(text, letters)[0])
                own = languages[text.first : text.last]
                for language in set(own):
                    totals[language] = totals.get(language, 0) + bundles[own == language].sum(axis=0, dtype=np.float64)
        if totals:
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": np.repeat(list(totals), dimensions),
                    "place": np.tile(np.arange(dimensions), len(totals)),
                    "total": np.concatenate(list(totals.values())),
                }
            )

    return sums


def language_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> tuple[list[str], np.ndarray]:
    """Languages and their unit prototype vectors, from columns ``text`` and ``lang``.

    A prototype bundles the unit profiles of all texts of its language. Each task sends
    one sum per language; the driver receives one vector per language. Rows without
    text or language are ignored.
    """
    rows = (
        labelled.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(_language_sums(dimensions), "lang string, place long, total double")
        .groupBy("lang", "place")
        .agg(F.sum("total").alias("total"))
        .orderBy("lang", "place")
        .toPandas()
    )
    return rows["lang"].drop_duplicates().tolist(), _normalised(rows["total"].to_numpy().reshape(-1, dimensions))


def predict_languages(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``.

    The score is the cosine between the document's profile and the nearest prototype,
    or 0 if that is negative. A text that is null or has no letter is ``und`` with score
    0, as is every text if no language was learned. Equal cosines give the first
    language in code point order. Columns named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters(prototypes.shape[1])
        names = np.array([*languages, "und"], object)
        for batch in batches:
            for text in text_slices(batch.column(len(kept))):
                bundles, n_letters = profiles(text, letters)
                cosines = np.append(_normalised(bundles) @ prototypes.T, np.full((len(bundles), 1), -2.0), axis=1)
                best = np.where(n_letters > 0, cosines.argmax(axis=1), len(languages))
                score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
                rows = batch.slice(text.first, len(best)).columns[:-1]
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array(names[best], pa.string()), pa.array(score.astype(np.float64))],
                    names=[*kept, "lang_pred", "score"],
                )

    given = docs.select(*kept, "text")
    schema = given.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return given.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from two thirds of them.

    A third, chosen by a checksum of the id, is held out of learning to measure accuracy.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    languages, prototypes = language_prototypes(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), languages, prototypes)
