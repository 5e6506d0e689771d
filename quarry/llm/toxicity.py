"""Toxic documents by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import RollingHash, TextSlice, find_words, text_slices
from quarry.sources.tables import table_path

FEATURE_BITS = 18
#: Most labelled documents that a chain is fitted on.
SAMPLE_ROWS = 10_000
FOLDS = 3
STEPS = 100
#: Bytes of a word's start that are a feature of their own, for inflected forms.
PREFIX_BYTES = 5
#: Documents of average kind that a word's share of positive documents is mixed with.
PRIOR_DOCUMENTS = 10


class Rows(NamedTuple):
    """Sparse rows of word features; row i has ``features[bounds[i]:bounds[i + 1]]``."""

    features: np.ndarray
    bounds: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each row's features."""
        return np.diff(np.concatenate([[0.0], np.cumsum(weights[self.features], dtype=np.float64)])[self.bounds])

    def take(self, rows: np.ndarray) -> Rows:
        lengths = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        return Rows(self.features[np.repeat(self.bounds[rows] - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds)


    def where(self, told: np.ndarray) -> Rows:
        """The rows with only the features that ``told`` marks."""
        kept = told[self.features]
        return Rows(self.features[kept], np.concatenate([[0], np.cumsum(kept)])[self.bounds])


class Link(NamedTuple):
    """One classifier: weights of words and of the earlier categories' probabilities."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows.sums(self.words) + earlier @ self.earlier + self.bias, -30, 30)))


def word_features(text: TextSlice, rolling: RollingHash) -> Rows:
    """The distinct words and word starts of each document, hashed.

    Words are in lower case and end at ASCII punctuation.
    """
    data = text.data
    upper = (data >= 65) & (data <= 90)
    told = upper | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data >= 128)
    plain = text._replace(data=np.where(told, data + np.uint8(32) * upper, np.uint8(32)))
    words = find_words(plain)
    rolling.load(plain.data)
    hashes = np.concatenate(
        [
            rolling.ranges(words.starts, words.ends),
            ~rolling.ranges(words.starts, np.minimum(words.ends, words.starts + PREFIX_BYTES)),
        ]
    ) >> np.uint64(64 - FEATURE_BITS)
    n_docs = len(text.offsets) - 1
    owner = np.tile(np.repeat(np.arange(n_docs), np.diff(words.bounds)), 2)
    keys = np.unique((owner << FEATURE_BITS) + hashes.astype(np.int64))
    bounds = np.searchsorted(keys, np.arange(n_docs + 1) << FEATURE_BITS)
    return Rows(keys & ((1 << FEATURE_BITS) - 1), bounds)


def fit_link(rows: Rows, earlier: np.ndarray, truth: np.ndarray) -> Link:
    """Logistic regression on words scaled by how much they tell, by accelerated gradient steps.

    A word's scale is its log-odds ratio between positive and other documents, shrunk to
    0 for rare words. Words that tell little are left out, so a long document's many
    neutral words weigh nothing.
    """
    n_features = 1 << FEATURE_BITS
    lengths = np.diff(rows.bounds)
    share = np.clip(truth.mean() if len(truth) else 0.0, 1e-3, 1 - 1e-3)
    odds = float(np.log(share / (1 - share)))
    positive = np.bincount(rows.features, np.repeat(truth, lengths), n_features)
    other = np.bincount(rows.features, minlength=n_features) - positive
    scale = np.abs(
        np.log(positive + PRIOR_DOCUMENTS * share) - np.log(other + PRIOR_DOCUMENTS * (1 - share)) - odds
    )
    scale[(positive + other < 3) | (scale < 0.5)] = 0
    rows = rows.where(scale > 0)
    lengths = np.diff(rows.bounds)
    company = np.bincount(rows.features, np.repeat(rows.sums(scale), lengths), n_features)
    rate = 4 * scale / np.maximum(company, 1e-9)
    link = last = Link(np.zeros(n_features), np.zeros(earlier.shape[1]), odds)
    for step in range(STEPS if len(truth) else 0):
        push = step / (step + 3)
        ahead = Link(*(a + push * (a - b) for a, b in zip(link, last)))
        miss = truth - ahead.predict(rows, earlier)
        last = link
        link = Link(
            ahead.words + rate * np.bincount(rows.features, np.repeat(miss, lengths), n_features),
            ahead.earlier + miss @ earlier / len(truth),
            ahead.bias + float(miss.mean()),
        )
    return link


def fit_chain(rows: Rows, truth: np.ndarray) -> list[Link]:
    """One classifier per column of ``truth``, in order; NaN marks a missing label.

    Later classifiers learn from the probabilities that earlier ones give to documents
    they were not fitted on, as they will meet such probabilities in new documents.
    """
    fold = np.arange(len(truth)) % FOLDS
    earlier, chain = np.empty((len(truth), 0)), []
    for k in range(truth.shape[1]):
        known = np.flatnonzero(~np.isnan(truth[:, k]))
        chain.append(fit_link(rows.take(known), earlier[known], truth[known, k]))
        if k + 1 == truth.shape[1]:
            break
        outside = np.zeros(len(truth))
        for f in range(FOLDS):
            own, rest = np.flatnonzero(fold == f), known[fold[known] != f]
            outside[own] = fit_link(rows.take(rest), earlier[rest], truth[rest, k]).predict(rows.take(own), earlier[own])
        earlier = np.column_stack([earlier, outside])
    return chain


def labelled_rows(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample_rows: int) -> tuple[Rows, np.ndarray]:
    """Features and labels of at most ``sample_rows`` labelled documents, chosen by a hash of their id."""
    sample = (
        labels.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(*[F.max(c).cast("double").alias(f"label_{i}") for i, c in enumerate(categories)])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            for text in text_slices(batch.column(1)):
                found = word_features(text, rolling)
                lists = pa.ListArray.from_arrays(found.bounds.astype(np.int32), found.features.astype(np.int32))
                rest = batch.slice(text.first, text.last - text.first)
                yield pa.RecordBatch.from_arrays([rest.column(0), lists, *rest.columns[2:]], names=names)

    names = ["doc_id", "features", *(f"label_{i}" for i in range(len(categories)))]
    schema = "doc_id long, features array<int>, " + ", ".join(f"{n} double" for n in names[2:])
    # The sample has a fixed most number of rows, so it can be broadcast.
    table = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInArrow(features, schema).toArrow()
    table = table.sort_by("doc_id").combine_chunks()
    lists = table["features"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int32()))
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    truth = np.column_stack([table[n].to_numpy().astype(float) for n in names[2:]])
    return Rows(lists.flatten().to_numpy().astype(np.int64), bounds), truth


def classify(docs: DataFrame, chain: Sequence[Link], categories: Sequence[str]) -> DataFrame:
    """``doc_id`` and the probability of each category, for each row of ``docs``.

    A null or empty text has no features and gets the classifiers' base rates.
    """
    names = ["doc_id", *(f"{c}_probability" for c in categories)]
    light = [Link(x.words.astype(np.float32), x.earlier, x.bias) for x in chain]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            for text in text_slices(batch.column(1)):
                rows = word_features(text, rolling)
                found = np.empty((text.last - text.first, 0))
                for link in light:
                    found = np.column_stack([found, link.predict(rows, found)])
                ids = batch.column(0).slice(text.first, len(found))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.T.copy())], names=names)

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, " + ", ".join(f"{n} double" for n in names[1:]))


def toxic_documents(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("quality", "toxic"),
    threshold: float = 0.3,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Probabilities of the label ``categories`` and the verdict ``is_toxic`` on the last of them.

    The chain predicts the categories in order, each from a document's words and the
    probabilities of those before it. It is fitted on at most ``sample_rows`` labelled
    documents and applied to all. Missing labels are left out category by category;
    without any labels nothing is toxic.
    """
    rows, truth = labelled_rows(docs, labels, categories, sample_rows)
    last = F.col(f"{categories[-1]}_probability")
    return classify(docs, fit_chain(rows, truth), categories).withColumn("is_toxic", last > threshold)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and toxicity of all ``documents``, learned from ``labels``."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return toxic_documents(docs, labels)
