"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, smallest_linked
from quarry.llm.text_arrays import RollingHash, TextSlice, find_words, lower_ascii, mixed, shingles, text_slices
from quarry.sources.tables import checkpointed, table_path

SHINGLE_WORDS = 5
#: A pair at similarity 0.85 shares none of 30 bands of 6 values with a chance of 7e-7.
BANDS, BAND_VALUES = 30, 6
TILE_ROWS = 500
#: Shingles in one matrix product.
MATRIX_COLUMNS = 4096

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_hash long, set_check long, bands array<long>"


def shingle_sets(text: TextSlice, rolling: RollingHash, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each document, sorted, and the document bounds."""
    data = lower_ascii(text.data)
    words = find_words(text)
    hashes, bounds = shingles(rolling.load(data).ranges(words.starts, words.ends), words.bounds, size)
    order = np.lexsort((hashes, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))))
    hashes = hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def min_max_bands(hashes: np.ndarray, bounds: np.ndarray, bands: int, values: int) -> np.ndarray:
    """Band hashes of each non-empty set.

    One permutation gives two signature values, the smallest and the largest hash under
    it, so ``bands * values`` values need half as many passes over the shingles.
    """
    starts = bounds[:-1]
    factors = mixed(np.arange(1, bands * values // 2 + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros((bands, len(starts)), np.uint64)
    for k, factor in enumerate(factors):
        permuted = hashes * factor
        permuted ^= permuted >> np.uint64(32)
        permuted *= factor
        for j, extreme in enumerate((np.minimum, np.maximum)):
            band = (2 * k + j) // values
            out[band] = mixed(out[band] + extreme.reduceat(permuted, starts) + np.uint64(band))
    return out.T


def _sketcher(size: int, bands: int, values: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            for text in text_slices(batch.column(1)):
                hashes, bounds = shingle_sets(text, rolling, size)
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                sums = np.zeros((2, len(counts)), np.uint64)
                rows = np.zeros((len(counts), bands), np.uint64)
                if len(full):
                    packed = np.append(bounds[:-1][full], bounds[-1])
                    sums[0, full] = np.add.reduceat(hashes, packed[:-1])
                    sums[1, full] = np.add.reduceat(mixed(hashes), packed[:-1])
                    rows[full] = min_max_bands(hashes, packed, bands, values)
                ends = np.arange(len(counts) + 1, dtype=np.int32) * bands
                columns = [
                    batch.column(0).slice(text.first, len(counts)),
                    pa.array(counts),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(ends, rows.view(np.int64).ravel()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_hash", "set_check", "bands"])

    return sketch


def shared_shingles(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Size of the intersection of every two sets, by products of 0-1 matrices.

    Shingles that only one set has add nothing and are left out.
    """
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    common = times > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((n, n), np.float32)
    for first in range(0, int(common.sum()), MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        has = np.zeros((n, MATRIX_COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    return shared


def _tile_links(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def links(tile: pa.Table) -> pa.Table:
        rolling, hashes, counts = RollingHash(), [], []
        for text in text_slices(tile["text"].combine_chunks()):
            own, bounds = shingle_sets(text, rolling, size)
            hashes.append(own)
            counts.append(np.diff(bounds))
        counts = np.concatenate(counts)
        shared = shared_shingles(np.concatenate(hashes), np.concatenate([[0], np.cumsum(counts)]))
        linked = (100 * shared >= percent * (counts[:, None] + counts - shared)) & (counts > 0)
        ids = tile["first_id"].to_numpy()
        least = smallest_linked(ids, *np.nonzero(np.triu(linked, 1)))
        found = np.flatnonzero(least < ids)
        return pa.table({"first_id": ids[found], "least": least[found]})

    return links


def near_duplicates(
    docs: DataFrame,
    similar_percent: int = 80,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_values: int = BAND_VALUES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Groups of documents whose sets of word shingles are similar.

    Two documents are linked if their sets' intersection is at least ``similar_percent``
    of their union. Returns, for each row of ``docs``, ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable by links, itself included) and
    ``kept`` (whether that is the document itself).

    Equal sets are one node from the start, so copies are never compared. The others are
    compared on their whole sets in each bucket of a band, once for bands with the same
    members. A bucket is worked on in tiles of two blocks of about ``tile_rows``
    documents, which return the smallest linked id of each document and never the pairs.

    A document without words has no shingles and no links; one with fewer words than a
    shingle has its whole sequence as its only one. A row without a doc_id is in no
    component and is kept. Repeated rows get equal results.
    """
    sketches = checkpointed(
        docs.select("doc_id", "text").mapInArrow(_sketcher(shingle_words, bands, band_values), SKETCH_SCHEMA)
    )
    same_set = ["n_shingles", "set_hash", "set_check"]
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = named.groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    nodes = named.withColumnRenamed("doc_id", "first_id").join(sets, [*same_set, "first_id"], "left_semi")
    members = nodes.select("first_id", F.explode("bands").alias("band")).distinct()
    buckets = (
        members.groupBy("band")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("first_id")).alias("ids_hash"),
            F.min("first_id").alias("least_id"),
        )
        .where("size > 1")
        .groupBy("size", "ids_hash", "least_id")
        .agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("size") / tile_rows).alias("blocks"))
    )
    tiles = (
        members.join(buckets, "band")
        .withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "first_id")
    )
    links = (
        docs.select(F.col("doc_id").alias("first_id"), "text")
        .join(tiles, "first_id")
        .groupBy("band", "low", "high")
        .applyInArrow(_tile_links(shingle_words, similar_percent), "first_id long, least long")
    )
    found = connected_components(links)
    components = sets.join(found, F.col("first_id") == F.col("id"), "left").select(
        *same_set, F.coalesce("component_id", "first_id").alias("component_id")
    )
    return sketches.drop("bands").join(components, same_set, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at a similarity of 85 percent or more."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), similar_percent=85)
