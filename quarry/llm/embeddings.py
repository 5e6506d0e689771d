"""Near-duplicate embeddings by int8 tile products with exact error bounds."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, smallest_linked
from quarry.sources.tables import checkpointed, table_path

TILE_ROWS = 2048
#: Pairs whose cosines are recomputed at once.
EXACT_PAIRS = 100_000


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, the scale of each row, and a bound on its error.

    The error is the length of the difference between a row and its scaled numbers.
    """
    scales = np.abs(units).max(axis=1) / 127
    numbers = np.rint(units / scales[:, None])
    errors = np.linalg.norm(units - numbers * scales[:, None], axis=1)
    return numbers.astype(np.int8), scales, errors


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` whose cosine is at least ``threshold`` in double precision.

    For unit vectors u, v and their quantised forms with errors e and f, the true cosine
    is within e + (1 + e) f of the quantised product. Only pairs that can reach the
    threshold by that bound are computed in full. Products of whole numbers are exact in
    single precision up to 1,000 dimensions, and in double precision beyond.
    """
    kind = np.float32 if left.shape[1] <= 1000 else np.float64
    norms = [np.linalg.norm(x, axis=1) for x in (left, right)]
    (a, scale_a, error_a), (b, scale_b, error_b) = (quantised(x / n[:, None]) for x, n in zip((left, right), norms))
    products = a.astype(kind) @ b.astype(kind).T
    slack = error_a[:, None] + (1 + error_a[:, None]) * error_b + 1e-6
    rows, columns = np.nonzero(products * (scale_a[:, None] * scale_b) >= threshold - slack)
    true = np.zeros(len(rows), bool)
    for k in range(0, len(rows), EXACT_PAIRS):
        i, j = rows[k : k + EXACT_PAIRS], columns[k : k + EXACT_PAIRS]
        true[k : k + EXACT_PAIRS] = np.einsum("ij,ij->i", left[i], right[j]) / (norms[0][i] * norms[1][j]) >= threshold
    return rows[true], columns[true]


def _tile_links(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def links(tile: pa.Table) -> pa.Table:
        ids, copies = tile["first_id"].to_numpy(), tile["copies"].to_numpy()
        block, low, high = tile["block"].to_numpy(), tile["low"][0].as_py(), tile["high"][0].as_py()
        vectors = tile["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = vectors.astype(np.float64).reshape(len(ids), -1)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        rows, columns = (np.empty(0, np.int64),) * 2
        if len(left) and len(right):
            rows, columns = linked_pairs(vectors[left], vectors[right], threshold)
            rows, columns = left[rows], right[columns]
        if low == high:
            rows, columns = rows[rows < columns], columns[rows < columns]
        counts = np.bincount(rows, copies[columns], len(ids)) + np.bincount(columns, copies[rows], len(ids))
        least = smallest_linked(ids, rows, columns)
        linked = np.flatnonzero(counts)
        return pa.table({"first_id": ids[linked], "links": counts[linked].astype(np.int64), "least": least[linked]})

    return links


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``threshold``.

    Returns, for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``),
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id reachable by links, itself included) and ``kept`` (whether that is
    the vector itself).

    Equal vectors of a label are one from the start. The others are dealt into blocks of
    about ``tile_rows``, and each pair of blocks is one matrix product in one task, which
    returns a count and the smallest linked id for each vector, never the pairs.

    A vector that is null, empty or zero, or has a null or non-finite component or a null
    label, has no links; nor have vectors of different lengths. A row without a vec_id is
    in no component and is kept, and nothing links with it. Repeated rows are separate,
    equal vectors.
    """
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    usable = F.coalesce(usable, F.lit(False))
    same = ["label", "embedding"]
    distinct = vectors.where(usable).groupBy(same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = checkpointed(distinct)
    sets = distinct.groupBy("label").agg(F.ceil(F.count("*") / tile_rows).alias("blocks"))
    blocked = distinct.join(sets, "label").withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks"))
    tiles = blocked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "label",
        F.size("embedding").alias("dimensions"),
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "block",
        "first_id",
        "copies",
        "embedding",
    )
    found = checkpointed(
        tiles.groupBy("label", "dimensions", "low", "high").applyInArrow(
            _tile_links(threshold), "first_id long, links long, least long"
        )
    )
    counts = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("first_id", "least"))
    results = (
        distinct.join(counts, "first_id", "left")
        .join(components, F.col("first_id") == F.col("id"), "left")
        .select(
            *same,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    unusable = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        vectors.where(usable)
        .join(results, same)
        .select("vec_id", "n_links", "component_id")
        .union(unusable)
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all ``embeddings`` at a cosine of 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
