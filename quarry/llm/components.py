"""Connected components of a link table, with every step a grouped Spark job."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import checkpointed


def smallest_linked(ids: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For each id, the smallest one reachable by the links ``rows[i]`` to ``columns[i]``."""
    least = ids.copy()
    while True:
        lower = np.minimum(least[rows], least[columns])
        if (lower == least[rows]).all() and (lower == least[columns]).all():
            return least
        np.minimum.at(least, rows, lower)
        np.minimum.at(least, columns, lower)


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each ``(node, other)`` with the least of the node and all its others as ``least``."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("node", "least"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has one other and no other is itself a node."""
    ends = edges.select("node", F.lit(2).alias("part")).union(edges.select("other", F.lit(1)).distinct())
    return ends.groupBy("node").agg(F.sum("part").alias("parts")).where("parts > 2").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component_id``, the smallest id reachable by links.

    ``links`` has two id columns. Only linked ids are returned; links with a null end
    or from an id to itself say nothing and are ignored. Large-star and small-star
    steps take turns until each component is a star around its smallest id: a number of
    rounds that grows with the logarithm of the graph, each of them two aggregates with
    map-side combining. A hub's rows can be split by adaptive execution.
    """
    a, b = links.columns
    edges = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )
    while not _all_stars(edges):
        both = edges.union(edges.select("other", "node"))
        large = (
            _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        ).distinct()
        edges = checkpointed(
            _with_least(large)
            .select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node != other")
            .distinct()
        )
    return edges.select(F.col("node").alias("id"), F.col("other").alias("component_id"))
