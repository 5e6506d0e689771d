"""Degree statistics of a follower graph given as adjacency records ``(user_id, follows)``.

Out-degree is per record (a user on several lines has several records).
In-degree is per distinct id over record owners and followed ids. Every degree
is a grouped count with map-side combining, so a handful of very popular ids
cost one partial row per task each, not one row per follower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def adjacency_edges(records: DataFrame) -> DataFrame:
    """One row per follow: ``file_name, line_no, pos`` (1-based), ``src``, ``dst``; repeats and self-loops kept."""
    return records.select(
        "file_name",
        "line_no",
        F.col("user_id").alias("src"),
        F.posexplode("follows").alias("pos", "dst"),
    ).select("file_name", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "src", "dst")


def out_degree(records: DataFrame) -> DataFrame:
    """Per record: ``file_name, line_no, user_id, degree``; no shuffle."""
    return records.select("file_name", "line_no", "user_id", F.size("follows").cast("bigint").alias("degree"))


def in_degree(records: DataFrame) -> DataFrame:
    """Per distinct id among owners and followed ids: ``user_id, degree`` (0 if never followed)."""
    marks = records.select(
        F.explode(
            F.concat(
                F.array(F.struct(F.col("user_id").alias("id"), F.lit(0).cast("bigint").alias("w"))),
                F.transform("follows", lambda d: F.struct(d.alias("id"), F.lit(1).cast("bigint").alias("w"))),
            )
        ).alias("m")
    )
    return marks.groupBy(F.col("m.id").alias("user_id")).agg(F.sum("m.w").cast("bigint").alias("degree"))


def _top_key(degree: Column, user: Column) -> Column:
    # Larger degree first; among equal degrees the smaller id wins (bitwise not reverses order without overflow).
    return F.struct(degree, F.bitwise_not(user))


def degree_summary(degrees: DataFrame, count_name: str) -> DataFrame:
    """One row: ``count_name``, ``top_user``, ``top_degree``, ``mean_degree`` (0.0 if empty), ``n_zero``."""
    return degrees.agg(
        F.count(F.lit(1)).alias(count_name),
        F.max_by("user_id", _top_key(F.col("degree"), F.col("user_id"))).alias("top_user"),
        F.max("degree").alias("top_degree"),
        F.coalesce(F.avg(F.col("degree").cast("double")), F.lit(0.0)).alias("mean_degree"),
        F.count_if(F.col("degree") == 0).alias("n_zero"),
    )


def max_degree_user(degrees: DataFrame, direction: str) -> DataFrame:
    """One row: ``direction``, the user with the largest degree (ties to the smaller id) and its degree."""
    return degrees.agg(
        F.lit(direction).alias("direction"),
        F.max_by("user_id", _top_key(F.col("degree"), F.col("user_id"))).alias("user_id"),
        F.max("degree").alias("degree"),
    )


def degree_distribution(degrees: DataFrame, count_name: str) -> DataFrame:
    """Per degree value present: how many rows have it."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias(count_name))


# Quantiles reported for degree distributions.
DEGREE_QUANTILES = (("q1", 0.25), ("q2", 0.5), ("q3", 0.75), ("p99", 0.99))


def degree_quantiles(degrees: DataFrame, direction: str) -> DataFrame:
    """One row: ``direction``, ``n``, exact quantiles q1, q2, q3, p99 and ``max`` of the degrees.

    The quantile at p is the degree at ascending rank max(1, ceil(p·n)). It is
    read from the distribution (one row per distinct degree) with a running
    count, so only the distinct degree values are ever sorted, not the users.
    All values are null without degrees.
    """
    dist = degree_distribution(degrees, "_k")
    w = Window.orderBy("degree").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = dist.withColumn("_cum", F.sum("_k").over(w)).withColumn("_n", F.sum("_k").over(Window.partitionBy()))
    targets = {name: F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(p))) for name, p in DEGREE_QUANTILES}
    return cum.agg(
        F.lit(direction).alias("direction"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("n"),
        *[F.min(F.when(F.col("_cum") >= t, F.col("degree"))).alias(name) for name, t in targets.items()],
        F.max("degree").alias("max"),
    )
