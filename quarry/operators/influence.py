"""Influence and suggestions in a follower graph given as adjacency records ``(user_id, follows)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import in_degree
from quarry.sources.tables import checkpointed, fresh_dir

DAMPING = 0.85
#: Follows of one user that are kept together; a user with more is split over tasks.
FOLLOWS_PER_PART = 1_000_000
#: Two-step paths through one user that a task builds; a user on more is split over tasks.
PATHS_PER_PART = 10_000_000


def pagerank(records: DataFrame, tolerance: float = 0.01, follows_per_part: int = FOLLOWS_PER_PART) -> DataFrame:
    """``user_id, pagerank`` of every user who follows or is followed; all ranks add up to 1.

    A user's rank is 0.15 shared evenly by all, and 0.85 of what comes in: each user
    passes their rank on in equal parts over their follows, and the rank of those who
    follow nobody goes to all. Repeated follows count each time, as do self-loops.

    The solution is the sum of an endless series: the even share, what it passes on, what
    that passes on, and so on. When each user's term is between ``low`` and ``high`` times
    the one before, the same holds for all later terms, so the rest of the series is
    bounded for each user. The rounds end when this leaves a relative error of at most
    ``tolerance`` for every user, which takes no more rounds in a larger graph.

    The follows are stored once, in buckets by who follows; a round moves only ranks.
    """
    spark = records.sparkSession
    own = records.groupBy("user_id").agg(F.sum(F.size("follows")).alias("n_follows"))
    n_parts = F.ceil(F.col("n_follows") / follows_per_part).cast("int")
    users = checkpointed(
        in_degree(records)
        .select("user_id")
        .join(own, "user_id", "left")
        .select("user_id", F.coalesce("n_follows", F.lit(0)).alias("n_follows"))
        .withColumn("n_parts", n_parts)
    )
    n_users = users.count()
    if not n_users:
        return users.select("user_id", F.lit(0.0).alias("pagerank"))

    follows = (
        records.select(F.col("user_id").alias("source"), F.explode("follows").alias("target"))
        .groupBy("source", "target")
        .count()
        .join(users.withColumnRenamed("user_id", "source"), "source")
        .select(
            "source",
            F.pmod(F.xxhash64("target"), F.col("n_parts")).cast("int").alias("part"),
            "target",
            (F.col("count") / F.col("n_follows")).alias("share"),
        )
    )
    store = f"follows_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE {store} LOCATION '{fresh_dir(spark, 'follows')}'")
    try:
        follows.repartition(buckets, "source", "part").write.bucketBy(buckets, "source", "part").saveAsTable(f"{store}.follows")
        return _summed_series(spark.table(f"{store}.follows"), users, n_users, tolerance)
    finally:
        spark.sql(f"DROP DATABASE {store} CASCADE")


def _summed_series(follows: DataFrame, users: DataFrame, n_users: int, tolerance: float) -> DataFrame:
    even = (1 - DAMPING) / n_users
    state = users.withColumns({"total": F.lit(even), "term": F.lit(even)})
    idle = users.where("n_follows = 0").count() * even
    while True:
        passed_on = state.where("n_follows > 0").select(
            F.col("user_id").alias("source"), F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"), "term"
        )
        received = (
            follows.join(passed_on, ["source", "part"])
            .groupBy(F.col("target").alias("user_id"))
            .agg(F.sum(F.col("term") * F.col("share")).alias("received"))
        )
        term = DAMPING * (F.coalesce("received", F.lit(0.0)) + idle / n_users)
        state = checkpointed(
            state.join(received, "user_id", "left").select(
                "user_id",
                "n_follows",
                "n_parts",
                (F.col("total") + term).alias("total"),
                term.alias("term"),
                F.try_divide(term, F.col("term")).alias("growth"),
            )
        )
        low, high, largest, idle = state.agg(
            F.min("growth"),
            F.max("growth"),
            F.max(F.col("term") / F.col("total")),
            F.coalesce(F.sum(F.when(F.col("n_follows") == 0, F.col("term"))), F.lit(0.0)),
        ).first()
        if high < 1 and largest * (high / (1 - high) - low / (1 - low)) <= tolerance:
            # All terms together shrink by exactly DAMPING, which lies between the bounds.
            rest = F.col("term") * DAMPING / (1 - DAMPING)
            return state.select("user_id", (F.col("total") + rest).alias("pagerank"))


def follow_suggestions(records: DataFrame, k: int = 10, paths_per_part: int = PATHS_PER_PART) -> DataFrame:
    """``user_id, rank, suggested_id, n_via``: whom else many of the users they follow follow.

    ``n_via`` is how many of the users that ``user_id`` follows also follow the suggested
    id. The ``k`` ids with the most are suggested, ties to the smaller id, without the
    user and those followed already. Repeated follows count once, self-loops never.

    Every path over two follows is counted. Paths through a popular user are dealt over
    tasks by who follows them, so that no task builds more than about ``paths_per_part``.
    """
    follows = checkpointed(
        records.select("user_id", F.explode("follows").alias("followed_id")).where("user_id != followed_id").distinct()
    )
    followers = follows.groupBy(F.col("followed_id").alias("via")).agg(F.count("*").alias("n_in"))
    n_parts = F.ceil(F.col("n_in") * F.col("n_out") / paths_per_part).cast("int")
    middle = (
        follows.groupBy(F.col("user_id").alias("via"))
        .agg(F.count("*").alias("n_out"))
        .join(followers, "via")
        .select("via", n_parts.alias("n_parts"))
    )
    to_middle = (
        follows.withColumnRenamed("followed_id", "via")
        .join(middle, "via")
        .select("via", F.pmod(F.xxhash64("user_id"), F.col("n_parts")).cast("int").alias("part"), "user_id")
    )
    from_middle = (
        follows.select(F.col("user_id").alias("via"), F.col("followed_id").alias("suggested_id"))
        .join(middle, "via")
        .select("via", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"), "suggested_id")
    )
    best_first = Window.partitionBy("user_id").orderBy(F.desc("n_via"), "suggested_id")
    return (
        to_middle.join(from_middle, ["via", "part"])
        .where("user_id != suggested_id")
        .groupBy("user_id", "suggested_id")
        .agg(F.count("*").alias("n_via"))
        .join(follows.withColumnRenamed("followed_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "suggested_id", "n_via")
    )
