"""Mineral value totals per star system and their top-k ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def star_system_totals(planets: DataFrame) -> DataFrame:
    """Per star system: total mineral value and the number of planet records (map-side combined)."""
    return planets.groupBy("star_system").agg(
        F.sum("mineral_value").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("n_planets"),
    )


def top_star_systems(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` systems with the largest total, ties to the greater name; ranked 1..k."""
    if int(k) < 0:
        raise ValueError(f"k must be non-negative, got {k}")
    order = (F.desc("total"), F.desc("star_system"))
    top = totals.orderBy(*order).limit(k)
    # Only k rows remain; numbering them in one window is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "star_system", "total"
    )
