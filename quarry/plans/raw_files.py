"""The climate, rentals, follower, minerals and distinct-word jobs on raw files.

Each job takes one file or a folder of files, at any depth, and returns its headline
figures as rows ``job, measure, value``. The steps are those of the jobs on tables.
Follower and planet lines that cannot be parsed are written to ``invalid_dir``, a new
folder, with file and line number; without it, to a new folder under the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import climate as C
from quarry.operators import graph as G
from quarry.operators import hll as L
from quarry.operators import minerals as M
from quarry.operators import rentals as R
from quarry.operators import words as W
from quarry.sources.follows import is_invalid_follow_line, parse_follow_lines
from quarry.sources.planets import is_invalid_planet_line, parse_planet_lines
from quarry.sources.rentals import read_csv_rentals
from quarry.sources.tables import checkpointed, fresh_dir
from quarry.sources.text_files import number_lines, read_text_lines, text_records
from quarry.sources.weather import read_csv_weather


def _figures(job: str, row: DataFrame, measures: list[str]) -> DataFrame:
    """One row per measure from a table of one row."""
    values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    return row.select(F.lit(job).alias("job"), F.inline(F.array(*values)))


def climate_files(spark: SparkSession, path: str) -> DataFrame:
    """Clean observations, and how many series have a trend or a difference of decades, and a rising one."""
    series = checkpointed(C.series_summary(C.clean_observations(read_csv_weather(spark, path))))
    rows = series.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_clean"))
    slopes = C.value_summary(C.slopes_of(series), "beta", "s_")
    differences = C.value_summary(C.differences_of(series), "tavgdiff", "d_")
    return (
        _figures("climate", rows, ["n_clean"])
        .union(_figures("climate", slopes, ["s_count", "s_pos"]))
        .union(_figures("climate", differences, ["d_count", "d_pos"]))
    )


def rentals_files(spark: SparkSession, path: str, month: str = "2012-01") -> DataFrame:
    """Hourly records, mean rentals an hour, and mean rentals a day of ``month``."""
    rentals = read_csv_rentals(spark, path)
    hourly = rentals.agg(F.count("*").alias("n_rows"), F.avg("cnt").alias("avg_hourly"))
    daily = R.mean_daily_total(rentals, month).withColumnRenamed("avg_daily_total", "avg_daily_month")
    return _figures("rentals", hourly, ["n_rows", "avg_hourly"]).union(_figures("rentals", daily, ["avg_daily_month"]))


def _lines(spark: SparkSession, path: str, is_invalid: Callable[[Column], Column], invalid_dir: str | None) -> DataFrame:
    """The lines of all files, without numbers; those that are invalid are written with theirs."""
    invalid = number_lines(text_records(spark.read, path, "*"), keep=is_invalid)
    invalid.withColumnRenamed("path", "file_name").write.parquet(invalid_dir or fresh_dir(spark, "invalid-lines"))
    lines = read_text_lines(spark, path, "*")
    return lines.select(F.col("path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), "line")


DEGREES = ["top_degree", "mean_degree", "n_zero"]


def follows_files(spark: SparkSession, path: str, invalid_dir: str | None = None) -> DataFrame:
    """The most ids that a record follows, their mean number, and the records that follow nobody."""
    records = parse_follow_lines(_lines(spark, path, is_invalid_follow_line, invalid_dir))
    return _figures("follows", G.degree_summary(G.out_degree(records), "n"), DEGREES)


def followers_files(spark: SparkSession, path: str, invalid_dir: str | None = None) -> DataFrame:
    """The most followers of a user, their mean number, and the users without any."""
    records = parse_follow_lines(_lines(spark, path, is_invalid_follow_line, invalid_dir))
    return _figures("followers", G.degree_summary(G.in_degree(records), "n"), DEGREES)


def minerals_files(spark: SparkSession, path: str, k: int = 10, invalid_dir: str | None = None) -> DataFrame:
    """The totals of the ``k`` star systems with the largest mineral value, as ``total_1`` and so on."""
    planets = parse_planet_lines(_lines(spark, path, is_invalid_planet_line, invalid_dir))
    top = M.top_star_systems(M.star_system_totals(planets), k)
    measure = F.concat(F.lit("total_"), F.col("rank"))
    return top.select(F.lit("minerals").alias("job"), measure.alias("measure"), F.col("total").cast("double").alias("value"))


def words_files(spark: SparkSession, path: str, seed: int = 0, m: int = 1024) -> DataFrame:
    """The estimated number of distinct words in '.txt' files, by a sketch of ``m`` registers."""
    registers = L.sketch_registers(W.words(read_text_lines(spark, path)), seed, m)
    return _figures("words", L.estimate(registers, m).withColumn("estimate", F.round("estimate", 1)), ["estimate"])


def raw_files_report(
    spark: SparkSession,
    weather: str,
    rentals: str,
    follows: str,
    planets: str,
    corpus: str,
    k: int = 10,
    seed: int = 0,
    m: int = 1024,
) -> DataFrame:
    """The figures of all jobs in one table, each from its own files."""
    return (
        climate_files(spark, weather)
        .union(rentals_files(spark, rentals))
        .union(follows_files(spark, follows))
        .union(followers_files(spark, follows))
        .union(minerals_files(spark, planets, k))
        .union(words_files(spark, corpus, seed, m))
    )
