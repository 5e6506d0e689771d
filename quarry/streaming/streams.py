"""Continuously maintained corpus, rentals and graph aggregates with Structured Streaming.

Each job reads its table as a stream of Parquet files and records progress in
a checkpoint folder under the shared folder. Counts and hourly profiles keep
their running totals in Spark's state store; the sketch and in-degree jobs
instead fold each micro-batch into small batch-keyed outputs (a merged sketch,
per-batch partial degrees), so no per-key state lives in the stream. Every micro-batch writes its output into a folder named after
its batch id, with overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it: stopping and restarting with the same state
folder neither loses nor double-counts rows. The final answer of a job is read
back from those outputs with an ordinary batch query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import hll as L
from quarry.operators import words as W
from quarry.operators.graph import in_degree
from quarry.sources.corpus import corpus_lines
from quarry.sources.follows import follow_quarantine, parse_follow_lines
from quarry.sources.rentals import typed_rentals
from quarry.sources.tables import fresh_dir, table_path

SKETCH_SEED = 0x9747B28C
SKETCH_M = 1024


@dataclass
class StreamRun:
    """Where a streaming job keeps its progress and outputs."""

    state_dir: str

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.state_dir}/{name}"


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table (one file or a folder tree of files) as a stream, with the table's schema.

    A file stream watches a folder, here with all its subfolders; a single-file
    table is read by watching its folder with a filter on its file name.
    """
    table = spark.read.option("recursiveFileLookup", True).parquet(path)
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = table.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _run(stream: DataFrame, run: StreamRun, mode: str, on_batch) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_outputs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    full = f"{schema}, batch int"
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as exc:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def _latest(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Latest emitted value of every key over all batches (update-mode outputs)."""
    return updates.groupBy(*keys).agg(
        *[F.max_by(v, "batch").alias(v) for v in values]
    )


# -- word counts --------------------------------------------------------------------------


def word_count_stream_job(
    spark: SparkSession, source: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain word counts over a stream of corpus lines; returns the counts after the stream.

    Counts are a streaming aggregation in update mode: every batch emits the new
    totals of the words it touched.
    """
    run = StreamRun(state_dir or fresh_dir(spark, "word-count-stream"))
    lines = corpus_lines(read_stream(spark, source, files_per_batch))
    counts = W.count_words(W.words(lines))
    out = run.output("updates")
    _run(counts, run, "update", lambda df, bid: _write_batch(df, out, bid))
    return _latest(_read_outputs(spark, out, "word string, count bigint"), ["word"], ["count"])


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the corpus line table read as a stream."""
    return word_count_stream_job(spark, table_path(tables_dir, "corpus_lines"))


def top_words_stream_job(
    spark: SparkSession, source: str, k: int = 10, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the current top ``k`` words; every batch writes its top list, the last one is returned.

    Running counts are a streaming aggregation in update mode. Counts only grow,
    so a word outside the previous top list can only enter it if this batch
    updated it: each batch ranks the previous top list together with the updated
    words, which costs the size of the batch, not of the vocabulary.
    """
    run = StreamRun(state_dir or fresh_dir(spark, "top-words-stream"))
    lines = corpus_lines(read_stream(spark, source, files_per_batch))
    counts = W.count_words(W.words(lines))
    out = run.output("top")
    schema = "word string, count bigint"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        previous = _read_outputs(spark, out, schema).filter(F.col("batch") < batch_id)
        last = previous.agg(F.max("batch")).scalar()
        carried = previous.filter(F.col("batch") == last).select("word", "count")
        candidates = df.select("word", "count").unionByName(carried).groupBy("word").agg(F.max("count").alias("count"))
        _write_batch(W.top_words(candidates, k), out, batch_id)

    _run(counts, run, "update", on_batch)
    tops = _read_outputs(spark, out, schema)
    last = tops.agg(F.max("batch")).scalar()
    return tops.filter(F.col("batch") == last).select("word", "count")


def top_words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten words of the corpus line table read as a stream."""
    return top_words_stream_job(spark, table_path(tables_dir, "corpus_lines"))


# -- sketches -----------------------------------------------------------------------------


def hll_sketch_stream_job(
    spark: SparkSession,
    source: str,
    seed: int = SKETCH_SEED,
    m: int = SKETCH_M,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one sketch per dataset; returns ``dataset, estimate`` after the stream.

    Each micro-batch hashes the distinct words of its own lines once, takes the
    register maxima, and merges them with the sketch left by the previous batch;
    the merged sketch (at most datasets × m rows) is written as this batch's
    state. Replaying a batch recomputes the same state from the same inputs.
    """
    run = StreamRun(state_dir or fresh_dir(spark, "hll-sketch-stream"))
    lines = read_stream(spark, source, files_per_batch)
    out = run.output("registers")
    schema = "dataset string, j bigint, r int"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        lines = corpus_lines(df)
        fresh = L.sketch_registers(W.words(lines, keep=("dataset",)), seed, m, by=("dataset",))
        # A register of 0 changes no estimate and keeps datasets that have no words.
        seen = lines.select("dataset", F.lit(0).cast("bigint").alias("j"), F.lit(0).alias("r")).distinct()
        previous = _read_outputs(spark, out, schema).filter(F.col("batch") < batch_id)
        last = previous.agg(F.max("batch")).scalar()
        carried = previous.filter(F.col("batch") == last).select("dataset", "j", "r")
        _write_batch(L.merge_registers(fresh, seen, carried, by=("dataset",)), out, batch_id)

    _run(lines, run, "append", on_batch)
    states = _read_outputs(spark, out, schema)
    last = states.agg(F.max("batch")).scalar()
    registers = states.filter(F.col("batch") == last).select("dataset", "j", "r")
    return L.estimate(registers, m, by=("dataset",)).select("dataset", F.round("estimate", 1).alias("estimate"))


def hll_sketch_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dataset distinct-word estimates of the corpus line table read as a stream."""
    return hll_sketch_stream_job(spark, table_path(tables_dir, "corpus_lines"))


# -- rentals ------------------------------------------------------------------------------


def rental_profile_stream_job(
    spark: SparkSession, source: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain mean rentals per hour; late and out-of-order records count in their own hour.

    No event-time watermark is set, so no record is ever too late: the state per
    hour (24 keys) keeps sums and counts for the whole stream.
    """
    run = StreamRun(state_dir or fresh_dir(spark, "rental-profile-stream"))
    rentals = typed_rentals(read_stream(spark, source, files_per_batch))
    profile = rentals.groupBy("hr").agg(
        F.sum("cnt").alias("cnt_sum"), F.count("cnt").alias("cnt_n"), F.count(F.lit(1)).alias("n_rows")
    )
    out = run.output("updates")
    _run(profile, run, "update", lambda df, bid: _write_batch(df, out, bid))
    latest = _latest(
        _read_outputs(spark, out, "hr int, cnt_sum bigint, cnt_n bigint, n_rows bigint"),
        ["hr"],
        ["cnt_sum", "cnt_n", "n_rows"],
    )
    return latest.select(
        "hr", (F.col("cnt_sum") / F.col("cnt_n")).alias("avg_cnt"), "n_rows"
    )


def rental_profile_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly profile of the rentals table read as a stream."""
    return rental_profile_stream_job(spark, table_path(tables_dir, "rental_hours"))


# -- graph --------------------------------------------------------------------------------


def in_degree_stream_job(
    spark: SparkSession, source: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain follower counts per user; invalid lines are quarantined batch by batch.

    Each batch writes its quarantined lines and its partial in-degrees (owners
    with 0, followed ids with 1, pre-summed); the totals are the sums of the
    partials, so no per-user state has to live in the stream.
    """
    run = StreamRun(state_dir or fresh_dir(spark, "in-degree-stream"))
    lines = read_stream(spark, source, files_per_batch)
    partial_out, quarantine_out = run.output("partials"), run.output("quarantine")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(follow_quarantine(df), quarantine_out, batch_id)
        _write_batch(in_degree(parse_follow_lines(df)), partial_out, batch_id)

    _run(lines, run, "append", on_batch)
    partials = _read_outputs(spark, partial_out, "user_id bigint, degree bigint")
    return partials.groupBy("user_id").agg(F.sum("degree").cast("bigint").alias("degree"))


def in_degree_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degrees of the follower lines table read as a stream."""
    return in_degree_stream_job(spark, table_path(tables_dir, "follow_lines"))
