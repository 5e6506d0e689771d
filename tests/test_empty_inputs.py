"""Jobs on tables without rows: zeros and nulls where the jobs define them, never errors."""

import pytest

from quarry.plans import corpus, graph, hashing, sketches


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir):
    import tempfile

    root = tempfile.mkdtemp(prefix="quarry-empty-")
    for name in ("corpus_lines", "follow_lines", "key_lines", "sketch_params"):
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        df.limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


def test_empty_corpus(spark, empty_tables):
    row = corpus.word_checksum(spark, empty_tables).first()
    assert (row["checksum"], row["n_tokens"], row["n_words"]) == (0, 0, 0)
    assert corpus.word_count_report(spark, empty_tables).count() == 0
    assert sketches.approx_distinct_words(spark, empty_tables).first()["estimate"] == 0.0
    sweep = sketches.hll_seed_sweep(spark, empty_tables).collect()
    assert len(sweep) == 1000 and {r["estimate"] for r in sweep} == {0.0}


def test_empty_graph(spark, empty_tables):
    out = graph.out_degree_summary(spark, empty_tables).first()
    assert (out["n_records"], out["top_user"], out["top_degree"], out["mean_degree"], out["n_zero"]) == (0, None, None, 0.0, 0)
    ind = graph.in_degree_summary(spark, empty_tables).first()
    assert (ind["n_users"], ind["mean_degree"]) == (0, 0.0)
    assert {r["direction"]: r["user_id"] for r in graph.max_degree_user(spark, empty_tables).collect()} == {"out": None, "in": None}
    pct = {r["direction"]: (r["n"], r["q2"], r["max"]) for r in graph.degree_percentiles(spark, empty_tables).collect()}
    assert pct == {"out": (0, None, None), "in": (0, None, None)}


def test_empty_keys(spark, empty_tables):
    hist = hashing.hash_bucket_histogram(spark, empty_tables).collect()
    assert len(hist) == 128 and {r["frequency"] for r in hist} == {0}
    stats = hashing.hash_bucket_stats(spark, empty_tables).first()
    assert (stats["n_keys"], stats["bucket_mean"], stats["bucket_std"]) == (0, None, None)
    col = hashing.hash_collision_stats(spark, empty_tables).first()
    assert (int(col["colliding_pairs"]), int(col["all_pairs"]), col["collision_prob"]) == (0, 0, 0.0)
