import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.murmur import hex32, murmur3_32, register_index, sketch_rank, whole_rank
from quarry.functions.murmur_batch import murmur3_batch
from quarry.operators import hashing as H


def plain_murmur3(data: bytes, seed: int) -> int:
    """Plain-Python MurmurHash3 x86 32-bit, the brute-force check for the column expression."""
    mask = 0xFFFFFFFF
    h = seed & mask
    nblocks = len(data) // 4
    for i in range(nblocks):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * 0xCC9E2D51) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * 0x1B873593) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * nblocks :]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * 0xCC9E2D51) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * 0x1B873593) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    return h ^ (h >> 16)


VECTORS = [
    ("", 0x00000000, 0x00000000),
    ("", 0x00000001, 0x514E28B7),
    ("", 0xFFFFFFFF, 0x81F16F39),
    ("test", 0x00000000, 0xBA6BD213),
    ("test", 0x9747B28C, 0x704B81DC),
    ("Hello, world!", 0x00000000, 0xC0363E43),
    ("Hello, world!", 0x9747B28C, 0x24884CBA),
    ("The quick brown fox jumps over the lazy dog", 0x00000000, 0x2E4FF723),
    ("The quick brown fox jumps over the lazy dog", 0x9747B28C, 0x2FA826CD),
]


def test_known_vectors(spark):
    df = spark.createDataFrame(VECTORS, "key string, seed bigint, expected bigint")
    rows = df.select("expected", murmur3_32("key", F.col("seed")).alias("h")).collect()
    assert all(r["h"] == r["expected"] for r in rows)


def test_seed_taken_mod_2_32(spark):
    df = spark.createDataFrame([("lanterfell", (1 << 32) + 1)], "key string, seed bigint")
    assert df.select(murmur3_32("key", F.col("seed"))).first()[0] == plain_murmur3(b"lanterfell", 1)


# Made-up keys for the test: random text, including multi-byte, emoji and control characters.
@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30), st.integers(0, (1 << 32) - 1))
def test_matches_plain_python_on_random_text(spark, keys, seed):
    keys = [k.encode("utf-8", "surrogatepass").decode("utf-8", "ignore") for k in keys]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = [r[0] for r in df.select(murmur3_32("key", seed)).collect()]
    assert got == [plain_murmur3(k.encode("utf-8"), seed) for k in keys]
    batch = murmur3_batch(pa.array(keys), seed)
    assert [int(x) for x in batch] == got


def test_composed_and_decomposed_accents_differ(spark):
    df = spark.createDataFrame([("é",), ("é",)], "key string")
    a, b = [r[0] for r in df.select(murmur3_32("key", 0)).collect()]
    assert a != b


def test_index_and_ranks(spark):
    df = spark.createDataFrame([(0x70FFEC73,), (5,), (0,)], "h bigint")
    rows = df.select(
        register_index(F.col("h"), 1024).alias("j1024"),
        sketch_rank(F.col("h"), 1024).alias("r1024"),
        register_index(F.col("h"), 128).alias("j128"),
        sketch_rank(F.col("h"), 128).alias("r128"),
        whole_rank(F.col("h")).alias("rw"),
        hex32(F.col("h")).alias("hex"),
    ).collect()
    assert (rows[0]["j1024"], rows[0]["r1024"], rows[0]["hex"]) == (115, 2, "0x70ffec73")
    assert (rows[1]["j128"], rows[1]["r128"], rows[1]["rw"]) == (5, 0, 30)
    assert (rows[2]["r128"], rows[2]["rw"]) == (0, 0)


def test_bucket_histogram_stats_and_collisions(spark):
    buckets = spark.createDataFrame([(0,), (0,), (0,), (2,)], "bucket bigint")
    counts = H.bucket_counts(buckets)
    hist = H.bucket_histogram(spark, counts, 4)
    assert [tuple(r) for r in hist.orderBy("hash_value").collect()] == [(0, 3), (1, 0), (2, 1), (3, 0)]
    stats = H.bucket_stats(counts, 4).first()
    assert stats["n_keys"] == 4 and stats["bucket_mean"] == 0.5 and stats["mean_frequency"] == 1.0
    assert math.isclose(stats["bucket_std"], math.sqrt(0.75))
    col = H.collision_stats(hist, 4).first()
    assert (int(col["colliding_pairs"]), int(col["all_pairs"]), col["collision_prob"], col["ideal_prob"]) == (3, 6, 0.5, 0.25)
    empty = H.bucket_stats(H.bucket_counts(spark.createDataFrame([], "bucket bigint")), 4).first()
    assert (empty["n_keys"], empty["bucket_mean"], empty["bucket_std"], empty["mean_frequency"]) == (0, None, None, 0.0)


def test_collisions_without_pairs(spark):
    hist = spark.createDataFrame([(0, 1), (1, 0)], "hash_value bigint, frequency bigint")
    assert H.collision_stats(hist, 2).first()["collision_prob"] == 0.0


def test_power_of_two_check():
    for bad in (0, 3, 100, (1 << 32) + 1):
        try:
            H.check_power_of_two(bad)
        except ValueError:
            continue
        raise AssertionError(f"{bad} accepted")
    assert H.check_power_of_two(1 << 32) == 1 << 32


def test_key_file_hash_report_columns(spark, data_dir):
    from quarry.plans import hashing

    rows = hashing.hash_keys(spark, f"{data_dir}/sf0.001").limit(50).collect()
    for r in rows:
        assert r["hash"] == plain_murmur3(r["key"].encode("utf-8"), 0)
        assert r["hex"] == f"0x{r['hash']:08x}"
    assert np.all([0 <= r["hash"] < (1 << 32) for r in rows])
