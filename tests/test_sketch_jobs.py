"""Hash and sketch jobs on the test tables against plain-Python brute force."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from quarry.plans import hashing, sketches
from tests.test_hashing import plain_murmur3


def corpus_words(tables):
    t = pq.read_table(f"{tables}/corpus_lines.parquet").to_pydict()
    by_ds = defaultdict(set)
    for path, line in zip(t["path"], t["line"]):
        if path.endswith(".txt"):
            by_ds[path.split("/", 1)[0]].update(line.split())
    return by_ds


def keys(tables):
    t = pq.read_table(f"{tables}/key_lines.parquet").to_pydict()
    return {n: k.rstrip("\r\n") for n, k in zip(t["line_no"], t["key"])}


def hll(words, seed, m):
    log2m = m.bit_length() - 1
    regs = {}
    for w in words:
        h = plain_murmur3(w.encode("utf-8"), seed)
        j, rest = h & (m - 1), h >> log2m
        r = 0 if rest == 0 else (32 - log2m) - rest.bit_length() + 1
        regs[j] = max(regs.get(j, 0), r)
    alpha = {16: 0.673, 32: 0.697, 64: 0.709}.get(m, 0.7213 / (1 + 1.079 / m))
    total = sum(2.0 ** -r for r in regs.values()) + (m - len(regs))
    zeros = sum(1 for r in regs.values() if r == 0) + (m - len(regs))
    raw = alpha * m * m / total
    if raw <= 2.5 * m and zeros > 0:
        return regs, m * math.log(m / zeros)
    if raw > 2.0 ** 32 / 30:
        return regs, -(2.0 ** 32) * math.log(1 - raw / 2.0 ** 32)
    return regs, raw


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    import os

    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables next to the test data")
    return path


def test_registers_and_estimate(spark, tables):
    words = set().union(*corpus_words(tables).values())
    regs, est = hll(words, 0, 1024)
    got = {r["j"]: r["r"] for r in sketches.hll_registers(spark, tables).collect()}
    assert got == regs
    row = sketches.approx_distinct_words(spark, tables).first()
    assert row["estimate"] == round(est, 1)
    assert sketches.approx_distinct_words(spark, tables, dedupe=False).first()["estimate"] == row["estimate"]


def test_sketch_by_dataset_and_grid(spark, tables):
    by_ds = corpus_words(tables)
    got = {r["dataset"]: r["estimate"] for r in sketches.hll_sketch_by_dataset(spark, tables).collect()}
    for ds, words in by_ds.items():
        assert got[ds] == round(hll(words, 0x9747B28C, 1024)[1], 1)
    grid = sketches.hll_accuracy_grid(spark, tables).collect()
    for r in grid:
        words = by_ds.get(r["dataset"], set())
        assert r["true_n"] == len(words)
        assert r["estimate"] == round(hll(words, int(r["seed"], 16), r["m"])[1], 1)


def test_seed_sweep_first_seeds(spark, tables):
    words = corpus_words(tables)["small"]
    rows = {r["idx"]: r for r in sketches.hll_seed_sweep(spark, tables).collect()}
    assert len(rows) == 1000
    for i in (0, 1, 2, 999):
        seed = (0x9747B28C + i) % (1 << 32)
        assert rows[i]["seed"] == f"0x{seed:08x}"
        assert rows[i]["estimate"] == round(hll(words, seed, 1024)[1], 1)


def test_hash_sum_of_distinct_words(spark, tables):
    words = set().union(*corpus_words(tables).values())
    row = hashing.distinct_word_hash_sum(spark, tables).first()
    assert row["n_words"] == len(words)
    assert int(row["hash_sum"]) == sum(plain_murmur3(w.encode("utf-8"), 0x9747B28C) for w in words)


def test_uniformity_report(spark, tables):
    ks = keys(tables)
    buckets = [plain_murmur3(k.encode("utf-8"), 0xEE418B6C) % 128 for k in ks.values()]
    freq = Counter(buckets)
    rows = {r["hash_value"]: r for r in hashing.hash_uniformity_report(spark, tables).collect()}
    assert len(rows) == 128
    n = len(buckets)
    mean = sum(buckets) / n
    std = math.sqrt(sum((b - mean) ** 2 for b in buckets) / n)
    pairs = sum(f * (f - 1) // 2 for f in freq.values())
    for b in range(128):
        r = rows[b]
        assert r["frequency"] == freq.get(b, 0)
        assert r["n_keys"] == n and abs(r["bucket_mean"] - mean) < 1e-9 and abs(r["bucket_std"] - std) < 1e-9
        assert int(r["colliding_pairs"]) == pairs and int(r["all_pairs"]) == n * (n - 1) // 2


def test_index_rank(spark, tables):
    ks = keys(tables)
    for r in hashing.hll_index_rank(spark, tables).collect():
        h = plain_murmur3(ks[r["line_no"]].encode("utf-8"), 0x9747B28C)
        rest = h >> 10
        assert r["j"] == h % 1024
        assert r["r_sketch"] == (0 if rest == 0 else 22 - rest.bit_length() + 1)
        assert r["r_whole"] == (0 if h == 0 else 33 - h.bit_length())


def test_vector_report(spark, tables):
    t = pq.read_table(f"{tables}/hash_cases.parquet").to_pydict()
    rows = {r["label"]: r for r in hashing.hash_vector_report(spark, tables).collect()}
    for label, key, seed in zip(t["label"], t["key"], t["seed"]):
        h = plain_murmur3(key.encode("utf-8"), seed)
        r = rows[label]
        assert (r["key"], r["seed"], r["hash"], r["hex"], r["j"]) == (key, seed, h, f"0x{h:08x}", h % 128)
        assert r["rank_whole"] == (0 if h == 0 else 33 - h.bit_length())
        assert r["rank_sketch"] == (0 if h >> 7 == 0 else 26 - (h >> 7).bit_length())


def test_chi_square(spark, tables):
    ks = keys(tables)
    freq = Counter(plain_murmur3(k.encode("utf-8"), 0xEE418B6C) % 128 for k in ks.values())
    n = len(ks)
    e = n / 128
    chi = sum((freq.get(b, 0) - e) ** 2 / e for b in range(128))
    row = hashing.hash_bucket_chi_square(spark, tables).first()
    assert (row["n_keys"], row["m"], row["dof"]) == (n, 128, 127)
    assert abs(row["chi_square"] - chi) < 1e-9 * max(1.0, chi)


def test_merge_of_dataset_sketches_equals_whole(spark, tables):
    merged = {r["j"]: r["r"] for r in sketches.hll_merge(spark, tables).collect()}
    whole = {r["j"]: r["r"] for r in sketches.hll_registers(spark, tables).collect()}
    assert merged == whole


def test_error_summary_recomputed_from_sweep(spark, tables):
    rows = sketches.hll_seed_study(spark, tables).collect()
    est = [r["estimate"] for r in rows]
    true_n = len(corpus_words(tables)["small"])
    mean = sum(est) / len(est)
    std = math.sqrt(sum((e - mean) ** 2 for e in est) / len(est))
    sigma = 1.04 / 32
    r0 = rows[0]
    assert r0["true_n"] == true_n and abs(r0["mean_estimate"] - mean) < 1e-6 and abs(r0["std_estimate"] - std) < 1e-6
    for k in (1, 2, 3):
        share = sum(true_n * (1 - k * sigma) <= e <= true_n * (1 + k * sigma) for e in est) / len(est)
        assert abs(r0[f"share_{k}"] - share) < 1e-12
    hist = sketches.estimate_histogram(spark, tables).collect()
    assert len(hist) == 40 and sum(h["n"] for h in hist) == 1000


def test_sketch_stream_equals_batch(spark, tables):
    from quarry.streaming import streams

    got = {r["dataset"]: r["estimate"] for r in streams.hll_sketch_stream(spark, tables).collect()}
    want = {r["dataset"]: r["estimate"] for r in sketches.hll_sketch_by_dataset(spark, tables).collect() if r["dataset"]}
    assert got == want


def test_vocabulary_overlap(spark, tables):
    by_ds = corpus_words(tables)
    rows = {(r["dataset_a"], r["dataset_b"]): r for r in sketches.vocabulary_overlap(spark, tables).collect()}
    assert set(rows) == {(a, b) for a in by_ds for b in by_ds if a < b}
    for (a, b), r in rows.items():
        both, either = by_ds[a] & by_ds[b], by_ds[a] | by_ds[b]
        assert (r["n_a"], r["n_b"], r["n_shared"]) == (len(by_ds[a]), len(by_ds[b]), len(both))
        assert r["jaccard"] == pytest.approx(len(both) / len(either) if either else 0)
        assert r["shared_estimate"] == pytest.approx(sum(s * hll(w, 0, 1024)[1] for s, w in ((1, by_ds[a]), (1, by_ds[b]), (-1, either))))


def test_vocabulary_overlap_without_words(spark, workdir):
    lines = [("a/x.txt", 1, "one two"), ("b/x.txt", 1, " "), ("c/x.txt", 1, ""), ("d/x.md", 1, "one")]
    spark.createDataFrame(lines, "path string, line_no long, line string").write.parquet(f"{workdir}/corpus_lines.parquet")
    got = {tuple(r)[:6] for r in sketches.vocabulary_overlap(spark, workdir).collect()}
    assert got == {("a", "b", 2, 0, 0, 0.0), ("a", "c", 2, 0, 0, 0.0), ("b", "c", 0, 0, 0, 0.0)}
