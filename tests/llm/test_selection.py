"""Quality, language, toxicity, mixing, packing and sharding on small, odd inputs."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle

from quarry.llm.languages import language_prototypes, predict_languages
from quarry.llm.mixing import flight, mix_sources, take_mix
from quarry.llm.packing import default_tokenizer, pack_documents, worker_tokenizer
from quarry.llm.quality import clean_documents, quality_verdicts
from quarry.llm.sharding import hypergeometric, partition_row, shuffle_to_shards
from quarry.llm.toxicity import toxic_documents

DOCS = "doc_id long, text string, lang string, source string, shard string"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source")
    # Made-up odd rows: nulls, blank, tiny and repeated texts, a repeated row.
    odd = [(None, "a b", None, None), (9001, None, "en", None), (9002, "", None, "s"), (9003, " \n\t", "en", "s")]
    odd += [(9004, "x", "en", "s"), (9004, "x", "en", "s"), (9005, "1 2 3 ! ?", "en", "s"), (9006, "word " * 5000, "en", "s")]
    path = f"{os.path.dirname(spark.conf.get('spark.checkpoint.dir'))}/docs-{os.getpid()}"
    extra = spark.createDataFrame(odd, "doc_id long, text string, lang string, source string")
    from pyspark.sql import functions as F

    stored.union(extra).withColumn("shard", F.lit("clash")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def test_quality_measures(docs):
    def measures(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        symbols = sum(c in "#*$%&|<>" for c in text)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality_verdicts(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        expected = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def test_documents_of_boilerplate_are_rejected(spark):
    # Made-up pages: 30 with a notice and text of their own, one with little but the notice.
    notice = "this notice of twenty four words stands on every page of the host and says nothing that a reader could not find elsewhere too"
    own = [(k, "S", f"{notice}\n" + " ".join(f"w{k}x{j}" for j in range(60))) for k in range(30)]
    rows = own + [(99, "S", f"{notice.upper()}\nonly this"), (100, "T", f"{notice}\nonly this")]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {99}


def test_boilerplate_of_a_few_pages_of_a_large_host(spark):
    # Made-up pages: a notice on 30 of 1,000, and one page with little else.
    notice = " ".join(f"notice{j}" for j in range(24))
    rows = [(k, "S", f"{notice}\n" * (k < 30) + " ".join(f"w{k}x{j}" for j in range(60))) for k in range(1000)]
    rows.append((1000, "S", f"{notice}\nonly this"))
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {1000}


def test_boilerplate_lines_are_cut(spark):
    # Made-up pages with a menu above and a notice below text of their own; two share an id.
    own = {k: "\n\n".join(" ".join(f"w{k}x{i}x{j}" for j in range(30)) for i in range(2)) for k in range(20)}
    rows = [(max(k, 1), "S", f"Home\nLog in\n\n{text}\nall rights reserved\n") for k, text in own.items()]
    docs = spark.createDataFrame([*rows, (None, None, own[0]), (50, "S", "Home\nLog in")], "doc_id long, source string, text string")
    assert {tuple(r.removed_lines) for r in quality_verdicts(docs).where("kept and doc_id is not null").collect()} == {(0, 1, 6)}
    got = [tuple(r) for r in clean_documents(docs).collect()]
    expected = [(max(k, 1), "S", f"\n{text}\n") for k, text in own.items()] + [(None, None, own[0])]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_edited_copies_do_not_make_boilerplate(spark):
    # Made-up copies of one text of twelve lines, each with another word or line changed.
    words = [[f"w{k}x{j}" for j in range(20)] for k in range(12)]
    rows = [(0, "S", "\n".join(map(" ".join, words)))]
    for k in range(1, 60):
        copy = [list(line) for line in words]
        if k % 2:
            copy[k % 12][k % 20] = f"edit{k}"
        else:
            copy[k % 12] = [f"new{k}"] * 3
        rows.append((k, "S", "\n".join(map(" ".join, copy))))
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert all(r.kept and r.n_line_words_removed == 0 for r in got)


def test_languages_of_held_out_documents(docs):
    names, prototypes = language_prototypes(docs.where("doc_id % 3 != 1"))
    rows = predict_languages(docs.where("doc_id % 3 = 1 or doc_id is null or doc_id > 9000"), names, prototypes).collect()
    known = [r for r in rows if r.doc_id is not None and r.doc_id < 9000]
    truth = {r.doc_id: r.lang for r in docs.collect()}
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in known]) > 0.95
    assert {r.lang_pred for r in rows if r.doc_id in (9001, 9002, 9003, 9005)} == {"und"}
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxic_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{n}.parquet") for n in ("documents", "labels"))
    unseen = labels.where("doc_id % 4 = 0 and toxic is not null")
    found = toxic_documents(docs, labels.where("doc_id % 4 != 0")).join(unseen, "doc_id").collect()
    assert np.mean([r.is_toxic == (r.toxic == 1) for r in found]) > 0.97
    assert toxic_documents(docs, labels.limit(0)).where("is_toxic").isEmpty()


def test_flight_keeps_both_sums():
    rng = np.random.default_rng(0)
    chances, sizes = rng.random(500), rng.integers(1, 1000, 500).astype(float)
    out = flight(chances, sizes, rng)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(chances.sum()) and out @ sizes == pytest.approx(chances @ sizes)


def test_mix_comes_near_its_targets(docs):
    mix = mix_sources(docs)
    rows = mix.collect()
    assert len(rows) == docs.count() and sorted(rows, key=str) == sorted(mix_sources(docs).collect(), key=str)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert all(0 <= r.copies <= 3 for r in own) and target <= 3 * own[0].source_size
        largest = max(r["size"] for r in own)  # one document can be larger than a source's whole target
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= (0.1 * target if largest < target else largest)
    assert take_mix(docs, mix).columns == docs.columns


def test_pieces_give_back_all_tokens(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter(
        (r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1])) for r in docs.collect()
    )
    rows = pack_documents(docs, default_tokenizer()).collect()
    lengths, documents, current = {}, Counter(), []
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0) and len(r.ids) == r.length
        lengths[r.sequence_id] = r.offset + r.length
        assert r.start == len(current)
        current += r.ids
        if len(current) == r.doc_tokens:
            documents[(r.doc_id, tuple(current))] += 1
            current = []
    assert documents == expected and max(lengths.values()) <= 2048
    padding = sum(2048 - n for n in lengths.values() if n & (n - 1))
    assert padding < 0.05 * sum(lengths.values())


def test_tasks_of_a_worker_share_the_tokenizer():
    # A task receives its own copy of the function, as this one.
    received = cloudpickle.loads(cloudpickle.dumps(worker_tokenizer))
    assert received is not worker_tokenizer
    assert received(default_tokenizer()) is worker_tokenizer(default_tokenizer())


@pytest.mark.parametrize("cell_rows", [100_000, 5])
def test_shards_are_even_and_whole(docs, cell_rows):
    rows = shuffle_to_shards(docs, 7, cell_rows=cell_rows).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())


def test_communication_matrix():
    sizes, cells = np.array([5, 0, 900, 31, 64]), np.array([250, 250, 250, 250])
    matrix = np.stack([partition_row(sizes, cells, p, seed=3) for p in range(5)])
    assert (matrix.sum(axis=1) == sizes).all() and (matrix.sum(axis=0) == cells).all()
    draws = [hypergeometric(np.random.default_rng(k), 10**9, 3 * 10**9, 10**6) for k in range(200)]
    assert abs(np.mean(draws) - 250_000) < 5 * 433 / 200**0.5 and 350 < np.std(draws) < 520


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    names, prototypes = language_prototypes(docs)
    results = [quality_verdicts(docs), predict_languages(docs, names, prototypes), toxic_documents(docs, labels)]
    results += [mix_sources(docs), pack_documents(docs, default_tokenizer()), shuffle_to_shards(docs)]
    assert [r.count() for r in results] == [0] * 6
