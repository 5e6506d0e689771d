"""Duplicate removal against brute-force versions on small, odd inputs."""

import hashlib
import random
import re

import numpy as np
import pytest

from quarry.llm.components import connected_components
from quarry.llm.embeddings import near_duplicate_vectors
from quarry.llm.exact_substrings import previous_factors, remove_repeated_strings
from quarry.llm.near_duplicates import near_duplicates

DOCS = "doc_id long, text string, shard int, kept string"


def made_up_documents():
    """Random words with exact and near copies, periodic, short, empty, null and long texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    base = [[word() for _ in range(rng.randint(30, 200))] for _ in range(40)]
    texts = [" ".join(w) for w in base] + [" ".join(base[k % 5]) for k in range(10)]
    for k in range(60):
        words = list(base[k % 7])
        for _ in range(k % 6):
            words[rng.randrange(len(words))] = word()
        texts.append("\n".join([" ".join(words[:20]), " ".join(words[20:])]))
    shared = " ".join(word() for _ in range(55))
    texts += [" ".join([*base[k][:30], shared, *base[k + 1][:25]]) for k in range(10, 20)]
    texts += ["Is it. " * 200, "Is it. " * 90, "", None, "one", "one", "two words", " \t\n", " ".join(word() for _ in range(20_000))]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k], 1, "x") for i, k in enumerate(order)] + [(None, texts[0], 1, "x"), (3, texts[order[3]], 1, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCS).repartition(3)


def groups(ids, links):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(1)
    ids = list(range(200))
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(rng.choice(ids), 7) for _ in range(5)]
    links += [(9, 9), (None, 3), (170, 169), (169, 170)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = groups(ids, [x for x in links if None not in x])
    linked = {i for a, b in links if a is not None and a != b for i in (a, b)}
    assert {r.id: r.component_id for r in got.collect() if r.id != r.component_id} == {
        i: expected[i] for i in linked if expected[i] != i
    }


@pytest.mark.parametrize("tile_rows", [500, 4])
def test_near_duplicates_match_brute_force(docs, tile_rows):
    sets = {}
    for i, text, *_ in made_up_documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingles = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        if i is not None:
            sets[i] = shingles
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = groups(sets, links)
    for r in near_duplicates(docs, 85, tile_rows=tile_rows).collect():
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)


@pytest.mark.parametrize("at_once", [200_000, 150])
def test_repeated_strings_match_brute_force(docs, at_once):
    seen, expected = set(), {}
    for i, text in sorted({(i, t or "") for i, t, *_ in made_up_documents() if i is not None}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        expected[i] = hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).digest()
    rows = remove_repeated_strings(docs, suffixes_at_once=at_once).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is None:
            assert r.n_spans == 0 and len(r.kept) == r.n_bytes
        else:
            assert hashlib.sha256(r.kept).digest() == expected[r.doc_id]


def test_previous_factors():
    rng = np.random.default_rng(1)
    suffixes, places = rng.integers(97, 99, (200, 4)).astype(np.uint8), rng.permutation(200)

    def common(a, b):
        return int(np.argmin(np.append(a == b, False)))

    expected = [max([common(suffixes[i], suffixes[j]) for j in range(200) if places[j] < places[i]], default=0) for i in range(200)]
    assert previous_factors(suffixes, places).tolist() == expected


@pytest.mark.parametrize("tile_rows", [2048, 20])
def test_near_duplicate_vectors_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(size=16) * 0.25).astype(np.float32).tolist() for k in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200 + i, vectors[0], 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, vectors[0], None), (304, [], 1)]
    odd += [(305, [None, *vectors[0][1:]], 0), (306, vectors[0][:3], 0), (None, vectors[0], 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), 0.93, tile_rows)
    units = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows}
    links = [(a, b) for a in units for b in units if a < b and units[a][1] == units[b][1] and units[a][0] @ units[b][0] >= 0.93]
    expected = groups([i for i, *_ in rows + odd if i is not None], links)
    for r in got.collect():
        if r.vec_id is not None:
            assert (r.n_links, r.component_id) == (sum(r.vec_id in x for x in links), expected[r.vec_id])
            assert r.kept == (r.vec_id == r.component_id)
    assert got.count() == len(rows + odd)
