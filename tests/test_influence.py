"""Ranks and suggestions on small made-up follower graphs, against plain solutions."""

from collections import Counter

import numpy as np
import pytest

from quarry.operators.influence import follow_suggestions, pagerank

SCHEMA = "user_id long, follows array<long>"


def exact_ranks(records):
    ids = sorted({u for u, f in records} | {x for _, f in records for x in f})
    place = {u: k for k, u in enumerate(ids)}
    moves = np.zeros((len(ids), len(ids)))
    for user, follows in records:
        for followed in follows:
            moves[place[followed], place[user]] += 1
    sums = moves.sum(axis=0)
    moves = np.where(sums > 0, moves / np.maximum(sums, 1), 1 / len(ids))
    ranks = np.linalg.solve(np.eye(len(ids)) - 0.85 * moves, np.full(len(ids), 0.15 / len(ids)))
    return dict(zip(ids, ranks))


def random_records(n_users, n_records):
    rng = np.random.default_rng(1)
    return [(int(rng.integers(n_users)), [int(n_users * x**3) for x in rng.random(rng.integers(0, 9))]) for _ in range(n_records)]


GRAPHS = {
    "random": random_records(200, 300),
    "nobody idle": [(k, [(k + 1) % 7, 0]) for k in range(7)],
    "chain": [(k, [k + 1]) for k in range(12)],
    "cycles": [(1, [2]), (2, [1]), (3, [4, 4]), (4, [3]), (5, [5]), (6, [1]), (7, [6])],
    "star": [(k, [0]) for k in range(1, 60)] + [(0, [])],
    "all idle": [(1, []), (2, []), (2, [])],
    "extreme ids": [(-(2**63), [2**63 - 1, 0]), (0, [])],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_ranks_are_within_one_percent(spark, name):
    got = {r["user_id"]: r["pagerank"] for r in pagerank(spark.createDataFrame(GRAPHS[name], SCHEMA), follows_per_part=3).collect()}
    assert got == pytest.approx(exact_ranks(GRAPHS[name]), rel=0.01)
    assert sum(got.values()) == pytest.approx(1)


def test_no_users(spark):
    records = spark.createDataFrame([], SCHEMA)
    assert pagerank(records).isEmpty() and follow_suggestions(records).isEmpty()


def test_suggestions_with_popular_users_split(spark):
    records = random_records(60, 150)
    follows = {(u, x) for u, f in records for x in f if u != x}
    paths = Counter((u, w) for u, v in follows for x, w in follows if v == x and u != w and (u, w) not in follows)
    expected = set()
    for user in {u for u, _ in paths}:
        best = sorted((-n, w) for (u, w), n in paths.items() if u == user)[:3]
        expected |= {(user, rank, w, -n) for rank, (n, w) in enumerate(best, 1)}
    got = follow_suggestions(spark.createDataFrame(records, SCHEMA), k=3, paths_per_part=20)
    assert {tuple(r) for r in got.collect()} == expected
