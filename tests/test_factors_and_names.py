"""Best items by factor vectors, vectors of new users, similar artists and proposed aliases."""

import random
import re

import numpy as np
import pytest

from orbweaver.operators import factors, recommend, similar
from orbweaver.operators.tree import leaf_sums

VECTORS = "id int, features array<double>"


@pytest.mark.parametrize("round_bytes", [1, 32 << 20])
def test_best_items_match_scoring_every_pair(spark, monkeypatch, round_bytes):
    monkeypatch.setattr(factors, "ROUND_BYTES", round_bytes)
    monkeypatch.setattr(factors, "BLOCK_ITEMS", 10)
    rng = np.random.default_rng(7)
    users = {u: rng.integers(-2, 3, 3).astype(float) for u in range(70)} | {99: np.zeros(3)}
    items = {int(i): rng.integers(-3, 4, 3).astype(float) for i in rng.permutation(120)}
    got = factors.best_items(spark.createDataFrame([(u, v.tolist()) for u, v in users.items()], VECTORS),
                             spark.createDataFrame([(i, v.tolist()) for i, v in items.items()] + [(500, None)], VECTORS).repartition(5), 4)
    expected = {(u, r + 1, i, s) for u, x in users.items()
                for r, (s, i) in enumerate(sorted(((float(x @ y), i) for i, y in items.items()), key=lambda p: (-p[0], p[1]))[:4])}
    assert {tuple(r) for r in got.collect()} == expected


@pytest.mark.parametrize("round_bytes", [1, 32 << 20])
def test_left_out_items_are_passed_over_during_the_search(spark, monkeypatch, round_bytes):
    monkeypatch.setattr(factors, "ROUND_BYTES", round_bytes)
    monkeypatch.setattr(factors, "BLOCK_ITEMS", 10)
    monkeypatch.setattr(factors, "TILE_ITEMS", 7)
    rng = np.random.default_rng(8)
    users, items = ({i: rng.integers(-2, 4, 3).astype(float) for i in range(n)} for n in (70, 60))
    # from none to all of the items, and some that do not exist
    left_out = {(u, int(i)) for u in users for i in rng.permutation(65)[:u]} | {(69, i) for i in items}
    got = factors.best_items(*(spark.createDataFrame([(i, v.tolist()) for i, v in side.items()], VECTORS) for side in (users, items)), 4,
                             spark.createDataFrame(sorted(left_out), "user int, artist int"))
    expected = {(u, r + 1, i, s) for u, x in users.items() for r, (s, i) in enumerate(sorted(
        ((float(x @ y), i) for i, y in items.items() if (u, i) not in left_out), key=lambda p: (-p[0], p[1]))[:4])}
    assert {tuple(r) for r in got.collect()} == expected


def test_few_or_no_items(spark):
    users = spark.createDataFrame([(1, [1.0])], VECTORS)
    assert [r.artist for r in factors.best_items(users, spark.createDataFrame([(4, [1.0]), (3, [1.0])], VECTORS), 5).orderBy("rank").collect()] == [3, 4]
    assert factors.best_items(users, spark.createDataFrame([], VECTORS), 5).isEmpty()


def test_new_user_vectors_minimise_the_training_loss(spark):
    rng = np.random.default_rng(3)
    items = {i: rng.random(3) for i in range(12)}
    lines = [(1, 0, 3), (1, 0, 4), (1, 5, 2), (2, 7, -3), (2, 1, 1), (3, 99, 5), (4, 2, 2), (4, 2, -2)]
    got = {r["id"]: r["features"] for r in factors.new_user_factors(
        spark.createDataFrame(lines, "user int, artist int, plays int"),
        spark.createDataFrame([(i, y.tolist()) for i, y in items.items()], VECTORS), alpha=1.0, reg=0.01).collect()}
    assert set(got) == {1, 2, 3, 4}
    for user, x in got.items():
        left, right = 0.01 * np.eye(3), np.zeros(3)
        for i, y in items.items():
            r = sum(p for u, a, p in lines if (u, a) == (user, i))
            left += (1 + abs(r)) * np.outer(y, y)
            right += (1 + abs(r)) * (r > 0) * y
        assert x == pytest.approx(np.linalg.solve(left, right), abs=1e-9)


@pytest.mark.parametrize("block", [3, 1000])
def test_similar_artists_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rnd = random.Random(4)
    lines = [(rnd.randint(1, 9), rnd.randint(1, 15)) for _ in range(60)] + [(50, a) for a in range(1, 16)] + [(51, 77)]
    fans = {a: {u for u, b in lines if a == b} for _, a in lines}
    expected = set()
    for a in fans:
        close = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if b != a and fans[a] & fans[b])
        expected |= {(a, r + 1, b, len(fans[a] & fans[b]), -s) for r, (s, b) in enumerate(close[:3])}
    got = similar.similar_items(spark.createDataFrame(lines, "user int, artist int"), 3).collect()
    assert {tuple(r) for r in got} == expected


def test_similar_artists_are_counted_from_lists_not_from_rows_of_pairs(spark):
    rnd = random.Random(5)
    lines = sorted({(rnd.randint(1, 60), int(rnd.random() ** 2 * 80)) for _ in range(900)})
    fans = {a: {u for u, b in lines if a == b} for _, a in lines}
    expected = set()
    for a in fans:
        close = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if b != a and fans[a] & fans[b])
        expected |= {(a, r + 1, b, len(fans[a] & fans[b]), -s) for r, (s, b) in enumerate(close[:5])}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # an artist's lists then come in several batches
    try:
        found = similar.similar_items(spark.createDataFrame(lines, "user int, artist int"), 5)
        assert {tuple(r) for r in found.collect()} == expected
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert "MapInArrow" in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("common", [0, 6, 1 << 15])
def test_numbers_of_common_artists_travel_as_smallint(spark, monkeypatch, common):
    monkeypatch.setattr(similar, "COMMON", common)
    rnd = random.Random(6)
    # with repeated lines, an unknown user who counts as one listener of each, and an artist nobody shares
    lines = [(rnd.choice([None, *range(1, 9)]), rnd.randint(1, 15)) for _ in range(60)] + [(9, 77), (9, 77)]
    found = similar.similar_items(spark.createDataFrame(lines, "user int, artist int"), 3)
    assert re.search(r"cast\(number#\d+ as smallint\)", found._jdf.queryExecution().optimizedPlan().toString())
    fans = {a: {u for u, b in lines if a == b} for _, a in lines}
    expected = set()
    for a in fans:
        shared = {b: len((fans[a] & fans[b]) - {None}) for b in fans if b != a}  # an unknown user joins no artists
        close = sorted((-n / (len(fans[a]) + len(fans[b]) - n), b) for b, n in shared.items() if n)
        expected |= {(a, r + 1, b, shared[b], -s) for r, (s, b) in enumerate(close[:3])}
    assert {tuple(r) for r in found.collect()} == expected


def edits(a, b):
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else 2
    return 1 if any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1 else 2


def test_proposed_aliases_match_brute_force(spark):
    rnd = random.Random(9)
    names = {i: "".join(rnd.choice("abé\U0001f3b5") for _ in range(rnd.randint(1, 4))) for i in range(1, 80)}
    plays = {i: rnd.randint(-2, 12) for i in range(1, 60)}
    odd = [(100, None), (101, " \t"), (102, "  The\n\tBand "), (103, "the band"), (104, "thé band"), (None, "the band"), (103, "the band")]
    plays |= {102: 3, 103: 5, 104: 9}
    clean = names | {102: "the band", 103: "the band", 104: "thé band"}
    expected = set()
    for a, name in clean.items():
        match = min(((-plays.get(b, 0), b) for b, other in clean.items() if b != a and edits(name, other) < 2), default=None)
        if match and -match[0] > plays.get(a, 0):
            expected.add((a, match[1], edits(name, clean[match[1]])))
    got = similar.propose_aliases(spark.createDataFrame([*names.items(), *odd], "artist_id long, name string"),
                                  spark.createDataFrame(list(plays.items()), "artist int, plays int")).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_trees_and_draws_without_broadcast_and_in_small_chunks(spark, monkeypatch):
    from orbweaver.operators import tree
    nodes = [(0, None, None)] + [(i, i - 1, None) for i in range(1, 9)] + [(10 + i, i % 9, i) for i in range(20)]
    table = spark.createDataFrame(nodes, "node_id long, parent_id long, bytes long")
    usual = {tuple(r) for r in leaf_sums(table).collect()}
    monkeypatch.setattr(tree, "BROADCAST_ROWS", 0)
    assert {tuple(r) for r in leaf_sums(table).collect()} == usual

    played = spark.createDataFrame([(1, a) for a in range(30)] + [(2, 3)], "user int, artist int")
    items = recommend.distinct_items(spark.createDataFrame([(a,) for a in range(40)], "artist int"))
    draws = {tuple(r) for r in recommend.sample_negatives(played, items, 40).collect()}
    monkeypatch.setattr(recommend, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(recommend, "ATTEMPTS_PER_CHUNK", 3)
    assert {tuple(r) for r in recommend.sample_negatives(played, items, 40).collect()} == draws


def test_busy_artists_of_one_name_conflict(spark):
    names = spark.createDataFrame([(1, " The  Band"), (2, "the\tband "), (3, "THE BAND"), (4, "Thé Band"), (5, " "), (6, None), (7, "Solo"), (7, "Solo"), (8, "solo")],
                                  "artist_id long, name string")
    lines = spark.createDataFrame([(1, 60), (1, 40), (2, 500), (3, 99), (4, 900), (5, 900), (6, 900), (7, 900), (8, 5)], "artist int, plays int")
    aliases = spark.createDataFrame([(2, 1), (3, 1)], "bad_id long, good_id long")
    found = similar.name_conflicts(names, lines, aliases).collect()
    assert {tuple(r) for r in found} == {(1, "the band", 100, None), (2, "the band", 500, 1)} and len(found) == 2
