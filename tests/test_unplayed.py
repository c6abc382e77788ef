"""Lists of unplayed artists against brute force over all users and artists."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbweaver.operators import unplayed
from orbweaver.plans import recommender


@pytest.fixture(scope="module")
def plays():
    """(user, artist, plays): few and many artists per user, and one user who plays all of them."""
    rng = np.random.default_rng(5)
    rows = {(user, int(a)) for user in range(12) for a in rng.integers(0, 40, 1 + user * user // 3)} | {(12, a) for a in range(40)}
    return [(u, a, int(rng.integers(1, 9))) for u, a in sorted(rows)]


def best_unplayed(plays, score, n):
    """Per user the n unplayed artists of highest score(user, artist), ties to the lower id."""
    artists, own = {a for _, a, _ in plays}, {}
    for user, artist, _ in plays:
        own.setdefault(user, set()).add(artist)
    return {(u, rank): a for u in own for rank, a in enumerate(sorted(artists - own[u], key=lambda a: (-score(u, a), a))[:n], 1)}


def listed(frame):
    return {(r["user"], r["rank"]): r["artist"] for r in frame.collect()}


def test_popular_and_factor_lists_match_brute_force(spark, plays):
    lines = spark.createDataFrame(plays, "user int, artist int, plays int")
    totals = {a: sum(p for _, b, p in plays if b == a) for _, a, _ in plays}
    found = unplayed.by_popularity(lines.select("user", "artist"), lines.groupBy("artist").agg(F.sum("plays").alias("total")), 4)
    assert listed(found) == best_unplayed(plays, lambda u, a: totals[a], 4)

    users, items = ({i: [float(i % 5), float(i % m), 1.0] for i in range(n)} for n, m in ((13, 3), (40, 7)))
    frames = [spark.createDataFrame(list(v.items()), "id int, features array<double>") for v in (users, items)]
    found = unplayed.by_factors(lines.select("user", "artist"), *frames, 4)
    assert listed(found) == best_unplayed(plays, lambda u, a: np.dot(users[u], items[a]), 4)
    assert unplayed.by_factors(lines.select("user", "artist").limit(0), *frames, 4).isEmpty()


def test_neighbour_lists_match_brute_force_and_ship_whole_lists(spark, plays):
    rng = np.random.default_rng(6)
    similar = [(a, int(b), float(rng.integers(1, 9)) / 8) for a in range(0, 40, 2) for b in rng.permutation(45)[:6] if a != b]
    played = spark.createDataFrame([p[:2] for p in plays], "user int, artist int")
    found = unplayed.by_neighbours(played, spark.createDataFrame(similar, "artist int, similar_artist int, similarity double"), 4)
    expected = set()
    for user in range(13):
        own, scores = {a for u, a, _ in plays if u == user}, {}
        for a, b, similarity in similar:
            if a in own and b not in own:
                scores.setdefault(b, []).append((similarity, -a))
        for rank, b in enumerate(sorted(scores, key=lambda b: (-sum(s for s, _ in scores[b]), b))[:4], 1):
            expected.add((user, rank, b, sum(s for s, _ in scores[b]), -max(scores[b])[1]))
    # there are far more candidates than played artists, so only the latter are sent to their users
    # (looked up before the query runs: afterwards Spark may show the plan twice)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(user") == 1
    assert {tuple(r) for r in found.collect()} == expected


def test_neighbour_lists_are_sorted_in_more_tasks_when_more_is_played(spark, plays, monkeypatch):
    monkeypatch.setattr(unplayed, "PLAYED_PER_TASK", 10)
    # also an unknown user, an artist without a list, one that is only similar to itself, and a user without candidates
    played = spark.createDataFrame([p[:2] for p in plays] + [(None, 1), (20, 99), (21, 98)], "user int, artist int")
    similar = [(a, a + 1, 0.5) for a in range(40)] + [(98, 98, 1.0)]
    found = unplayed.by_neighbours(played, spark.createDataFrame(similar, "artist int, similar_artist int, similarity double"), 50)
    tasks = -(-(len(plays) + 3) // 10)
    assert tasks > spark.sparkContext.defaultParallelism
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"Exchange hashpartitioning\(user#\d+, {tasks}\)", plan)
    assert "arrays_zip(similar_artist" in plan  # lists travel as two arrays of numbers
    own = {(u, a) for u, a, _ in plays} | {(None, 1)}
    assert {(r["user"], r["artist"], r["score"], r["because"]) for r in found.collect()} == {
        (u, a + 1, 0.5, a) for u, a in own if (u, a + 1) not in own}


def test_list_quality_counts_artists_taken_up_later(spark, plays, scratch_dir):
    lines = spark.createDataFrame(plays, "user int, artist int, plays int").withColumn("plays", F.col("plays").cast("double"))
    late = (F.col("artist") + F.col("user")) % 3 == 0
    rows = recommender.recommendation_list_quality(lines.where(~late), lines.where(late), n=5, out_dir=f"{scratch_dir}/run").collect()
    known = {(u, a) for u, a, _ in plays if (a + u) % 3}
    new = {}
    for u, a, _ in plays:
        if (u, a) not in known and any(u == v for v, _ in known):
            new.setdefault(u, set()).add(a)
    assert [r["model"] for r in rows] == ["als", "neighbours", "popularity"]
    for r in rows:
        lists = {}
        for row in spark.read.parquet(f"{scratch_dir}/run/lists/{r['model']}").collect():
            lists.setdefault(row["user"], set()).add(row["artist"])
        assert all(len(a) <= 5 and not {(u, x) for x in a} & known for u, a in lists.items())
        hits = {u: len(lists.get(u, set()) & a) for u, a in new.items()}
        assert r["n_users"] == len(new) and sum(hits.values()) > 0
        assert r["precision"] == pytest.approx(np.mean([h / 5 for h in hits.values()]))
        assert r["recall"] == pytest.approx(np.mean([h / len(new[u]) for u, h in hits.items()]))
